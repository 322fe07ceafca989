"""Data quality audits for missing, duplicate, late-arriving and anomalous data."""
