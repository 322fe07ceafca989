"""Writers: date-partitioned Parquet tables, CSV and sorted exports, relational databases."""
