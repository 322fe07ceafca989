"""Lazy query plans for the three derived tables: normalized ads, daily sales and the mart."""
