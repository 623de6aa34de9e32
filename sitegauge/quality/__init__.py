"""Data quality checks, audits and cleansing for the raw tables."""
