"""Data sources: data lake tables, SQL databases, uploaded files and seed data."""
