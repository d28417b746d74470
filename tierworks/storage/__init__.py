"""Parquet tables with atomic commits, and the catalog that resolves them by name."""
