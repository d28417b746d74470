"""Data sources: drop zones, file archives, format readers and external tables."""
