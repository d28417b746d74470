"""Column expressions for strict type parsing, UTC date arithmetic, and CSV and JSON strings."""
