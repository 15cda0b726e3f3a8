"""Column expressions for cell values, delimited lines, JSON strings and store paths."""
