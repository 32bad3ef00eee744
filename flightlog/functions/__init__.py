"""Column expressions: line cleaning, field parsing, units and formatting."""
