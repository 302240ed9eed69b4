"""Column expressions for arithmetic, seeded random sampling, and typed parsing of JSON and CSV values."""
