"""Column expressions and general-purpose DataFrame helpers."""
