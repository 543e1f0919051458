"""Column expressions: pure functions that take columns and return a column."""
