"""Column expressions. Each function takes columns and returns a column, without triggering a shuffle."""
