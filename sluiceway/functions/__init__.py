"""Column expressions, and the functions that can be registered for SQL."""
