"""Column expressions, and the few array functions that run in Python workers."""
