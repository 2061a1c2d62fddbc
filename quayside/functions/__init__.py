"""Column expressions, plus small NumPy and Python helpers that run on executors."""
