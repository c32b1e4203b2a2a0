"""Column expressions for timestamps, dates and file paths, using only Spark built-in functions."""
