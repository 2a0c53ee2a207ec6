"""Column-to-column functions. All are built-in Spark expressions, and none raises on bad input."""
