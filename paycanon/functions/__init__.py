"""Column expressions built from Spark built-ins. All return null on invalid input instead of raising."""
