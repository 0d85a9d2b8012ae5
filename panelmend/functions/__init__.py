"""Column expressions and query plan helpers that use only built-in Spark functions."""
