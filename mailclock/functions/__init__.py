"""Scalar column functions. Each takes columns and returns a native Spark expression."""
