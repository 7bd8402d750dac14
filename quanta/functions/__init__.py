"""Column-level functions (native Spark expressions, no Python per row)."""
