"""Column-level building blocks (no Python per row: all are Spark expressions)."""
