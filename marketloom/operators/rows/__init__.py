"""Independent row-wise operations, which Spark runs in parallel without a shuffle."""
