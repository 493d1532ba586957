"""Column expressions and the small vectorised helpers that run inside Spark tasks."""
