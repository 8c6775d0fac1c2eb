"""Column expressions built from Spark's own functions, so they stay inside code generation."""
