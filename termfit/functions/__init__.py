"""Column expressions made of built-in Spark SQL functions, and two helpers for Arrow tasks."""
