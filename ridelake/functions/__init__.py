"""Column expressions shared by the jobs; all stay inside Spark's generated code."""
