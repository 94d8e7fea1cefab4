"""Reusable table-level operators built from Spark DataFrame primitives."""
