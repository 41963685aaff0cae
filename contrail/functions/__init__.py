"""Reusable column expressions; all are built-in Spark expressions."""
