"""Whole jobs over a folder of raw tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
