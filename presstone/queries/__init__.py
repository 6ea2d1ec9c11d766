"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables run the real
job in a temporary warehouse and read the result back; the input directory is never modified.
Companion ``*_sql`` modules provide the equivalent DuckDB SQL for the tests.
"""
