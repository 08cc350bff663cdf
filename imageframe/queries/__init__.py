"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. Queries expressible in plain SQL have a matching ``*_SQL``
constant with the equivalent DuckDB query, and the tests compare the two results.
"""
