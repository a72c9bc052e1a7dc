"""Predefined queries over a directory containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
use a new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``.
The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
