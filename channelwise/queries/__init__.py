"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. A query that writes tables also takes ``target``,
which defaults to a new folder under ``spark.checkpoint.dir``.

Each deterministic query has a reference implementation in plain DuckDB SQL, defined next to it as a constant
named after the query. The SQL is written for clarity rather than speed, and the tests compare the two results.
"""
