"""Predefined queries that run each job and analysis with default parameters on a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new directory under
``spark.checkpoint.dir``. The ``.sql`` files next to the queries define their expected results in DuckDB SQL; see
``definitions``.
"""
