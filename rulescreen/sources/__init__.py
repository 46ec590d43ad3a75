"""Readers and writers.

Every input can be provided in its native format (line-delimited text, CSV directories, stores) or as a Parquet table
with one row per line. A path that ends in ``.parquet`` is read as a table.
"""
