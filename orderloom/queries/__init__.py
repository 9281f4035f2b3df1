"""Predefined queries over a data directory; each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist output write it to a new scratch directory and return the data read back from it. Each
query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
