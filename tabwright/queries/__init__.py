"""Predefined queries. Each takes a SparkSession and a directory of ``<table>.parquet`` files and returns a DataFrame.

Queries that write output use a new path under the session's shared directory. The ``*_sql`` modules provide independent
reference implementations in DuckDB SQL for the tests.
"""
