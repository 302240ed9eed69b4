"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that write data use a session-scoped scratch directory; call the underlying job directly
to persist its output. The ``*_sql`` modules define equivalent DuckDB queries, which the tests
use as reference implementations.
"""
