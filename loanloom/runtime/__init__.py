"""Shared Spark runtime utilities: sessions, scratch directories, small DataFrames and concurrent actions."""
