"""Loan-risk features, models and feed ingestion on Apache Spark."""

__version__ = "0.2.0"
