"""Batch jobs that read input tables and publish their results under an output path."""
