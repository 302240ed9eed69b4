"""Readers for the loan tables, raw CSV deliveries and the JSON feed."""
