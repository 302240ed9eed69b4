"""Exceptions for user-actionable job failures."""

from collections.abc import Iterable


class LoanloomError(Exception):
    """Raised when a job cannot proceed with the given input or configuration."""


class MissingColumnsError(LoanloomError):
    """Raised when a table is missing required columns."""


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], table_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``table_name``."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks needed columns: {', '.join(missing)}"
        )
