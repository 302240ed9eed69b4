"""Arithmetic helpers that handle nulls, NaN and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null so that aggregates skip it."""
    return F.nanvl(value, F.lit(None))


def finite_or_default(value_expr: str, default_expr: str) -> str:
    """Return SQL that yields ``value_expr`` if it is finite, or ``default_expr`` if it is null, NaN or infinite."""
    return f"if(abs({value_expr}) < double('Infinity'), {value_expr}, {default_expr})"


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places, half away from zero, so that floating-point noise cannot break a tie.

    Spark's built-in ``round`` converts every double via a decimal string, which costs more than the
    rest of a ranking computation. Values too large to have that many decimals are returned unchanged.
    """
    scale = 10.0**decimals
    scaled = value * scale
    rounded = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, scaled + F.signum(scaled) / 2
    ).otherwise(F.rint(scaled))
    return F.when(F.abs(scaled) < 2.0**53, rounded / scale).otherwise(value)


def loan_duration() -> Column:
    """Return the loan term as a number of payments (credit / annuity), or null if the annuity is zero."""
    return F.try_divide("amt_credit", "amt_annuity")
