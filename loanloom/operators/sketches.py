"""Approximate quantiles and distinct counts for many columns in a single pass, using mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import quoted
from loanloom.operators.reshape import compute_column_statistics

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# 2**14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Per-partition sketches are first merged into this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def _build_partial_sketches(
    df: DataFrame, value_exprs: Mapping[str, str], agg_function: str, sketch_size: int
) -> DataFrame:
    """Build a struct of the non-null count ``n`` and ``sketch`` per merge group for each SQL expression in ``value_exprs``."""
    agg_exprs = [
        F.expr(
            f"struct(count({value_sql}) AS n, {agg_function}({value_sql}, {sketch_size}) AS sketch) AS {quoted(name)}"
        )
        for name, value_sql in value_exprs.items()
    ]
    return (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(*agg_exprs)
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each column's ``n_values`` and its approximate quantiles (``estimates``) at ``probabilities``.

    Nulls and NaNs are ignored. ``estimates`` is null for a column with no other values.
    """
    value_exprs = {name: f"nanvl(double({quoted(name)}), NULL)" for name in columns}
    ranks_sql = (
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )

    def build_merge_exprs(partial_col: str) -> tuple[str, str]:
        sketch_sql = (
            f"kll_merge_agg_double({partial_col}.sketch, {_QUANTILE_SKETCH_SIZE})"
        )
        count_sql = f"coalesce(sum({partial_col}.n), 0)"
        return (
            count_sql,
            f"if({count_sql} > 0, kll_sketch_get_quantile_double({sketch_sql}, {ranks_sql}), NULL)",
        )

    partials_df = _build_partial_sketches(
        df, value_exprs, "kll_sketch_agg_double", _QUANTILE_SKETCH_SIZE
    )
    return compute_column_statistics(
        partials_df,
        ("n_values", "estimates"),
        {name: build_merge_exprs(quoted(name)) for name in columns},
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count for each column."""
    # Hash values first because the sketch ignores empty strings.
    value_exprs = {
        name: f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in columns
    }

    def build_merge_exprs(partial_col: str) -> tuple[str, str]:
        # Union the sketch with itself to make it independent of row order, so equal sets get equal estimates.
        sketch_sql = f"hll_union_agg({partial_col}.sketch)"
        return (
            f"coalesce(sum({partial_col}.n), 0)",
            f"hll_sketch_estimate(hll_union({sketch_sql}, {sketch_sql}))",
        )

    partials_df = _build_partial_sketches(
        df, value_exprs, "hll_sketch_agg", _DISTINCT_SKETCH_BITS
    )
    return compute_column_statistics(
        partials_df,
        ("n_values", "est_distinct"),
        {name: build_merge_exprs(quoted(name)) for name in columns},
    )
