"""Counts, sums and shares by category for dashboard charts and filters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import nan_to_null
from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.reshape import compute_column_statistics
from loanloom.runtime.scratch import checkpoint_df
from loanloom.schemas import LABEL_COL


def with_share(groups_df: DataFrame, value_col: str) -> DataFrame:
    """Add ``share``: ``value_col`` divided by its total, or null if the total is 0. Scales to any number of groups."""
    groups_df = checkpoint_df(groups_df)
    (total,) = groups_df.agg(F.sum(value_col).cast("double")).first()
    return groups_df.withColumn(
        "share", F.try_divide(value_col, F.lit(total).cast("double"))
    )


def count_values(df: DataFrame, column: str, captions: Mapping[str, str]) -> DataFrame:
    """Return ``caption``, ``n_rows`` and ``share`` for each value in ``captions``, ignoring all other values."""
    count_exprs = {
        caption: f"count_if({quoted(column)} = {literal(value)})"
        for value, caption in captions.items()
    }
    total_sql = " + ".join(count_exprs.values())
    statistics = {
        caption: (count, f"try_divide({count}, {total_sql})")
        for caption, count in count_exprs.items()
    }
    return compute_column_statistics(
        df, ("n_rows", "share"), statistics
    ).withColumnRenamed("column_name", "caption")


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values (``category``) of each string column (``column_name``)."""
    return (
        df.unpivot([], list(columns), "column_name", "category")
        .filter("category IS NOT NULL")
        .distinct()
    )


def aggregate_pie_slices(
    df: DataFrame,
    category_col: str,
    amount_col: str,
    min_total: float,
    rest: str = "Other",
) -> DataFrame:
    """Compute ``n_rows``, ``total`` amount and ``share`` per ``slice``, skipping null and NaN amounts.

    The null category and categories whose total, rounded to two decimals, is below ``min_total``
    are grouped under the ``rest`` label.
    """
    totals_df = (
        df.dropna(subset=[amount_col])
        .groupBy(category_col)
        .agg(F.count("*").alias("n_rows"), F.sum(amount_col).alias("total"))
    )
    slice_label = F.coalesce(
        F.when(F.round("total", 2) >= min_total, F.col(category_col)), F.lit(rest)
    )
    slices_df = totals_df.groupBy(slice_label.alias("slice")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total")
    )
    return with_share(slices_df, "total")


def pivot_amounts(
    df: DataFrame,
    category_col: str,
    pivot_col: str,
    amount_col: str,
    aliases: Mapping[str, str],
    rest: str,
) -> DataFrame:
    """Sum ``amount_col`` per category, with one column for each ``pivot_col`` value in ``aliases``.

    All other values, including null, are summed in the ``rest`` column. Cells with no amounts are null.
    """
    pivot_sums = [
        F.sum(F.when(F.col(pivot_col) == value, nan_to_null(amount_col))).alias(name)
        for value, name in aliases.items()
    ]
    other_sum = F.sum(
        F.when(F.col(pivot_col).isin(*aliases), None).otherwise(nan_to_null(amount_col))
    )
    return df.groupBy(category_col).agg(*pivot_sums, other_sum.alias(rest))


def compute_label_frequencies(df: DataFrame) -> DataFrame:
    """Compute each label's ``n_rows``, ``share`` and zero-based ``label_index`` (by descending count, then label)."""
    # The unpartitioned windows only process one row per label.
    return (
        df.groupBy(LABEL_COL)
        .agg(F.count("*").alias("n_rows"))
        .selectExpr(
            "*",
            "n_rows / sum(n_rows) OVER () AS share",
            f"row_number() OVER (ORDER BY n_rows DESC, {LABEL_COL}) - 1 AS label_index",
        )
    )


def compute_category_default_rates(
    applications_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute counts, default rate, share and frequency rank per string column and value, including null.

    ``frequency_index`` ranks a column's non-null values from 0, most frequent first, breaking ties in byte
    order. Ranking is distributed because free-text columns can have as many distinct values as rows.
    """
    counts_df = (
        applications_df.unpivot([LABEL_COL], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({LABEL_COL} = 1) AS n_defaults"),
        )
        .withColumn("n_ranked", F.expr("int(category IS NOT NULL)"))
    )
    ranked_df = with_running_totals(
        counts_df,
        ["column_name"],
        [F.desc("n_rows"), "category"],
        ["n_rows", "n_ranked"],
    )
    return ranked_df.selectExpr(
        "column_name",
        "category",
        "n_rows",
        "n_defaults",
        "n_defaults / n_rows AS default_rate",
        "n_rows / total_n_rows AS share",
        "if(category IS NULL, NULL, running_n_ranked - 1) AS frequency_index",
    )
