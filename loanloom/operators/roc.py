"""ROC curves and AUC for evaluating how well scores rank defaulters.

AUC is the fraction of (positive, negative) pairs in which the positive row (label 1) scores higher
than the negative row (label 0), with ties counting as half. Pair counts are derived from score
ranks, so the pairs are never materialized.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.numbers import nan_to_null
from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.ordering import (
    BLOCK_COL,
    assign_range_blocks,
    with_row_index,
    with_running_totals,
)
from loanloom.operators.reshape import compute_column_statistics, union_all
from loanloom.operators.sketches import estimate_quantiles
from loanloom.runtime.literals import create_local_df
from loanloom.schemas import LABEL_COL

SCORE_COL = "score"
SCORE_NAME_COL = "score_name"


def unpivot_scores(
    rows: DataFrame, score_cols: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot score columns to long format: ``passthrough_cols``, ``label``, ``score_name`` and ``score``."""
    structs = [
        f"struct({literal(name)} AS {SCORE_NAME_COL}, double({quoted(name)}) AS {SCORE_COL})"
        for name in score_cols
    ]
    return rows.select(
        *passthrough_cols, LABEL_COL, F.expr(f"inline(array({', '.join(structs)}))")
    )


def create_score_names_df(spark: SparkSession, score_cols: Sequence[str]) -> DataFrame:
    """Create a DataFrame listing ``score_cols`` in a single ``score_name`` column."""
    return create_local_df(
        spark, [(name,) for name in score_cols], f"{SCORE_NAME_COL} string"
    )


def _count_labels_by_score(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        scored_df.filter(nan_to_null(SCORE_COL).isNotNull())
        .groupBy(*group_cols, SCORE_COL)
        .agg(
            F.expr(f"count_if({LABEL_COL} = 1) AS n_pos"),
            F.expr(f"count_if({LABEL_COL} = 0) AS n_neg"),
        )
    )


def _merge_ranges(
    ranges_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's adjacent score ranges into one row of ``n_pos``, ``n_neg`` and ``half_wins``.

    A concordant pair adds 2 to ``half_wins`` and a tied pair adds 1. If the input has no ``half_wins``
    column, each range is a single score or bin in which all pairs are tied. Pair counts use decimals
    because they overflow 64-bit integers at a few billion rows.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_pos_sql = "cast(nullif(n_pos, 0) AS decimal(18))"
    within_range_sql = (
        "half_wins" if "half_wins" in ranges_df.columns else f"{n_pos_sql} * n_neg"
    )
    return (
        ranges_df.withColumn("neg_below", F.sum("n_neg").over(preceding_window))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n_pos) AS n_pos"),
            F.expr("sum(n_neg) AS n_neg"),
            F.expr(
                f"sum({within_range_sql} + {n_pos_sql} * coalesce(2 * neg_below, 0)) AS half_wins"
            ),
        )
    )


def _compute_auc_from_ranges(
    ranges_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    all_groups_df: DataFrame | None,
) -> DataFrame:
    if all_groups_df is not None:
        ranges_df = union_all(
            [ranges_df, all_groups_df.selectExpr("*", "0L AS n_pos", "0L AS n_neg")]
        )
    auc = F.expr("try_divide(double(half_wins), 2 * double(n_pos) * n_neg) AS auc")
    return _merge_ranges(ranges_df, group_cols, order_col).select(
        *group_cols, "n_pos", "n_neg", auc
    )


def _count_pairs_per_block(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and ``half_wins`` for consecutive score ranges with one range shuffle.

    Each positive row is duplicated, with one copy sorted before the negatives with the same score and one after.
    Ties therefore count as half without being colocated, so a frequent score can span many blocks. Each copy
    adds the number of preceding negatives to ``half_wins``. As a result, ``n_pos`` counts every positive twice.
    """
    exploded_df = scored_df.filter(
        nan_to_null(SCORE_COL).isNotNull() & F.col(LABEL_COL).isin(0, 1)
    ).select(
        *group_cols,
        SCORE_COL,
        F.explode(F.expr(f"if({LABEL_COL} = 1, array(-1Y, 1Y), array(0Y))")).alias(
            "side"
        ),
        F.spark_partition_id().alias("salt"),
    )
    sort_cols = [*group_cols, SCORE_COL, "side"]
    # The lower 33 bits of this ID hold the row index within the partition.
    row_position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    ranked_df = (
        assign_range_blocks(exploded_df, [*sort_cols, "salt"])
        .sortWithinPartitions(*sort_cols)
        .withColumn("place", row_position)
    )
    blocks_df = ranked_df.groupBy(*group_cols, BLOCK_COL).agg(
        F.expr("count_if(side != 0) AS n_pos"),
        F.expr("count_if(side = 0) AS n_neg"),
        F.expr("sum(if(side != 0, place, 0)) AS places"),
        F.min("place").alias("first"),
    )
    half_wins_sql = "cast(2 * (places - n_pos * first) - n_pos * (n_pos - 1) AS decimal(38)) AS half_wins"
    return blocks_df.selectExpr(*group_cols, BLOCK_COL, "n_pos", "n_neg", half_wins_sql)


def compute_exact_auc(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    all_groups_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ``auc`` per group; ``auc`` is null if either class is missing.

    Pairs are counted within each score block and then across blocks, so groups can be arbitrarily large.
    ``scored_df`` is read twice, first to sample its scores; materialize it if it is expensive to compute.

    Args:
        scored_df: Rows with ``group_cols``, ``score`` and ``label``. Null and NaN scores are ignored.
        all_groups_df: Groups to include in the result even if they have no valid scores.
    """
    double_counted_df = _compute_auc_from_ranges(
        _count_pairs_per_block(scored_df, group_cols),
        group_cols,
        BLOCK_COL,
        all_groups_df,
    )
    return double_counted_df.withColumn("n_pos", F.expr("n_pos DIV 2"))


def auc_per_column(rows: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the exact AUC of each score column against ``label`` using one shared sort."""
    return compute_exact_auc(
        unpivot_scores(rows, score_cols),
        [SCORE_NAME_COL],
        create_score_names_df(rows.sparkSession, score_cols),
    )


def _compute_bin_edges(quantiles: Sequence[float] | None) -> list[float]:
    """Compute bin edges from quantiles. A score that spans multiple quantiles gets its own bin."""
    edge_counts = Counter(quantiles or [0.0])
    upper_edges = [
        math.nextafter(edge, math.inf) for edge, n in edge_counts.items() if n > 1
    ]
    return sorted({-math.inf, *edge_counts, *upper_edges, math.inf})


def binned_auc(
    rows: DataFrame, score_cols: Sequence[str], n_bins: int = 1000
) -> DataFrame:
    """Approximate each score column's AUC using about ``n_bins`` quantile bins, with an error of about ``1 / n_bins``.

    Only bin counts are shuffled, regardless of score cardinality.
    """
    # Adding zero normalizes -0.0 to 0.0; the bin lookup would otherwise treat them as different values.
    normalized_df = rows.select(
        LABEL_COL, *[(nan_to_null(name) + 0.0).alias(name) for name in score_cols]
    )
    probabilities = [step / n_bins for step in range(1, n_bins)]
    quantiles = dict(
        estimate_quantiles(normalized_df, score_cols, probabilities)
        .select("column_name", "estimates")
        .collect()
    )
    bin_to_score_col = {f"_bin_{i}": name for i, name in enumerate(score_cols)}
    edges = [_compute_bin_edges(quantiles[name]) for name in score_cols]
    bucketizer = Bucketizer(
        inputCols=list(score_cols), outputCols=list(bin_to_score_col), splitsArray=edges
    )
    binned_df = (
        bucketizer.transform(normalized_df)
        .drop(*score_cols)
        .withColumnsRenamed(bin_to_score_col)
    )
    counts_df = _count_labels_by_score(
        unpivot_scores(binned_df, score_cols), [SCORE_NAME_COL]
    )
    return _compute_auc_from_ranges(
        counts_df,
        [SCORE_NAME_COL],
        SCORE_COL,
        create_score_names_df(rows.sparkSession, score_cols),
    )


def compute_auc_at_threshold(
    rows: DataFrame, score_cols: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and AUC per score column, predicting default for scores above ``threshold``."""

    def build_confusion_exprs(name: str) -> list[str]:
        score_sql = f"nanvl({quoted(name)}, NULL)"
        return [
            f"count_if({score_sql} {op} {threshold}D AND {LABEL_COL} = {label})"
            for op in (">", "<=")
            for label in (1, 0)
        ]

    counts_df = compute_column_statistics(
        rows,
        ("tp", "fp", "fn", "tn"),
        {name: build_confusion_exprs(name) for name in score_cols},
    )
    auc = F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")
    return counts_df.withColumnRenamed("column_name", SCORE_NAME_COL).withColumn(
        "auc", auc
    )


def compute_roc_points(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute TP/FP counts and rates per group for rows at or above each distinct score (``threshold``)."""
    totals_df = with_running_totals(
        _count_labels_by_score(scored_df, group_cols),
        group_cols,
        [F.desc(SCORE_COL)],
        ["n_pos", "n_neg"],
    )
    return totals_df.select(
        *group_cols,
        F.col(SCORE_COL).alias("threshold"),
        F.col("running_n_pos").alias("tp"),
        F.col("running_n_neg").alias("fp"),
        F.try_divide("running_n_pos", "total_n_pos").alias("tpr"),
        F.try_divide("running_n_neg", "total_n_neg").alias("fpr"),
    )


def build_gains_table(
    scored_df: DataFrame, tie_breaker: str, n_bands: int = 10
) -> DataFrame:
    """Compute default rates for ``n_bands`` equal-sized score bands, where band 1 has the highest scores.

    ``captured_share`` is the cumulative fraction of all defaults in this band and all riskier bands.
    """
    valid_df = scored_df.filter(nan_to_null(SCORE_COL).isNotNull()).select(
        tie_breaker, SCORE_COL, LABEL_COL
    )
    ranked_df = with_row_index(valid_df, [F.desc(SCORE_COL), tie_breaker])
    bands_df = ranked_df.groupBy(
        F.expr(f"int({n_bands} * row_index DIV {max(valid_df.count(), 1)}) + 1 AS band")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({LABEL_COL} = 1) AS n_defaults"),
        F.expr(f"avg({SCORE_COL}) AS mean_score"),
    )
    # The unpartitioned windows only process one row per band.
    return bands_df.selectExpr(
        "band",
        "n_rows",
        "n_defaults",
        "n_defaults / n_rows AS default_rate",
        "mean_score",
        "try_divide(sum(n_defaults) OVER (ORDER BY band), sum(n_defaults) OVER ()) AS captured_share",
    )
