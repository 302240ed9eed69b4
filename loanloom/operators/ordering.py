"""Distributed row numbers and running totals that avoid sorting a whole group in one task.

Rows are range-partitioned by the sort order into *blocks* of roughly equal size. Each block is
processed independently, and cross-block offsets are computed from one summary row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.skew import broadcast_if_small
from loanloom.runtime.scratch import checkpoint_df
from loanloom.runtime.session import get_shuffle_partitions

BLOCK_COL = "_block"

SortOrder = Sequence[Column | str]


def assign_range_blocks(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition ``df`` and add a ``BLOCK_COL`` ID that is non-decreasing in the sort order.

    Spark resamples the range boundaries each time it evaluates the result. Consume it through a
    single chain of transformations, or checkpoint it first.
    """
    return df.repartitionByRange(*order_by).withColumn(
        BLOCK_COL, F.spark_partition_id()
    )


def assign_window_blocks(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Apply ``assign_range_blocks`` and repartition so a window over ``BLOCK_COL`` runs one task per block.

    The window's own shuffle would hash-partition the block IDs and assign several blocks to some tasks.
    """
    return assign_range_blocks(df, order_by).repartitionById(
        get_shuffle_partitions(df.sparkSession), BLOCK_COL
    )


def number_rows_across_blocks(
    blocks_df: DataFrame, index_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Assign consecutive zero-based row numbers across blocks.

    Rows with the same ``BLOCK_COL`` must be contiguous and sorted within one partition. The windows run
    over one summary row per block, and the input is not shuffled as long as the summaries can be broadcast.

    Args:
        index_specs: maps each output column to the ``BLOCK_COL`` fields that partition its numbering.
    """
    blocks_df = checkpoint_df(
        blocks_df.withColumn("_place", F.monotonically_increasing_id())
    )
    sizes_df = blocks_df.groupBy(BLOCK_COL).agg(
        F.min("_place").alias("first_place"), F.count("*").alias("size")
    )

    def compute_offset(partition_keys: Sequence[str]) -> Column:
        block_end = F.sum("size").over(
            Window.partitionBy(*partition_keys).orderBy(BLOCK_COL)
        )
        return block_end - F.col("size") - F.col("first_place")

    offsets_df = checkpoint_df(
        sizes_df.select(
            BLOCK_COL,
            *[compute_offset(keys).alias(name) for name, keys in index_specs.items()],
        )
    )
    index_exprs = {name: F.col(name) + F.col("_place") for name in index_specs}
    return (
        blocks_df.join(broadcast_if_small(offsets_df, offsets_df.count()), BLOCK_COL)
        .withColumns(index_exprs)
        .drop(BLOCK_COL, "_place")
    )


def with_row_index(
    df: DataFrame, order_by: SortOrder, output_col: str = "row_index"
) -> DataFrame:
    """Add a consecutive zero-based row index following ``order_by``."""
    return number_rows_across_blocks(
        assign_range_blocks(df, order_by).sortWithinPartitions(*order_by),
        {output_col: []},
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a running total (``running_*``) and a group total (``total_*``) for each of ``value_cols``.

    ``order_by`` must be unique within each group. Null group keys are treated like any other value.
    """
    blocks_df = checkpoint_df(
        assign_range_blocks(df, [*group_cols, *order_by]).withColumn(
            BLOCK_COL, F.struct(*group_cols, BLOCK_COL)
        )
    )
    group_window = Window.partitionBy(*[F.col(BLOCK_COL)[name] for name in group_cols])
    preceding_window = group_window.orderBy(BLOCK_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocks_df.groupBy(BLOCK_COL)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            BLOCK_COL,
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(BLOCK_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        blocks_df.join(offsets_df, BLOCK_COL)
        .withColumns(running_totals)
        .drop(BLOCK_COL)
    )


def get_first_n_rows(
    df: DataFrame, id_col: str, n: int, output_col: str = "row_no"
) -> DataFrame:
    """Return the ``n`` rows with the lowest values of a unique integer column, numbered from 1.

    A plain top-n sends ``n`` rows from every input partition to a single task. To avoid this, IDs are first
    hashed into ``2n`` buckets. The n-th lowest bucket minimum is an upper bound that covers at least ``n``
    rows, and not many more, so the scan can skip everything above it.
    """
    minima_df = df.groupBy(F.pmod(F.xxhash64(id_col), F.lit(2 * n))).agg(
        F.min(id_col).alias("lowest")
    )
    n_buckets, upper_bound = (
        minima_df.orderBy("lowest").limit(n).agg(F.count("*"), F.max("lowest")).first()
    )
    if n_buckets == n:
        df = df.filter(F.col(id_col) <= upper_bound)
    return (
        df.orderBy(id_col)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(id_col)))
    )
