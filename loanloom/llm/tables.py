"""Helpers for materializing the corpus operators' intermediate tables and joining them back to documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from loanloom.operators.skew import SkewedRows, can_broadcast
from loanloom.runtime.filesystem import write_table
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.runtime.session import temporary_settings

# Composite key that identifies rows even with null or duplicate ids. Rows with the same key get the same results.
ROW_KEY = ("doc_id", "text_hash")
# The struct column in which ``join_results`` stores each row's results.
RESULT_COLUMN = "_result_of_row"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held twice: off-heap by the executor, and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 << 20),
}
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
}


def settled(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch directory and clean up its shuffle files.

    The table survives executor loss, and a multi-step job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    with temporary_settings(spark, _LOW_RESOURCE_CONF):
        return write_table(
            df, f"{create_scratch_dir(spark, label)}/rows", _PARQUET_OPTIONS
        )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized table can be broadcast. Four array elements or 64 bytes of text count as a row."""
    weight = F.lit(1.0)
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            weight += F.coalesce(F.array_size(field.name), F.lit(0)) / 4
        elif isinstance(field.dataType, StringType | BinaryType):
            weight += F.coalesce(F.octet_length(field.name), F.lit(0)) / 64
    return can_broadcast(df.agg(F.sum(weight)).first()[0] or 0)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a materialized lookup table, broadcasting if it fits and salting otherwise."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return SkewedRows.detect(df, join_keys).join(lookup_df, how)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _row_key() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``ROW_KEY``, ``text`` and ``extra_columns``, replacing null texts with empty strings."""
    return docs.select(*_row_key(), text_or_empty().alias("text"), *extra_columns)


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to materialized ``results`` on ``ROW_KEY``, nesting the result columns in ``RESULT_COLUMN``."""
    nested_results = results.select(
        F.struct(F.struct(*ROW_KEY).alias("key"), "*").alias(RESULT_COLUMN)
    )
    right = F.broadcast(nested_results) if is_broadcastable(results) else nested_results
    return docs.drop(RESULT_COLUMN).join(
        right, F.struct(*_row_key()) == F.col(RESULT_COLUMN)["key"], how
    )


def anti_join_on_row_key(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``excluded_df``, preserving all their columns."""
    return join_results(
        docs, settled(excluded_df.select(*ROW_KEY).distinct(), "unwanted"), "left_anti"
    )


def join_on_row_key(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two tables on ``ROW_KEY`` using null-safe equality."""
    join_key = F.struct(*ROW_KEY)
    right = right.withColumn("row_key", join_key).drop(*ROW_KEY)
    return (
        left.withColumn("row_key", join_key)
        .join(right, "row_key", "left")
        .drop("row_key")
    )


def merge_spans(spans: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge each document's overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*group_keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*group_keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", F.coalesce(F.col("start") > max_previous_end, F.lit(True)))
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy(*group_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
