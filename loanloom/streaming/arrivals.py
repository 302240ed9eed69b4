"""Audit log of all valid lines, used to report what the keyed upsert overwrites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.operators.ordering import BLOCK_COL, assign_window_blocks
from loanloom.schemas import COLLECTION_COL, DOC_ID_COL, LINE_ID_COL, RECORD_TYPES
from loanloom.sinks.keyed_table import KeyedTable
from loanloom.sources import feed
from loanloom.streaming.runner import FeedJob

_KEY = (COLLECTION_COL, DOC_ID_COL)


def _merge_segments(segments_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge consecutive segments of a key's lines, also counting amount changes at segment boundaries."""
    window = Window.partitionBy(*partition_cols).orderBy(LINE_ID_COL)
    return (
        segments_df.withColumn("line_before", F.lag(LINE_ID_COL).over(window))
        .withColumn("amount_before", F.lag("last_amount").over(window))
        .filter(f"NOT line_before <=> {LINE_ID_COL}")
        .groupBy(*partition_cols)
        .agg(
            F.expr(f"min({LINE_ID_COL}) AS {LINE_ID_COL}"),
            F.expr("sum(n_lines) AS n_lines"),
            F.expr(
                "sum(n_changes + int(line_before IS NOT NULL AND NOT amount_before <=> first_amount)) AS n_changes"
            ),
            F.expr(f"min_by(first_amount, {LINE_ID_COL}) AS first_amount"),
            F.expr(f"max_by(last_amount, {LINE_ID_COL}) AS last_amount"),
        )
    )


def summarize_amount_changes(arrivals_df: DataFrame) -> DataFrame:
    """Return ``n_lines``, the amount's ``n_changes`` and its first and last value for each key with multiple lines.

    A hot key is split across blocks, so no single task has to sort all of its lines. Lines
    recorded more than once are deduplicated.
    """
    line_segments_df = assign_window_blocks(
        arrivals_df.select(*_KEY, LINE_ID_COL, "amount"), [*_KEY, LINE_ID_COL]
    ).selectExpr(
        *_KEY,
        BLOCK_COL,
        LINE_ID_COL,
        "1L AS n_lines",
        "0L AS n_changes",
        "amount AS first_amount",
        "amount AS last_amount",
    )
    key_summary_df = _merge_segments(
        _merge_segments(line_segments_df, [*_KEY, BLOCK_COL]), _KEY
    )
    return key_summary_df.filter("n_lines > 1").drop(LINE_ID_COL)


class OverwriteAudit(FeedJob):
    """Stores the key and amount of every valid line and reports on overwritten keys."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        columns = {
            COLLECTION_COL: "string",
            DOC_ID_COL: "string",
            LINE_ID_COL: "bigint",
            "amount": "double",
        }
        self._table = KeyedTable(spark, f"{output}/arrivals", columns, [LINE_ID_COL])

    def add(self, parsed_df: DataFrame, batch_id: int) -> None:
        amount_sql = feed.build_collection_case_sql(
            {
                record_type: feed.field(record_type.amount)
                for record_type in RECORD_TYPES
            }
        )
        self._table.upsert(
            feed.filter_valid_lines(parsed_df).withColumn("amount", F.expr(amount_sql)),
            batch_id,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.add(
            feed.parse_lines(
                batch_df, [record_type.amount for record_type in RECORD_TYPES]
            ),
            batch_id,
        )

    def per_key(self) -> DataFrame:
        """Return ``first_line_id`` and ``n_lines`` per key, counting distinct line IDs."""
        lines_df = self._table.history().select(*_KEY, LINE_ID_COL).distinct()
        return lines_df.groupBy(*_KEY).agg(
            F.min(LINE_ID_COL).alias("first_line_id"), F.count("*").alias("n_lines")
        )

    def read(self) -> DataFrame:
        return summarize_amount_changes(self._table.history())
