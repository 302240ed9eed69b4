"""Feed monitoring metrics: volume per minute and null ratio per column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql_text import literal
from loanloom.operators.features import DAILY_NULL_THRESHOLD
from loanloom.schemas import COLLECTION_COL, COLUMN_TYPES, RECORD_TYPES
from loanloom.sinks.keyed_table import KeyedTable
from loanloom.sources import feed
from loanloom.streaming.runner import StatefulJob


class MinuteCounts(StatefulJob):
    """Counts received and routed lines in one-minute event-time windows on ``sent_at``.

    There is no watermark, so late lines are always counted in their own window. The state holds
    one small row per minute, about half a million a year, regardless of feed volume.
    """

    needs_line_ids = False
    most_partitions = 16

    _COUNTS = {
        "n_received": "count(*)",
        **{
            f"n_{record_type.collection}": f"count_if({COLLECTION_COL} = {literal(record_type.collection)})"
            for record_type in reversed(RECORD_TYPES)
        },
        "n_invalid": f"count_if({COLLECTION_COL} IS NULL)",
    }

    def __init__(self, spark: SparkSession, output: str):
        columns = {"minute_start": "timestamp", **dict.fromkeys(self._COUNTS, "bigint")}
        super().__init__(
            spark,
            output,
            KeyedTable(spark, f"{output}/minute_counts", columns, ["minute_start"]),
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return (
            feed.parse_lines(lines_df)
            .groupBy(F.window("sent_at", "1 minute"))
            .agg(
                *[
                    F.expr(f"{count_sql} AS {name}")
                    for name, count_sql in self._COUNTS.items()
                ]
            )
            .withColumn("minute_start", F.col("window.start"))
        )


class NullProfile(StatefulJob):
    """Tracks the fraction of valid lines in which each column is missing, null or of the wrong type, per collection.

    ``too_sparse`` flags the columns that the training job would prune at ``null_limit``. The state holds
    one row of counters per collection.
    """

    needs_line_ids = False
    most_partitions = len(RECORD_TYPES)

    def __init__(
        self, spark: SparkSession, output: str, null_limit: float = DAILY_NULL_THRESHOLD
    ):
        key_cols = {COLLECTION_COL: "string", "column_name": "string"}
        value_cols = {
            "n_lines": "bigint",
            "n_null": "bigint",
            "null_ratio": "double",
            "too_sparse": "boolean",
        }
        super().__init__(
            spark,
            output,
            KeyedTable(
                spark, f"{output}/null_profile", key_cols | value_cols, list(key_cols)
            ),
        )
        self._null_limit = null_limit

    def transform(self, lines_df: DataFrame) -> DataFrame:
        non_null_counts = [
            F.expr(f"count({feed.field(name)}) AS {name}") for name in COLUMN_TYPES
        ]
        valid_df = feed.filter_valid_lines(feed.parse_lines(lines_df, COLUMN_TYPES))
        return valid_df.groupBy(COLLECTION_COL).agg(
            F.count("*").alias("n_lines"), *non_null_counts
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        count_map_exprs = {
            record_type: "map("
            + ", ".join(f"{literal(name)}, {name}" for name in record_type.columns)
            + ")"
            for record_type in RECORD_TYPES
        }
        profile_df = (
            batch_df.selectExpr(
                "*",
                f"explode({feed.build_collection_case_sql(count_map_exprs)}) AS (column_name, n_filled)",
            )
            .selectExpr(
                COLLECTION_COL, "column_name", "n_lines", "n_lines - n_filled AS n_null"
            )
            .withColumn("null_ratio", F.expr("n_null / n_lines"))
            .withColumn("too_sparse", F.col("null_ratio") > self._null_limit)
        )
        self.table.upsert(profile_df, batch_id)
