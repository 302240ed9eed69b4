"""Publish pruned tables and the feature table, and incrementally refresh stored features."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs.merging import merge_feed
from loanloom.operators.exact_means import WEIGHT_COL
from loanloom.operators.features import (
    DAILY_NULL_THRESHOLD,
    DERIVED_COLUMNS,
    REQUIRED_COLUMNS,
    build_features,
    require_feature_inputs,
)
from loanloom.operators.lookups import WantedIds
from loanloom.operators.profiling import NullShares
from loanloom.operators.reshape import union_all
from loanloom.operators.running_features import (
    FEATURE_MEANS,
    compute_feature_sums,
    build_features_from_means,
)
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.literals import create_local_df
from loanloom.runtime.scratch import materialize_to_parquet
from loanloom.schemas import (
    BORROWER_ID_COL,
    COLLECTION_COL,
    LABEL_COL,
    LoanTables,
    RecordType,
)
from loanloom.sinks.keyed_table import BATCH_ID_COL, KeyedTable
from loanloom.sinks.versions import publish, read_published

log = logging.getLogger(__name__)


def publish_feature_table(
    tables: LoanTables, output_path: str, null_limit: float = DAILY_NULL_THRESHOLD
) -> DataFrame:
    """Build the feature table and publish it to ``output_path``, replacing the previous version."""
    return publish(build_features(tables, null_limit).rows, output_path)


def publish_pruned_tables(
    tables: Mapping[str, DataFrame], limit_percents: Sequence[int], output_path: str
) -> DataFrame:
    """For each null limit, drop each table's sparse columns and write it to ``<output_path>/<table>_<limit>``.

    Returns one row per limit, table and column, with whether the column was kept and its new 1-based position.
    """
    spark = next(iter(tables.values())).sparkSession
    null_stats = dict(
        zip(tables, map_concurrently(spark, NullShares.of, tables.values()))
    )

    def prune_table(task: tuple[int, str]) -> list[tuple]:
        percent, name = task
        dropped_cols = null_stats[name].sparse_columns(percent / 100)
        log.info(
            "%s: dropped %d columns with more than %d%% nulls: %s",
            name,
            len(dropped_cols),
            percent,
            dropped_cols,
        )
        pruned_df = publish(
            tables[name].drop(*dropped_cols), f"{output_path}/{name}_{percent}"
        )
        ordinals = {
            column: ordinal for ordinal, column in enumerate(pruned_df.columns, 1)
        }
        null_ratios = null_stats[name].ratios
        return [
            (
                *task,
                column,
                null_ratios[column],
                column in ordinals,
                ordinals.get(column),
            )
            for column in null_ratios
        ]

    reports = map_concurrently(
        spark,
        prune_table,
        [(percent, name) for percent in limit_percents for name in tables],
    )
    return create_local_df(
        spark,
        (row for rows in reports for row in rows),
        "limit_percent int, table_name string, column_name string, null_ratio double, kept boolean, ordinal int",
    )


def _select_weighted_rows(
    df: DataFrame, record_type: RecordType, weight: int
) -> DataFrame:
    return df.select(
        F.lit(record_type.collection).alias(COLLECTION_COL),
        F.lit(weight).alias(WEIGHT_COL),
        *REQUIRED_COLUMNS[record_type],
    )


def compute_feed_deltas(tables: LoanTables, feed_df: DataFrame) -> DataFrame:
    """Compute the change in each borrower's feature sums: the feed documents minus the table rows they replace.

    Each table is scanned once, and shuffled only if its document keys are too large to broadcast.
    """
    upserts = merge_feed(tables, feed_df, REQUIRED_COLUMNS).items()
    added_dfs = [
        _select_weighted_rows(upsert.documents, record_type, 1)
        for record_type, upsert in upserts
    ]
    replaced_dfs = [
        _select_weighted_rows(upsert.replaced_rows(), record_type, -1)
        for record_type, upsert in upserts
    ]
    return compute_feature_sums(union_all(added_dfs + replaced_dfs))


class FeatureStore:
    """Per-borrower label, duration and history means, stored for incremental updates from the feed.

    The exact sums behind the means are stored too, so a refresh does not re-aggregate the history.
    ``touched`` distinguishes rows written by a refresh from those of the initial build.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            BORROWER_ID_COL: "bigint",
            "touched": "boolean",
            LABEL_COL: "int",
            **dict.fromkeys(DERIVED_COLUMNS, "double"),
        }
        self._table = KeyedTable(spark, f"{path}/features", schema, [BORROWER_ID_COL])
        self._sums_path = f"{path}/sums"

    def read(self) -> DataFrame:
        return self._table.read()

    def _upsert(self, sums_df: DataFrame, touched: bool) -> None:
        (last_batch_id,) = self._table.history().agg(F.max(BATCH_ID_COL)).first()
        features_df = build_features_from_means(FEATURE_MEANS.band_means(sums_df))
        self._table.load(
            features_df.withColumn("touched", F.lit(touched)), (last_batch_id or 0) + 1
        )

    def build(self, tables: LoanTables) -> None:
        """Compute and store the features of all applications in the batch tables."""
        require_feature_inputs(tables)
        weighted_df = union_all(
            _select_weighted_rows(df, record_type, 1)
            for record_type, df in tables.by_record().items()
        )
        self._upsert(
            publish(
                compute_feature_sums(weighted_df).sortWithinPartitions(BORROWER_ID_COL),
                self._sums_path,
            ),
            touched=False,
        )

    def refresh(self, tables: LoanTables, feed_df: DataFrame) -> None:
        """Update the affected borrowers; ``feed_df`` must hold every feed line since ``build`` ran on ``tables``.

        A borrower is affected if a feed document or a row it replaces references them, so reassigning a
        record to another borrower updates both.
        """
        require_feature_inputs(tables)
        base_sums_df = read_published(feed_df.sparkSession, self._sums_path)
        deltas_df = materialize_to_parquet(
            compute_feed_deltas(tables, feed_df), "feature-differences"
        )
        affected_sums_df = WantedIds.of(deltas_df, BORROWER_ID_COL).rows_in(
            base_sums_df
        )
        self._upsert(
            FEATURE_MEANS.added_up(affected_sums_df.unionByName(deltas_df)),
            touched=True,
        )
