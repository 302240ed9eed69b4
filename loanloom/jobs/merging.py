"""Upsert new and corrected records from the feed into the batch tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.upserts import TableUpsert, build_document_id
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.scratch import materialize_to_parquet
from loanloom.schemas import DOC_ID_COL, LINE_ID_COL, LoanTables, RecordType
from loanloom.sinks.versions import publish
from loanloom.sources import feed


def _materialize_feed_documents(
    target_df: DataFrame, feed_df: DataFrame, record_type: RecordType
) -> DataFrame:
    columns = [name for name in target_df.columns if name in record_type.columns]
    return materialize_to_parquet(
        feed.documents(feed_df, record_type, columns).drop(DOC_ID_COL),
        f"{record_type.collection}-documents",
    )


def merge_feed(
    tables: LoanTables,
    feed_df: DataFrame,
    columns: Mapping[RecordType, Sequence[str]] | None = None,
) -> dict[RecordType, TableUpsert]:
    """Upsert the feed into all three tables. If ``columns`` is given, select only those and each table's key."""

    def build_upsert(record_type: RecordType) -> TableUpsert:
        target_df = tables.by_record()[record_type]
        if columns:
            target_df = target_df.select(
                *dict.fromkeys([*record_type.key, *columns[record_type]])
            )
        return TableUpsert(
            target_df,
            _materialize_feed_documents(target_df, feed_df, record_type),
            record_type,
        )

    return dict(
        zip(
            tables.by_record(),
            map_concurrently(feed_df.sparkSession, build_upsert, tables.by_record()),
        )
    )


def _drop_replayed_null_key_rows(
    merged_df: DataFrame, documents_df: DataFrame, record_type: RecordType
) -> DataFrame:
    """Drop the null-key feed rows of an earlier merge that also appear in ``documents_df``.

    A key value that overflows its column type is read as null. Such a document never matches on its key,
    so replaying it would insert a duplicate.
    """
    is_null_key_feed_row = (
        F.col(LINE_ID_COL).isNotNull() & build_document_id(record_type).isNull()
    )
    row_struct = F.struct(*documents_df.columns)
    replayed_df = documents_df.filter(is_null_key_feed_row).select(
        row_struct.alias("document")
    )
    return merged_df.filter(~is_null_key_feed_row).union(
        merged_df.filter(is_null_key_feed_row).join(
            replayed_df, row_struct == replayed_df.document, "left_anti"
        )
    )


def publish_merged(
    target_df: DataFrame, feed_df: DataFrame, record_type: RecordType, output_path: str
) -> DataFrame:
    """Upsert the feed into ``target_df`` and publish the result, replacing the table at ``output_path``.

    The result includes the audit columns ``line_id`` and ``n_replaced``. ``target_df`` may be the result of
    an earlier merge, including the one at ``output_path``.
    """
    documents_df = _materialize_feed_documents(target_df, feed_df, record_type)
    if LINE_ID_COL in target_df.columns:
        target_df = _drop_replayed_null_key_rows(
            target_df, documents_df, record_type
        ).drop(LINE_ID_COL, "n_replaced")
    return publish(
        TableUpsert(target_df, documents_df, record_type).audited_rows(), output_path
    )
