"""Bulk load the document store from the batch tables or a complete feed."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.operators.upserts import table_to_documents
from loanloom.runtime.concurrency import map_concurrently
from loanloom.schemas import EXTRA_FIELDS_COL, RECORD_TYPES, LoanTables, RecordType
from loanloom.sinks.store import Database
from loanloom.sinks.versions import publish, read_published
from loanloom.sources import feed


def _next_batch_id() -> int:
    """Return a timestamp-based batch id greater than those of earlier loads and of any stream."""
    return time.time_ns() // 1000


def _null_key_path(database: Database, record_type: RecordType) -> str:
    return f"{database.path}/keyless/{record_type.table}"


def backfill(tables: LoanTables, database: Database) -> None:
    """Upsert one document per key from each batch table, quarantining rows with a null in any key column.

    Feed documents take precedence, whether they arrived before or after the backfill.
    """
    batch_id = _next_batch_id()

    def load_collection(record_type: RecordType) -> None:
        table_df = tables.by_record()[record_type]
        database[record_type.collection].load(
            table_to_documents(table_df, record_type), batch_id
        )
        publish(
            table_df.filter(" OR ".join(f"{name} IS NULL" for name in record_type.key)),
            _null_key_path(database, record_type),
        )

    map_concurrently(database.spark, load_collection, RECORD_TYPES)


def read_null_key_rows(database: Database, record_type: RecordType) -> DataFrame:
    """Read the rows that the last backfill quarantined for having a null key column."""
    return read_published(database.spark, _null_key_path(database, record_type))


def load_feed(
    lines_df: DataFrame,
    database: Database,
    record_types: Sequence[RecordType] = RECORD_TYPES,
) -> None:
    """Upsert the valid lines of a complete feed. No shuffle is needed."""
    batch_id = _next_batch_id()

    def load_collection(record_type: RecordType) -> None:
        parsed_df = feed.parse_lines_by_type(
            record_type, lines_df, record_type.columns
        ).withColumn(EXTRA_FIELDS_COL, feed.extra_fields())
        database[record_type.collection].upsert(
            feed.select_records(parsed_df, record_type), batch_id
        )

    map_concurrently(database.spark, load_collection, record_types)
