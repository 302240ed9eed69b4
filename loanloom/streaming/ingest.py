"""Feed ingestion: route valid records to their collections and quarantine all other lines."""

import logging
import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.reshape import union_all
from loanloom.runtime.concurrency import run_concurrently
from loanloom.runtime.literals import create_local_df
from loanloom.runtime.scratch import cached
from loanloom.schemas import (
    BORROWER_ID_COL,
    COLLECTION_COL,
    COLUMN_TYPES,
    DOC_ID_COL,
    EXTRA_FIELDS_COL,
    LINE_ID_COL,
    RECORD_TYPES,
    to_ddl,
)
from loanloom.sinks.keyed_table import BATCH_ID_COL, KeyedTable
from loanloom.sinks.store import DEFAULT_DATABASE, Database
from loanloom.sources import feed
from loanloom.streaming.arrivals import OverwriteAudit
from loanloom.streaming.runner import FeedJob
from loanloom.streaming.source import FeedSource

log = logging.getLogger(__name__)

_BATCH_LOG_COLUMNS = {
    BATCH_ID_COL: "bigint",
    "started_at": "timestamp",
    "n_received": "bigint",
    "n_invalid": "bigint",
    **{f"n_{record_type.collection}": "bigint" for record_type in RECORD_TYPES},
    **{f"seconds_{record_type.collection}": "double" for record_type in RECORD_TYPES},
    "seconds_total": "double",
}


class LineNumbering(FeedJob):
    """Assigns IDs to raw text lines and writes them to Parquet as a ``source`` for other jobs.

    A batch retried after a failure writes duplicate lines with the same IDs, which does not affect
    jobs that deduplicate by ID.
    """

    @property
    def source(self) -> FeedSource:
        return FeedSource(f"{self.output}/numbered_lines", "parquet")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("append").parquet(f"{self.source.path}/{batch_id}")

    def read(self) -> DataFrame:
        return feed.read_feed(self.spark, self.source.path, "parquet").dropDuplicates(
            [LINE_ID_COL]
        )


class Quarantine(FeedJob):
    """Stores every invalid line unchanged, along with its rejection ``reason``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        columns = {LINE_ID_COL: "bigint", "reason": "string", "line_text": "string"}
        self._table = KeyedTable(spark, f"{output}/quarantine", columns, [LINE_ID_COL])

    def add(self, parsed_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(parsed_df.filter("reason IS NOT NULL"), batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.add(feed.parse_lines(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class Ingest(FeedJob):
    """Upserts the feed into the three collections of a database, and logs each batch's counts and timings.

    A batch is parsed once and appended without shuffling or reading existing data, so its cost is
    independent of collection size and key skew.

    Args:
        track_arrivals: also maintain ``arrivals``, the audit log of all valid lines, including superseded ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        database: str = DEFAULT_DATABASE,
        track_arrivals: bool = False,
    ):
        super().__init__(spark, output)
        self.database = Database(spark, output, database)
        self.quarantine = Quarantine(spark, output)
        self.arrivals = OverwriteAudit(spark, output) if track_arrivals else None
        self.batch_log = KeyedTable(
            spark,
            f"{output}/batch_log",
            _BATCH_LOG_COLUMNS,
            [BATCH_ID_COL],
            "started_at",
        )

    def _store_records(self, parsed_df: DataFrame, batch_id: int) -> list[float]:
        """Upsert the collections sequentially, children first, and return each write's duration in seconds."""
        durations = []
        for record_type in RECORD_TYPES:
            timer_start = time.monotonic()
            self.database[record_type.collection].upsert(
                feed.select_records(parsed_df, record_type), batch_id
            )
            durations.append(time.monotonic() - timer_start)
        return durations

    def _store_side_tables(self, parsed_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(parsed_df, batch_id)
        if self.arrivals:
            self.arrivals.add(parsed_df, batch_id)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        timer_start = time.monotonic()
        raw_text_cols = {
            EXTRA_FIELDS_COL: feed.extra_fields(),
            "line_text": F.expr("if(reason IS NULL, NULL, line_text)"),
        }
        with cached(
            feed.parse_lines(batch_df, COLUMN_TYPES).withColumns(raw_text_cols)
        ) as parsed_df:
            counts = dict(parsed_df.groupBy(COLLECTION_COL).count().collect())
            durations, _ = run_concurrently(
                self.spark,
                lambda: self._store_records(parsed_df, batch_id),
                lambda: self._store_side_tables(parsed_df, batch_id),
            )
        valid_counts = [
            counts.get(record_type.collection, 0) for record_type in RECORD_TYPES
        ]
        total_seconds = time.monotonic() - timer_start
        log_entry = (
            batch_id,
            started_at,
            sum(counts.values()),
            counts.get(None, 0),
            *valid_counts,
            *durations,
            total_seconds,
        )
        log.info(
            "ingested %s",
            ", ".join(
                f"{name}={value}" for name, value in zip(_BATCH_LOG_COLUMNS, log_entry)
            ),
        )
        self.batch_log.upsert(
            create_local_df(self.spark, [log_entry], to_ddl(_BATCH_LOG_COLUMNS)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per document, with its key's ``first_line_id`` and ``n_lines`` if arrivals are tracked."""
        documents_df = self.database.summary().drop("n_source_rows")
        return (
            documents_df.join(
                self.arrivals.per_key(), [COLLECTION_COL, DOC_ID_COL], "left"
            )
            if self.arrivals
            else documents_df
        )

    def outcomes(self) -> DataFrame:
        """Return all documents, plus invalid lines with their ``reason``. ``line_no`` is the 1-based position in a raw feed."""
        outcomes_df = union_all(
            [self.database.summary(), self.quarantine.read().drop("line_text")]
        )
        return outcomes_df.selectExpr(
            f"{LINE_ID_COL} + 1 AS line_no",
            COLLECTION_COL,
            DOC_ID_COL,
            BORROWER_ID_COL,
            "amount",
            "reason",
        )
