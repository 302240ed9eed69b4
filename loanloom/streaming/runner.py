"""Base classes that define the lifecycle of all streaming jobs."""

import json
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.errors import LoanloomError
from loanloom.runtime.filesystem import StoragePath
from loanloom.runtime.session import get_shuffle_partitions, temporary_settings
from loanloom.sinks.keyed_table import KeyedTable
from loanloom.sources.feed import text_to_feed_lines
from loanloom.streaming.source import FeedSource

BATCH_SECONDS = 60

# Defaults; values set on the session take precedence.
_STATE_SETTINGS = {
    # Keep state on the executors' disks and copy only its changelog to the checkpoint directory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark rejects chained stateful operators because a watermark could drop rows between them. No job uses one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


class FeedJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output``.

    When restarted with the same ``output``, it resumes after the last committed batch. Spark may replay
    an uncommitted batch, so ``process`` must be idempotent.
    """

    # Cap on shuffle partitions. Jobs with small state set this to avoid thousands of empty tasks per batch.
    most_partitions: int | None = None

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._progress = f"{output}/_progress/{type(self).__name__}"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def has_run(self) -> bool:
        """Return whether the job has ever been started with this ``output``."""
        return StoragePath(self.spark, self._progress).exists()

    def _numbered(self, text_df: DataFrame, batch_id: int) -> DataFrame:
        """Convert raw text to feed lines with IDs continuing from the previous batch. A replayed batch gets the same IDs."""
        state_file = StoragePath(self.spark, f"{self._progress}/line_ids.json")
        last_batch = (
            json.loads(state_file.read_text())
            if batch_id > 0
            else {"batch_id": 0, "first": 0}
        )
        first_line_id = (
            last_batch["first"]
            if last_batch["batch_id"] == batch_id
            else last_batch["next"]
        )
        lines_df = text_to_feed_lines(text_df, first_line_id)
        state_file.replace_text(
            json.dumps(
                {
                    "batch_id": batch_id,
                    "first": first_line_id,
                    "next": first_line_id + lines_df.count(),
                }
            )
        )
        return lines_df

    def _writer(self, source: FeedSource) -> DataStreamWriter:
        return source.stream(self.spark).writeStream.foreachBatch(
            lambda batch_df, batch_id: self.process(
                self._numbered(batch_df, batch_id) if source.is_raw else batch_df,
                batch_id,
            )
        )

    def _start(self, source: FeedSource, **trigger_options: object) -> StreamingQuery:
        """Start the query, which captures the session configuration at start time."""
        partition_limits = (
            get_shuffle_partitions(self.spark),
            self.most_partitions,
            source.most_partitions,
        )
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in _STATE_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(
            min(limit for limit in partition_limits if limit)
        )
        with temporary_settings(self.spark, settings):
            return (
                self._writer(source)
                .trigger(**trigger_options)
                .start(checkpointLocation=self._progress)
            )

    def start(
        self, source: FeedSource, batch_seconds: float = BATCH_SECONDS
    ) -> StreamingQuery:
        """Process a batch every ``batch_seconds`` until the returned query is stopped."""
        return self._start(
            source, processingTime=f"{round(batch_seconds * 1000)} milliseconds"
        )

    def catch_up(self, source: FeedSource) -> Self:
        """Process all currently available data, then stop."""
        self._start(source, availableNow=True).awaitTermination()
        return self


class StatefulJob(FeedJob):
    """A job backed by Spark's state store that upserts each batch's changes into ``table``."""

    # Whether ``transform`` reads ``line_id``, which raw text lines do not have yet.
    needs_line_ids = True

    def __init__(self, spark: SparkSession, output: str, table: KeyedTable):
        super().__init__(spark, output)
        self.table = table

    @abstractmethod
    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Transform the stream of lines into the stream of updates passed to ``process``."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, source: FeedSource) -> DataStreamWriter:
        if self.needs_line_ids and source.is_raw:
            raise LoanloomError(
                f"{type(self).__name__} needs line ids: let it follow the numbered-lines table"
            )
        stream_df = source.stream(self.spark)
        lines_df = (
            text_to_feed_lines(stream_df, first_line_id=None)
            if source.is_raw
            else stream_df
        )
        return (
            self.transform(lines_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
