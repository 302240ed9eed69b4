"""Streaming sources for the feed: a landing directory or a replay of a stored feed."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.runtime.filesystem import StoragePath
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.schemas import LINE_ID_COL, to_ddl
from loanloom.sources.feed import LINE_COLUMNS, read_feed
from loanloom.sources.tables import estimate_task_count
from loanloom.sources.text_lines import with_file_metadata

# A backlog is processed in batches of this size, so a failure loses at most one batch of work.
MAX_BYTES_PER_BATCH = 64 * 2**30
MAX_FILE_AGE_DAYS = 36_500


@dataclass(frozen=True)
class FeedSource:
    """A landing directory for feed files.

    Attributes:
        format: ``text`` for raw lines, which are numbered on read and take their timestamp from their file;
            ``json`` or ``parquet`` for rows of ``line_id``, ``sent_at`` and ``line_text``.
        files_per_batch: maximum files per batch; overrides ``bytes_per_batch``.
        most_partitions: maximum shuffle partitions, for a feed that is known to stay small.
        bytes_per_batch: maximum bytes per batch, unless a single file is larger.
        remembered_days: ``maxFileAge`` in days. Spark tracks seen files for this long and skips files that are this much
            older than the newest. By default no file is skipped; lower it if millions of files arrive.
    """

    path: str
    format: str = "text"
    files_per_batch: int | None = None
    most_partitions: int | None = None
    bytes_per_batch: int = MAX_BYTES_PER_BATCH
    remembered_days: int = MAX_FILE_AGE_DAYS

    @property
    def is_raw(self) -> bool:
        return self.format == "text"

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of feed lines, or of raw text for ``text_to_feed_lines`` if ``is_raw``."""
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=f"{self.remembered_days}d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        if self.is_raw:
            return with_file_metadata(reader.text(self.path))
        return reader.load(
            self.path, self.format, to_ddl(LINE_COLUMNS), mode="FAILFAST"
        )


def create_replay_source(
    spark: SparkSession, table_path: str, least_batches: int = 3
) -> FeedSource:
    """Create a source that replays a stored Parquet table of feed lines in multiple batches.

    Bytes are divided evenly across batches, up to ``MAX_BYTES_PER_BATCH`` each. A file stream cannot split a file
    across batches, so a table with too few files is first repartitioned into more; other tables are streamed in place.
    """
    location = StoragePath(spark, table_path)
    n_bytes = location.size()
    n_files = location.file_count()
    n_batches = max(least_batches, math.ceil(n_bytes / MAX_BYTES_PER_BATCH))
    n_tasks = estimate_task_count(n_bytes / n_batches)
    if n_files >= max(n_batches, 2):
        return FeedSource(
            table_path,
            "parquet",
            most_partitions=n_tasks,
            bytes_per_batch=math.ceil(n_bytes / n_batches),
        )
    files_per_batch = min(n_tasks, spark.sparkContext.defaultParallelism)
    replay_dir = f"{create_scratch_dir(spark, 'replay')}/lines"
    read_feed(spark, table_path, "parquet").repartition(
        n_batches * files_per_batch, LINE_ID_COL
    ).write.parquet(replay_dir)
    return FeedSource(replay_dir, "parquet", files_per_batch, n_tasks)
