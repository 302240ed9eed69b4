"""A merge-on-read Parquet table with upsert support.

Upserts are append-only, so their cost scales with the batch size rather than the table size.
Reads deduplicate by keeping the highest version of each key. This makes upserts idempotent, so a
batch is safe to retry after a failure. Periodic compaction rewrites the current rows as the
``base`` of a new table version. Only one writer at a time is supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.upserts import get_latest_matching, get_latest_per_key
from loanloom.runtime.filesystem import StoragePath
from loanloom.runtime.literals import create_local_df
from loanloom.schemas import to_ddl
from loanloom.sinks.versions import (
    INITIAL,
    find_current_version,
    new_version,
    list_superseded_versions,
)

BATCH_ID_COL = "batch_id"

# Number of upserts between compaction checks. A table is compacted when its upserts are larger than
# its base, so these compactions write at most twice the upserted volume in total. It is also
# compacted when there are so many upsert files that listing them slows down every read.
BATCHES_PER_CHECK = 64
MOST_UPSERT_FILES = 20_000

_BASE = "base"
_UPSERTS = "upserts"


class KeyedTable:
    """A table with the given ``columns``, where the row with the highest ``version`` per ``key`` is current.

    Args:
        version: SQL expression for the row version. It may reference ``batch_id``, the ID of the
            upsert that wrote the row, and defaults to that column.
        deleted: SQL predicate identifying tombstones, the rows that mark their key as deleted.
        sorted_by: Column to sort the files by, enabling data skipping for filters on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        version: str = BATCH_ID_COL,
        deleted: str = "false",
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = dict(columns)
        self.key = list(key)
        self.version = version
        self._is_present = f"NOT ({deleted})"
        self._stored_columns = {**columns, BATCH_ID_COL: "bigint"}
        self._sorted_by = sorted_by
        self._own_folders: set[str] = set()

    def history(self) -> DataFrame:
        """Return all stored rows with their ``batch_id``, including superseded rows."""
        return self._scan(self._parts(self._folder()))

    def read(
        self, condition: Column | None = None, key_condition: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by the given conditions.

        ``key_condition`` is applied before deduplication, so it must evaluate the same for all versions of a key.
        If there have been no upserts since the last rewrite, this is a plain scan.
        """
        data_dirs = self._parts(self._folder())
        stored_df = (
            self._scan(data_dirs)
            if key_condition is None
            else self._scan(data_dirs).filter(key_condition)
        )
        if _UPSERTS not in data_dirs:
            current_df = stored_df if condition is None else stored_df.filter(condition)
        elif condition is None:
            current_df = get_latest_per_key(stored_df, self.key, self.version)
        else:
            current_df = get_latest_matching(
                stored_df, self.key, self.version, condition
            )
        return current_df.filter(self._is_present).selectExpr(*self.columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which may contain duplicate keys."""
        if self._is_due_for_compaction():
            self.compact()
        version_dir = self._folder()
        batch_df = self._as_stored(rows, batch_id)
        if not StoragePath(self.spark, version_dir).exists():
            self._own_folders.add(version_dir)
        batch_df = (
            batch_df.sortWithinPartitions(self._sorted_by)
            if self._sorted_by
            else batch_df
        )
        batch_df.write.mode("append").parquet(f"{version_dir}/{_UPSERTS}/{batch_id}")

    def load(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, which must have unique keys. For a new table, write them directly as the base."""
        if self._parts(self._folder()):
            self.upsert(rows, batch_id)
        else:
            self._rewrite(self._as_stored(rows, batch_id))

    def compact(self) -> None:
        """Rewrite the table, dropping superseded and deleted rows."""
        self._rewrite(
            get_latest_per_key(self.history(), self.key, self.version).filter(
                self._is_present
            )
        )

    def _folder(self) -> str:
        return find_current_version(self.spark, self.path) or f"{self.path}/{INITIAL}"

    def _parts(self, version_dir: str) -> dict[str, str]:
        return {
            name: f"{version_dir}/{name}"
            for name in StoragePath(self.spark, version_dir).subfolders()
        }

    def _scan(self, data_dirs: Mapping[str, str]) -> DataFrame:
        schema = to_ddl(self._stored_columns)
        if not data_dirs:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *data_dirs.values(), recursiveFileLookup=True
        )

    def _as_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        cast_exprs = [
            f"cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in self._stored_columns.items()
        ]
        return rows.withColumn(BATCH_ID_COL, F.lit(batch_id)).selectExpr(*cast_exprs)

    def _is_due_for_compaction(self) -> bool:
        version_dir = self._folder()
        upserts_dir = StoragePath(self.spark, f"{version_dir}/{_UPSERTS}")
        base_dir = StoragePath(self.spark, f"{version_dir}/{_BASE}")
        n_upserts = upserts_dir.entry_count()
        if n_upserts == 0 or n_upserts % BATCHES_PER_CHECK:
            return False
        return (
            not base_dir.exists()
            or upserts_dir.size() > base_dir.size()
            or upserts_dir.file_count() > MOST_UPSERT_FILES
        )

    def _rewrite(self, current_df: DataFrame) -> None:
        with new_version(self.spark, self.path) as version_dir:
            output_df = (
                current_df.sort(self._sorted_by, *self.key)
                if self._sorted_by
                else current_df
            )
            output_df.write.parquet(f"{version_dir}/{_BASE}")
        self._own_folders.add(version_dir)
        for superseded_dir in self._own_folders.intersection(
            list_superseded_versions(self.spark, self.path)
        ):
            StoragePath(self.spark, superseded_dir).remove()
