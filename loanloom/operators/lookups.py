"""Look up a batch's IDs in a large table, at a cost that scales with the batch size."""

import uuid
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from loanloom.operators.skew import broadcast_if_small
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.runtime.session import get_shuffle_partitions

# Up to this many IDs are pushed down as IN filters, so the scan can skip files, row groups and pages.
MAX_IN_FILTER_IDS = 500
# Parquet pushdown falls back to a min/max range check for longer IN lists.
_IDS_PER_IN_FILTER = 10
# Keep pages small, since a page is the smallest unit the Parquet reader can fetch.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class WantedIds:
    """Distinct integer IDs to look up, and their count. ``listed`` holds them on the driver if there are few enough."""

    ids: DataFrame
    count: int
    listed: list[int] | None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "WantedIds":
        ids_df = rows.select(column).dropna().distinct()
        id_list = sorted(value for (value,) in ids_df.take(MAX_IN_FILTER_IDS + 1))
        return (
            cls(ids_df, len(id_list), id_list)
            if len(id_list) <= MAX_IN_FILTER_IDS
            else cls(ids_df, ids_df.count(), None)
        )

    def rows_in(self, df: DataFrame, n_buckets: int | None = None) -> DataFrame:
        """Filter ``df`` to rows matching these IDs. A bucketed table is never shuffled."""
        (column,) = self.ids.columns
        if self.listed is not None:
            in_lists = (
                ", ".join(f"{value}L" for value in chunk)
                for chunk in batched(self.listed, _IDS_PER_IN_FILTER)
            )
            return df.filter(
                " OR ".join(f"{column} IN ({in_list})" for in_list in in_lists)
                or "false"
            )
        if n_buckets:
            # Repartition the IDs to match the buckets; a broadcast would route every batch through the driver.
            return df.join(
                self.ids.repartition(n_buckets, column).hint("merge"),
                column,
                "left_semi",
            )
        return df.join(broadcast_if_small(self.ids, self.count), column, "left_semi")


class LookupTable:
    """A write-once copy of ``rows``, bucketed and sorted by an integer ``key``."""

    def __init__(self, rows: DataFrame, key: str):
        spark = rows.sparkSession
        table_name = f"lookup_{uuid.uuid4().hex}"
        self._key = key
        self._n_buckets = get_shuffle_partitions(spark)
        writer = (
            rows.repartition(self._n_buckets, key)
            .write.bucketBy(self._n_buckets, key)
            .sortBy(key)
        )
        writer.options(**_SMALL_PAGE_OPTIONS).saveAsTable(
            table_name, "parquet", path=f"{create_scratch_dir(spark, 'lookup')}/rows"
        )
        self._rows = spark.table(table_name)
        # The DataFrame has already resolved the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key occurs in ``batch_df``, without shuffling the lookup table."""
        return WantedIds.of(batch_df, self._key).rows_in(self._rows, self._n_buckets)
