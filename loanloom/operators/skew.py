"""Skew-aware joins for cases where a few hot keys account for a large fraction of the left side.

If the right side is known to be small, it is broadcast to avoid shuffling the left side.
Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.runtime.literals import create_local_df
from loanloom.runtime.session import get_shuffle_partitions
from loanloom.schemas import to_ddl

# Broadcasting a few key columns takes about 100 MB per million rows.
MOST_BROADCAST_ROWS = 1_000_000
# Approximate row count at which a key is considered hot.
HOT_ROWS = 200_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 50

_SALT_COL = "_salt"
_N_SALTS_COL = "_n_salts"


def can_broadcast(n_rows: int) -> bool:
    return n_rows <= MOST_BROADCAST_ROWS


def broadcast_if_small(keys_df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``n_rows``, an upper bound on its row count, is within the broadcast limit."""
    return F.broadcast(keys_df) if can_broadcast(n_rows) else keys_df


@dataclass(frozen=True)
class SkewedRows:
    """A DataFrame with its hot join keys and the number of salt buckets for each.

    The choice of hot keys only affects how work is distributed, never the join result.
    """

    rows: DataFrame
    key: Sequence[str]
    hot_keys: DataFrame | None = None

    @classmethod
    def detect(cls, rows: DataFrame, key: Sequence[str]) -> "SkewedRows":
        """Detect hot keys by sampling the key columns in a single scan."""
        spark = rows.sparkSession
        keys_df = rows.select(*key)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_ROWS)
        samples_per_task = fraction * HOT_ROWS
        counts_df = (
            keys_df.sample(fraction, seed=0)
            .groupBy(*key)
            .count()
            .filter(F.col("count") >= samples_per_task)
        )
        hot_key_counts = counts_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        if not hot_key_counts:
            return cls(rows, key)
        n_partitions = get_shuffle_partitions(spark)
        salt_counts = [
            (*key_values, min(math.ceil(count / samples_per_task), n_partitions))
            for *key_values, count in hot_key_counts
        ]
        return cls(
            rows,
            key,
            create_local_df(
                spark,
                salt_counts,
                to_ddl({**dict(keys_df.dtypes), _N_SALTS_COL: "int"}),
            ),
        )

    def _with_salt_count(self, df: DataFrame) -> DataFrame:
        # Compare keys as structs so that hot keys containing nulls also match.
        hot_keys_df = F.broadcast(
            self.hot_keys.select(F.struct(*self.key).alias("_hot"), _N_SALTS_COL)
        )
        return (
            df.join(hot_keys_df, F.struct(*self.key) == F.col("_hot"), "left")
            .drop("_hot")
            .fillna(1, _N_SALTS_COL)
        )

    def join(self, other: DataFrame, how: str) -> DataFrame:
        """Join with ``other`` on the key. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins.

        Hot-key rows are salted by source partition ID, which is stable across task retries and also
        spreads out exact duplicates. Matching rows in ``other`` are replicated for each salt.
        """
        if self.hot_keys is None:
            return self.rows.join(other, list(self.key), how)
        left_df = self._with_salt_count(
            self.rows.withColumn(_SALT_COL, F.spark_partition_id())
        )
        left_df = left_df.withColumn(
            _SALT_COL, F.col(_SALT_COL) % F.col(_N_SALTS_COL)
        ).drop(_N_SALTS_COL)
        right_df = self._with_salt_count(other).withColumn(
            _SALT_COL, F.expr(f"explode(sequence(0, {_N_SALTS_COL} - 1))")
        )
        return left_df.join(
            right_df.drop(_N_SALTS_COL), [*self.key, _SALT_COL], how
        ).drop(_SALT_COL)
