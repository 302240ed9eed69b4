"""Labeled applications, encoded once and partitioned for iterative training."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.encoding import Encoding
from loanloom.operators.breakdowns import compute_label_frequencies
from loanloom.operators.features import FeatureTable
from loanloom.operators.splits import SPLIT_COL, with_split
from loanloom.runtime.scratch import checkpoint_df
from loanloom.schemas import BORROWER_ID_COL, LABEL_COL

_MIN_ROWS_PER_PARTITION = 1_250
_MAX_ROWS_PER_PARTITION = 1_000_000
_MAX_CONCURRENT_FITS = 9
# A single fit exceeds this partition count only to keep partitions within the row limit.
_MAX_BALANCED_PARTITIONS = 12
# Each running fit caches its own copy of the rows in executor memory.
_MAX_CACHED_ROWS_PER_CORE = 750_000


def choose_partition_count(n_rows: int, n_fits: int = 1) -> int:
    """Return the number of training partitions for ``n_fits`` concurrent fits.

    Each pass costs the time to process one partition plus the time to merge statistics across
    partitions, so the optimal count initially grows with the square root of the row count. However, more rows also
    add nodes to deep trees, and every partition shuffles a histogram per node, so the count is then capped
    until partitions become too large. Concurrent fits share the cores, so each needs fewer partitions.
    """
    size_factor = min(n_rows / _MIN_ROWS_PER_PARTITION, _MAX_BALANCED_PARTITIONS**2)
    balanced_count = math.sqrt(size_factor / min(n_fits, _MAX_CONCURRENT_FITS))
    return max(1, round(balanced_count), math.ceil(n_rows / _MAX_ROWS_PER_PARTITION))


def _repartition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort ``df`` so that its layout depends only on the borrower IDs.

    Tree models sample per partition, so this ensures the same rows produce the same model
    regardless of storage layout or cluster.
    """
    return df.repartition(n_partitions, BORROWER_ID_COL).sortWithinPartitions(
        BORROWER_ID_COL
    )


def default_class(labeled_df: DataFrame) -> int:
    """Return the class index of label 1 when labels are indexed by descending frequency."""
    index_by_label = {
        row[LABEL_COL]: row["label_index"]
        for row in compute_label_frequencies(labeled_df).collect()
    }
    return index_by_label.get(1, 1)


@dataclass(frozen=True)
class Examples:
    """Checkpointed rows of ``sk_id_curr``, ``label`` and ``features``."""

    rows: DataFrame
    encoding: Encoding
    n_rows: int
    n_partitions: int

    @classmethod
    def encode(
        cls, labeled_df: DataFrame, encoding: Encoding, n_rows: int
    ) -> "Examples":
        """Encode and checkpoint ``labeled_df``, which has ``n_rows`` rows."""
        n_partitions = choose_partition_count(n_rows)
        encoded_df = encoding.encode(
            _repartition_deterministically(labeled_df, n_partitions),
            BORROWER_ID_COL,
            LABEL_COL,
        )
        return cls(checkpoint_df(encoded_df), encoding, n_rows, n_partitions)

    @classmethod
    def of(
        cls, features: FeatureTable, use_id: bool = True, n_slots: int | None = None
    ) -> "Examples":
        """Encode all columns of a feature table; see ``Encoding.of`` for the arguments."""
        return cls.encode(
            features.unfilled,
            Encoding.of(features.unfilled, use_id, n_slots),
            features.n_rows,
        )

    def part(self, split: str) -> DataFrame:
        """Return the ``train`` or ``test`` split."""
        return with_split(self.rows).filter(F.col(SPLIT_COL) == split)

    def for_many_fits(self) -> "Examples":
        """Return these examples partitioned for concurrent fits.

        Partitioning does not depend on the number of fits, so a grid point gets the same score in any grid.
        """
        n_partitions = choose_partition_count(self.n_rows, _MAX_CONCURRENT_FITS)
        if n_partitions == self.n_partitions:
            return self
        return replace(
            self,
            rows=checkpoint_df(_repartition_deterministically(self.rows, n_partitions)),
            n_partitions=n_partitions,
        )

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits needed to saturate the cores, limited by memory but at least two."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        max_cached_fits = n_cores * _MAX_CACHED_ROWS_PER_CORE // max(1, self.n_rows)
        return max(
            2,
            min(
                _MAX_CONCURRENT_FITS, 3 * n_cores // self.n_partitions, max_cached_fits
            ),
        )
