"""Score texts with a count-based language model that may be too large to broadcast.

A model converts a text into events, such as words or bytes in context, each identified by a 64-bit key, and
assigns each event a log probability. Log probabilities for a bounded number of the most frequent events are
broadcast, which covers nearly all occurrences without a shuffle. The remaining events are counted per text
and joined with the full model, so nothing is pruned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import (
    run_start_mask,
    lengths_to_segment_ids,
    find_runs,
    segment_sums,
)
from loanloom.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_partitions,
    map_slices,
    slice_batches,
)
from loanloom.llm.tables import ROW_KEY, select_keyed_texts, settled
from loanloom.operators.skew import SkewedRows

# Maps texts to a flat array of event keys and each text's offsets into that array.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# A key and its log probability take 16 bytes.
MOST_BROADCAST_EVENTS = 1_000_000
_MAX_BUFFERED_COUNTS = 1_500_000
_EVENT_COUNTS_TYPE = "array<struct<key: bigint, times: bigint>>"


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return the ``count`` of each ``key`` across all texts, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        partial_counts = []
        for batch in slice_batches(batches, n_bytes=3 << 20):
            partial_counts.append(
                np.unique(extract_events(batch["text"])[0], return_counts=True)
            )
            if sum(len(keys) for keys, _ in partial_counts) > _MAX_BUFFERED_COUNTS:
                yield _merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield _merge_counts(partial_counts)

    counts = map_partitions(
        select_keyed_texts(docs).select("text"),
        count_partition,
        "key bigint, count bigint",
    )
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_events_by_text(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a list per text of each distinct ``key`` and its occurrence count, ``times``."""
    text_indices = lengths_to_segment_ids(np.diff(bounds))
    keys = keys[np.lexsort((keys, text_indices))]
    run_starts, counts = find_runs(run_start_mask(text_indices, keys))
    entries = pa.StructArray.from_arrays([keys[run_starts], counts], ["key", "times"])
    return to_list_array(entries, np.diff(np.searchsorted(run_starts, bounds)))


def _collect_frequent_log_probs(known_events: DataFrame) -> pd.Series:
    """Collect log probabilities by key for up to ``MOST_BROADCAST_EVENTS`` events. A count histogram avoids a sort."""
    count_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(known_events.groupBy(count_bin).count().collect(), reverse=True)
    running_totals = accumulate(n_events for _, n_events in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, running_totals)
        if total <= MOST_BROADCAST_EVENTS
    ]
    frequent = (
        known_events.where(count_bin >= top_bins[-1] if top_bins else F.lit(False))
        .select("key", "log_prob")
        .toArrow()
    )
    return pd.Series(frequent["log_prob"].to_numpy(), frequent["key"].to_numpy())


@dataclass(frozen=True)
class CountModel:
    """A trained count-based language model.

    ``known`` holds the ``key``, ``count`` and ``log_prob`` of events seen in training. ``price_unknown`` adds
    ``log_prob`` to rows with an unseen ``key``. ``n_events`` is the number of events in the training texts.
    """

    events: EventExtractor
    known: DataFrame
    price_unknown: Callable[[DataFrame], DataFrame]

    @property
    def n_events(self) -> int:
        return self.known.agg(F.sum("count")).first()[0] or 0

    def _priced_by_frequent_events(self, docs: DataFrame) -> DataFrame:
        extract_events = self.events
        log_probs_bc = docs.sparkSession.sparkContext.broadcast(
            _collect_frequent_log_probs(self.known)
        )

        def score_batch(batch: pa.RecordBatch) -> Columns:
            keys, bounds = extract_events(batch["text"])
            indices = log_probs_bc.value.index.get_indexer(keys)
            rare_positions = np.flatnonzero(indices < 0)
            rare_bounds = np.searchsorted(rare_positions, bounds)
            sums = segment_sums(
                log_probs_bc.value.to_numpy().take(indices[indices >= 0]),
                bounds - rare_bounds,
            )
            return (
                *batch.select(ROW_KEY).columns,
                np.diff(bounds),
                sums,
                _count_events_by_text(keys[rare_positions], rare_bounds),
            )

        schema = f"doc_id bigint, text_hash bigint, n_events bigint, frequent_sum double, rare {_EVENT_COUNTS_TYPE}"
        return map_slices(select_keyed_texts(docs), score_batch, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_events``, ``n_known`` and total ``log_prob`` (base 10) for each row.

        Null texts are treated as empty, and every text ends with one end-of-text event. Rows are scored
        independently, even if their ids are null or duplicated. Other columns are ignored.
        """
        partial_scores = settled(
            self._priced_by_frequent_events(docs), "partial-scores"
        )
        # The join may be skewed: a key that was rare in training can still appear in every scored text.
        rare_events = SkewedRows.detect(
            partial_scores.select("row", F.inline("rare")), ["key"]
        ).join(self.known, "left")
        weighted_log_prob = F.col("times") * F.col("log_prob")
        unknown_entry = F.when(F.isnull("log_prob"), F.struct("key", "times"))
        rare_scores = rare_events.groupBy("row").agg(
            F.sum(weighted_log_prob).alias("rare_sum"),
            F.collect_list(unknown_entry).alias("unknown"),
        )
        rare_scores = settled(rare_scores, "rare-events")
        unknown_events = self.price_unknown(
            rare_scores.select("row", F.inline("unknown"))
        )
        remaining_scores = (
            unknown_events.select(
                "row",
                weighted_log_prob.alias("log_prob"),
                F.col("times").alias("n_unknown"),
            )
            .unionAll(rare_scores.select("row", "rare_sum", F.lit(0)))
            .groupBy("row")
            .agg(
                F.sum("log_prob").alias("rest_sum"),
                F.sum("n_unknown").alias("n_unknown"),
            )
        )
        return partial_scores.join(remaining_scores, "row", "left").selectExpr(
            *ROW_KEY,
            "n_events",
            "n_events - coalesce(n_unknown, 0) AS n_known",
            "frequent_sum + coalesce(rest_sum, 0) AS log_prob",
        )
