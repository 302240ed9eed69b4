"""Split a corpus into passages and assign them to regions so that identical byte windows share a region.

A window's minimizer is its smallest n-gram hash, so identical windows have the same minimizer. Windows whose
minimizer appears in no other document cannot be duplicates and are dropped. The rest are assigned to their
minimizer's region, identified by a block of one of the documents containing it. Adjacent minimizers in
duplicated text usually map to the same block, which produces long passages with little overlap.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    sliding_uint64,
    hash_ngrams,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from loanloom.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_slices,
)
from loanloom.llm.copies import DistinctTexts
from loanloom.llm.fingerprints import (
    COMMON_THRESHOLD,
    FINGERPRINT_FIELDS,
    FingerprintSearch,
)
from loanloom.llm.tables import settled

MIN_WINDOW_BYTES = 8

_RECORD_DTYPE = np.dtype([*FINGERPRINT_FIELDS, ("start", "<i4"), ("n_windows", "<i4")])
# Maximum number of windows in a passage or in the block that identifies a region.
_STRETCH_WINDOWS = 1024


def _gram_bytes(window: int) -> int:
    """Return an 8-byte-aligned n-gram size (~60% of a window): long enough to be rare, yet shared by many windows."""
    return 8 * max(round(0.6 * window / 8), 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _minimizer_records(window: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return one record per run of consecutive windows with the same minimizer."""
    data, bounds = flatten_bytes(batch["text"])
    ngram_bytes = _gram_bytes(window)
    hashes = hash_ngrams(
        mix64(sliding_uint64(data).astype(np.uint64)), ngram_bytes // 8, step=8
    )
    minimizers = _sliding_minimum(hashes, window - ngram_bytes + 1)
    start_limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[: len(minimizers)] = run_start_mask(minimizers)
    is_run_start[bounds] = is_run_start[start_limits] = True
    starts, lengths = find_runs(is_run_start[:-1])
    text_indices = lengths_to_segment_ids(np.diff(np.searchsorted(starts, bounds)))
    in_bounds = starts < start_limits[text_indices]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    records = np.zeros(len(starts), _RECORD_DTYPE)
    records["hash"], records["doc_id"] = (
        mix64(minimizers[starts]),
        batch["doc_id"].to_numpy()[text_indices],
    )
    records["start"], records["n_windows"] = (
        starts - bounds[text_indices],
        lengths[in_bounds],
    )
    return records


def _assign_regions(records: np.ndarray) -> np.ndarray:
    """Replace each hash with a region id. Frequent minimizers have scattered records and each get their own region."""
    starts, lengths = find_runs(run_start_mask(records["hash"]))
    block_ids = (mix64(records["doc_id"]) << np.uint64(21)) | (
        records["start"] // _STRETCH_WINDOWS
    ).astype(np.uint64)
    region_ids = np.repeat(np.minimum.reduceat(block_ids, starts), lengths)
    records["hash"] = np.where(
        records["count"] < COMMON_THRESHOLD, region_ids, records["hash"]
    )
    return records


def _locate_passages(records: np.ndarray) -> Columns:
    """Return the start offsets, window counts and regions of each document's passages."""
    records = records.take(np.lexsort((records["start"], records["doc_id"])))
    is_run_start = run_start_mask(records["doc_id"], records["hash"])
    is_run_start[1:] |= (
        records["start"][1:] != (records["start"] + records["n_windows"])[:-1]
    )
    n_windows = np.add.reduceat(records["n_windows"], np.flatnonzero(is_run_start))
    n_splits = -(-n_windows // _STRETCH_WINDOWS)
    passages = records.compress(is_run_start).repeat(n_splits)
    offsets = concat_ranges(0, n_splits) * _STRETCH_WINDOWS
    columns = (
        passages["start"] + offsets,
        np.minimum(n_windows.repeat(n_splits) - offsets, _STRETCH_WINDOWS),
        passages["hash"],
    )
    doc_starts, n_passages = find_runs(run_start_mask(passages["doc_id"]))
    return passages["doc_id"][doc_starts], *(
        to_list_array(column.astype(np.int64), n_passages) for column in columns
    )


def _extract_passages(window: int, batch: pa.RecordBatch) -> Columns:
    data, bounds = flatten_bytes(batch["text"])
    text_indices = batch["starts"].value_parent_indices().to_numpy()
    starts = batch["starts"].flatten().to_numpy()
    lengths = batch["n_windows"].flatten().to_numpy() + window - 1
    passages = to_binary_array(
        data.take(concat_ranges(bounds[text_indices] + starts, lengths)),
        lengths_to_bounds(lengths),
    )
    return (
        batch["doc_id"].take(text_indices),
        starts,
        lengths,
        batch["regions"].flatten(),
        passages,
    )


def find_candidate_passages(corpus: DistinctTexts, window: int) -> DataFrame:
    """Return candidate duplicates: ``doc_id``, ``start``, ``length``, ``region``, ``passage`` bytes and ``digest``."""
    search = FingerprintSearch(
        _RECORD_DTYPE,
        bytes_per_record=(window - _gram_bytes(window) + 2) / 2,
        extract=partial(_minimizer_records, window),
        relabel=_assign_regions,
        summarise=_locate_passages,
        schema="doc_id bigint, starts array<bigint>, n_windows array<bigint>, regions array<bigint>",
        slice_bytes=1 << 16,
    )
    # Passage locations scale with the corpus, so join the texts to them after the fingerprint shuffle is released.
    with_locations = corpus.texts.join(
        settled(search.run(corpus.texts, corpus.n_bytes), "passage-outlines"), "doc_id"
    )
    schema = "doc_id bigint, start bigint, length bigint, region bigint, passage binary"
    passages = map_slices(with_locations, partial(_extract_passages, window), schema)
    return settled(passages.withColumn("digest", F.xxhash64("passage")), "passages")
