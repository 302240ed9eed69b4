"""Find the fingerprints that each document shares with other documents.

Most fingerprints in a corpus are unique, so the text they cover cannot match anything. Identifying them takes
one record per fingerprint, so records are shuffled in packed blocks: they are first bucketed by hash,
and the shared ones are then bucketed again by document id.

Once a task sees a fingerprint ``COMMON_THRESHOLD`` times, no further counting is needed. One record goes to the hash
bucket to mark it as common and the rest are bucketed by document id, so frequent fingerprints cause no skew.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanloom.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    mix64,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from loanloom.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    flatten_bytes,
    map_groups,
    map_partitions,
    slice_batches,
)

# Fingerprint counts are capped at this value.
COMMON_THRESHOLD = 64
# Required record fields. ``count`` is 0 until computed; records initialized to ``COMMON_THRESHOLD`` are always returned.
FINGERPRINT_FIELDS = [("hash", "<u8"), ("doc_id", "<i8"), ("count", "u1")]

RECORDS_PER_BUCKET = 400_000
RECORDS_PER_FLUSH = 600_000

_BLOCK_SCHEMA = "bucket int, block binary"
_SIEVE_SIZE = 1 << 18


def _buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= RECORDS_PER_FLUSH:
            yield _concat_records(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _concat_records(buffer)


def _concat_records(chunks: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


def _transpose_blocks(
    data: np.ndarray, bounds: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Reshape each block of ``data`` to ``shape`` and transpose it. Adjacent blocks of equal size are batched."""
    run_starts, run_lengths = find_runs(run_start_mask(np.diff(bounds)))
    size_groups = zip(np.split(data, bounds[run_starts[1:]]), run_lengths)
    return np.concatenate(
        [
            blocks.reshape(n_blocks, *shape).swapaxes(1, 2).ravel()
            for blocks, n_blocks in size_groups
        ]
    )


def _encode_blocks(records: np.ndarray, buckets: np.ndarray) -> Columns:
    """Encode records as one block per bucket, stored by byte plane so that ids compress well.

    Larger corpora produce more and smaller blocks, so blocks are batched by size instead of built individually.
    """
    order = stable_argsort(buckets)
    starts, lengths = find_runs(run_start_mask(buckets.take(order)))
    size_order = stable_argsort(lengths)
    starts = starts[size_order]
    lengths = lengths[size_order]
    data = records.take(order.take(concat_ranges(starts, lengths))).view(np.uint8)
    bounds = lengths_to_bounds(lengths * records.itemsize)
    return buckets[order[starts]], to_binary_array(
        _transpose_blocks(data, bounds, (-1, records.itemsize)), bounds
    )


def _decode_blocks(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    sorted_blocks = batch["block"].take(
        pc.sort_indices(pc.binary_length(batch["block"]))
    )
    return _transpose_blocks(*flatten_bytes(sorted_blocks), (dtype.itemsize, -1)).view(
        dtype
    )


def _hash_to_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    return (
        ((mix64(values) >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32)
    ).astype(np.int32)


def _assign_buckets(records: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each record's bucket, marking in place the fingerprints that are common within ``records``."""
    hashes = records["hash"].copy()
    buckets = _hash_to_bucket(hashes, n_buckets)
    sorted_hashes = np.sort(hashes)
    shifted_hashes = sorted_hashes[COMMON_THRESHOLD - 1 :]
    common_hashes = np.unique(
        shifted_hashes[shifted_hashes == sorted_hashes[: len(shifted_hashes)]]
    )
    prefilter = np.zeros(_SIEVE_SIZE, bool)
    prefilter[common_hashes % _SIEVE_SIZE] = True
    candidates = np.flatnonzero(
        prefilter.take(hashes.view(np.int64) & (_SIEVE_SIZE - 1))
    )
    common_indices = candidates[
        common_hashes.take(
            np.searchsorted(common_hashes, hashes[candidates]), mode="clip"
        )
        == hashes[candidates]
    ]
    records["count"][common_indices] = COMMON_THRESHOLD
    rebucket_indices = np.delete(
        common_indices, np.unique(hashes[common_indices], return_index=True)[1]
    )
    buckets[rebucket_indices] = _hash_to_bucket(
        records["doc_id"][rebucket_indices], n_buckets
    )
    return buckets


def _filter_shared_records(records: np.ndarray) -> np.ndarray:
    """Return a bucket's records that are common or occur in multiple documents, sorted by hash with ``count`` set."""
    hash_prefixes = records["hash"] >> np.uint64(24)
    order = stable_argsort(hash_prefixes)
    is_unique = run_start_mask(hash_prefixes.take(order))
    is_unique[:-1] &= is_unique[1:]
    records = records.take(order[~is_unique | (records["count"] > 0).take(order)])
    records = records.take(np.argsort(records["hash"], kind="stable"))
    starts, lengths = find_runs(run_start_mask(records["hash"]))
    counts = np.maximum(
        np.minimum(lengths, COMMON_THRESHOLD),
        np.maximum.reduceat(records["count"], starts),
    )
    in_multiple_docs = np.minimum.reduceat(
        records["doc_id"], starts
    ) < np.maximum.reduceat(records["doc_id"], starts)
    records["count"] = np.repeat(counts, lengths)
    return records.compress(
        np.repeat(in_multiple_docs | (counts == COMMON_THRESHOLD), lengths)
    )


def _deduplicate_by_doc_id(batches: Batches) -> Iterator[pa.RecordBatch]:
    previous_id = None
    for batch in slice_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        is_new = run_start_mask(doc_ids)
        is_new[0], previous_id = doc_ids[0] != previous_id, doc_ids[-1]
        yield batch if is_new.all() else batch.filter(is_new)


@dataclass(frozen=True)
class FingerprintSearch:
    """A shared-fingerprint search over structured arrays of ``dtype``, which must start with ``FINGERPRINT_FIELDS``.

    ``extract`` builds records from a batch of ``doc_id`` and ``text``. ``relabel`` optionally transforms the shared
    records while they are still grouped by hash. ``summarise`` receives all shared records for a subset of
    documents, in arbitrary order, and returns columns matching ``schema``.
    """

    dtype: np.dtype
    bytes_per_record: float
    extract: Callable[[pa.RecordBatch], np.ndarray]
    summarise: Callable[[np.ndarray], Columns]
    schema: str
    relabel: Callable[[np.ndarray], np.ndarray] = np.asarray
    slice_bytes: int = 1 << 18

    def run(self, texts: DataFrame, n_bytes: int) -> DataFrame:
        """Run the search on ``texts``, about ``n_bytes`` in total. Each ``doc_id`` must identify a single text."""
        n_buckets = int(n_bytes / self.bytes_per_record / RECORDS_PER_BUCKET) + 1

        def bucket_by_hash(batches: Batches) -> Iterator[Columns]:
            for records in _buffer_records(
                map(
                    self.extract,
                    slice_batches(
                        _deduplicate_by_doc_id(batches), n_bytes=self.slice_bytes
                    ),
                )
            ):
                yield _encode_blocks(records, _assign_buckets(records, n_buckets))

        def bucket_shared_by_doc(buckets: Batches) -> Iterator[Columns]:
            for records in _buffer_records(
                self.relabel(_filter_shared_records(_decode_blocks(bucket, self.dtype)))
                for bucket in buckets
            ):
                yield _encode_blocks(
                    records, _hash_to_bucket(records["doc_id"], n_buckets)
                )

        def summarise_buckets(buckets: Batches) -> Iterator[Columns]:
            return (
                self.summarise(_decode_blocks(bucket, self.dtype)) for bucket in buckets
            )

        # Sort for determinism: a retried task must mark the same fingerprints as common and assign the same buckets.
        blocks = map_partitions(
            texts.sortWithinPartitions("doc_id"), bucket_by_hash, _BLOCK_SCHEMA
        )
        return map_groups(
            map_groups(blocks, "bucket", bucket_shared_by_doc, _BLOCK_SCHEMA),
            "bucket",
            summarise_buckets,
            self.schema,
        )
