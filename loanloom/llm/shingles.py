"""Build pruned shingle sets for a similarity join and group them into connected components of candidates.

Nearly all distances between shingle sets are 1, so a pivot can only distinguish documents that are
similar to it. Before pivots are sampled, the corpus is therefore split into components. No similar pair
can span two components, because similar sets share one of their rarest shingles (the prefix filter of
Chaudhuri, Ganti and Kaushik, 2006).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import (
    run_start_mask,
    hash_ngrams,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from loanloom.llm.batches import Columns, to_list_array
from loanloom.llm.components import connected_components
from loanloom.llm.copies import DistinctTexts
from loanloom.llm.fingerprints import (
    COMMON_THRESHOLD,
    FINGERPRINT_FIELDS,
    FingerprintSearch,
)
from loanloom.llm.tables import join_lookup, settled
from loanloom.llm.words import Words

_RECORD_DTYPE = np.dtype(FINGERPRINT_FIELDS)
# Set on all shingle hashes. Each document has one header record without this bit, which stores its set size.
_SHINGLE_FLAG = np.uint64(1 << 63)
_BYTES_PER_WORD = 6


def _shingle_records(n_words: int, batch: pa.RecordBatch) -> np.ndarray:
    words = Words.split(batch["text"])
    # Pad non-empty texts shorter than ``n_words`` so that they produce exactly one shingle.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, n_words), 0)
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], lengths - words.counts), 0
    )
    n_windows = np.maximum(lengths - n_words + 1, 0)
    shingles = (
        mix64(
            hash_ngrams(padded, n_words)[
                concat_ranges(np.cumsum(lengths) - lengths, n_windows)
            ]
        )
        | _SHINGLE_FLAG
    )
    for doc_shingles in np.split(shingles, np.cumsum(n_windows)):
        doc_shingles.sort()
    doc_indices = lengths_to_segment_ids(n_windows)
    is_first = run_start_mask(doc_indices, shingles)
    sizes = np.bincount(doc_indices[is_first], minlength=len(batch))
    doc_ids = batch["doc_id"].to_numpy()
    records = np.zeros(len(batch) + sizes.sum(), _RECORD_DTYPE)
    records["hash"] = np.concatenate((sizes.astype(np.uint64), shingles[is_first]))
    records["doc_id"] = np.concatenate((doc_ids, np.repeat(doc_ids, sizes)))
    records["count"][: len(batch)] = COMMON_THRESHOLD
    return records


def _records_to_sets(percent: int, records: np.ndarray) -> Columns:
    records = records.take(
        stable_argsort((records["doc_id"] - records["doc_id"].min()).view(np.uint64))
    )
    is_shingle = records["hash"] >= _SHINGLE_FLAG
    headers = records.compress(~is_shingle)
    n_shared = find_runs(run_start_mask(records["doc_id"]))[1] - 1
    sizes = headers["hash"].astype(np.int64)
    # A match must overlap ``percent`` of the set. Unshared shingles are the rarest, so they fill the prefix first.
    n_rarest = np.maximum(n_shared - np.maximum(-(-percent * sizes // 100), 1) + 1, 0)
    shared = records.compress(is_shingle & np.repeat(n_rarest > 0, n_shared + 1))
    n_shared[n_rarest == 0] = 0
    hash_order = np.argsort(shared["hash"])
    frequency_order = hash_order[
        stable_argsort(
            (
                lengths_to_segment_ids(n_shared) * (COMMON_THRESHOLD + 1)
                + shared["count"]
            )[hash_order]
        )
    ]
    return (
        headers["doc_id"],
        sizes,
        to_list_array(shared["hash"][frequency_order].view(np.int64), n_shared),
        n_rarest,
    )


def _deduplicate_records(records: np.ndarray) -> np.ndarray:
    """Deduplicate hash-sorted records. Duplicates arise when the same row appears in multiple partitions."""
    doc_indices = np.unique(records["doc_id"], return_inverse=True)[1]
    doc_order = stable_argsort(doc_indices)
    is_first = np.empty(len(records), bool)
    is_first[doc_order] = run_start_mask(
        doc_indices[doc_order], records["hash"][doc_order]
    )
    return records.compress(is_first)


def build_shingle_sets(corpus: DistinctTexts, n_words: int, percent: int) -> DataFrame:
    """Return each distinct text's ``doc_id``, ``n_shingles`` and the 64-bit shingle hashes it shares with others.

    ``shared`` lists the hashes from rarest to most common. Any two sets that are ``percent`` similar overlap in
    their prefixes of length ``n_rarest``. If a text shares too few shingles to match, ``shared`` is empty and
    ``n_rarest`` is 0.
    """
    search = FingerprintSearch(
        _RECORD_DTYPE,
        _BYTES_PER_WORD,
        extract=partial(_shingle_records, n_words),
        relabel=_deduplicate_records,
        summarise=partial(_records_to_sets, percent),
        schema="doc_id bigint, n_shingles bigint, shared array<bigint>, n_rarest int",
    )
    return settled(search.run(corpus.texts, corpus.n_bytes), "shingle-sets")


def find_candidate_components(shingle_sets: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and component id (``island``) of each set that may have a match.

    Each prefix shingle links its documents to a single hub, which avoids generating all pairs.
    """
    prefix_shingles = shingle_sets.select(
        "doc_id", F.explode(F.slice("shared", 1, "n_rarest")).alias("shingle")
    )
    hubs = prefix_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n_sets")
    )
    hubs = settled(hubs.filter("n_sets > 1").drop("n_sets"), "shingle-hubs")
    components = connected_components(
        join_lookup(prefix_shingles, hubs, ["shingle"])
        .filter("doc_id != hub")
        .select("doc_id", "hub")
    )
    return components.unionAll(components.select("root", "root").distinct()).toDF(
        "doc_id", "island"
    )
