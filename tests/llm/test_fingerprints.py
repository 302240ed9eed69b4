"""Tests for bucketing and block encoding of fingerprint records."""

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import fingerprints


@pytest.mark.parametrize("n_buckets", [1, 300, 40_000_000])
def test_block_encoding_preserves_records_and_bucket_assignments(n_buckets):
    records = np.zeros(2000, fingerprints.FINGERPRINT_FIELDS)
    records["hash"], records["doc_id"] = np.random.default_rng(0).integers(
        2**63, size=2000
    ), np.arange(-1000, 1000)
    buckets = fingerprints._hash_to_bucket(records["hash"], n_buckets)
    blocks = pa.record_batch(
        list(fingerprints._encode_blocks(records, buckets)), ["bucket", "block"]
    )
    assert sorted(
        fingerprints._decode_blocks(blocks[::-1], records.dtype).tolist()
    ) == sorted(records.tolist())
    for row_index, bucket in enumerate(blocks["bucket"].to_pylist()):
        decoded = fingerprints._decode_blocks(blocks.slice(row_index, 1), records.dtype)
        assert decoded.tolist() == records[buckets == bucket].tolist()


def test_hot_fingerprint_does_not_skew_buckets():
    records = np.zeros(30_000, fingerprints.FINGERPRINT_FIELDS)
    records["doc_id"] = np.arange(len(records))
    records["hash"] = np.where(records["doc_id"] % 3, records["doc_id"], 0)
    buckets = fingerprints._assign_buckets(records, 50)
    assert np.bincount(buckets).max() < 800
    assert list(records["count"] == fingerprints.COMMON_THRESHOLD) == list(
        records["hash"] == 0
    )
