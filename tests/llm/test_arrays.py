"""Tests for the executor-side helpers shared by all operators."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.arrays import segment_sums, stable_argsort
from loanloom.llm.batches import slice_batches
from loanloom.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, lower, generate_words, split_words


def test_word_split_respects_text_boundaries_and_lowercases_ascii_only():
    texts = ["left out", "ends", "Begins here", *EDGE_CASE_TEXTS]
    words = Words.split(pa.array(texts)[1:])
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        [word.encode() for word in split_words(lower(text))] for text in texts[1:]
    ]


def test_word_hashes_are_distinct_and_independent_of_batch_size():
    similar_words = [
        "a" * length + suffix for length in range(40) for suffix in ("b", "\0", "\0\0")
    ]
    small_batch_hashes = Words.split(pa.array([" ".join(similar_words)])).hashes()
    large_batch_hashes = Words.split(
        pa.array([" ".join(similar_words + generate_words(random.Random(0), 100_000))])
    ).hashes()
    assert len(set(small_batch_hashes)) == len(similar_words)
    assert list(small_batch_hashes) == list(large_batch_hashes[: len(similar_words)])


@pytest.mark.parametrize("highest", [1, 1000, 2**62])
def test_stable_argsort_matches_numpy(highest):
    keys = np.random.default_rng(0).integers(0, highest, 500).repeat(2)
    assert list(stable_argsort(keys)) == list(np.argsort(keys, kind="stable"))


def test_empty_segments_sum_to_zero():
    assert list(segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3]))) == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_slice_batches_preserves_rows_and_limits_slice_size():
    texts = ["abc", None, "d" * 50, "", "ef", "ghi", "jklm", "n"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], n_bytes=5)
    ]
    assert [text for chunk in slices for text in chunk] == texts
    assert all(len("".join(text or "" for text in chunk[:-1])) <= 5 for chunk in slices)
