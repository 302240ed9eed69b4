"""Test merged Burrows-Wheeler transforms against sorted rotations, and substring dedup against a brute-force scan."""

import os
import random

import pyarrow as pa
import pytest

from loanloom.llm import fingerprints, substring_dedup
from loanloom.llm.batches import flatten_bytes
from loanloom.llm.bwt import ShardSet, transform_shard
from loanloom.llm.substring_dedup import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Document,
    documents,
    assign_random_ids,
    generate_words,
    positions_to_spans,
)
from tests.support import assert_rows


def sorted_rotations(passages: list[bytes]) -> list[list[int]]:
    text = [
        *(
            symbol
            for passage in passages
            for symbol in (*(byte + 2 for byte in passage), 1)
        ),
        0,
    ]
    return sorted(text[start:] + text[:start] for start in range(len(text)))


def compute_expected_dedup(rows: list[Document], window_bytes: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window_bytes]
            for start in range(len(data) - window_bytes + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_bytes)
        }
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(data),
                len(removed_positions),
                positions_to_spans(removed_positions),
                deduplicated,
            )
        )
        seen.update(windows)
    return results


def generate_corpus(rng: random.Random) -> list[Document]:
    def generate_text(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words))

    source = generate_text(6000)
    boilerplate = generate_text(15)
    excerpts = [
        source[start : start + rng.randrange(5, 120)]
        for start in rng.choices(range(2000), k=80)
    ]
    texts = [
        generate_text(rng.randrange(9)) + excerpt + generate_text(rng.randrange(9))
        for excerpt in excerpts + [boilerplate] * 250
    ]
    texts += [
        source,
        source[:9000] + "edit" + source[9000:],
        "ab" * 2000,
        "ba" * 30,
        generate_text(20) * 3,
    ]
    texts += ["y" * 49, "z" * 50]
    texts += ["".join(rng.choices("aaaaaaaaab", k=300)) for _ in range(5)]
    return assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *texts,
            "y" * 49,
            "z" * 50,
            "q" * 30,
            "q" * 30 + ".",
            *[texts[0]] * 20,
        ],
    )


@pytest.mark.parametrize(
    ("depth", "symbols_per_pass"), [(12, 1), (12, 4), (11, 3), (50, 64)]
)
def test_bwt_merge_order_matches_sorted_rotations(depth, symbols_per_pass):
    rng = random.Random(depth)
    groups = [
        [bytes(rng.choices(b"aaaaaab\0\xff", k=rng.randrange(70))) for _ in range(n)]
        for n in (6, 1, 9)
    ]
    groups.append([*groups[0][:3], b"a" * 80])
    shards = ShardSet(
        [transform_shard(*flatten_bytes(pa.array(passages))) for passages in groups]
    )
    rotations = [
        rotation for passages in groups for rotation in sorted_rotations(passages)
    ]
    prefixes = [(rotation * depth)[:depth] for rotation in rotations]

    interleave, lcp = shards.merge(depth, symbols_per_pass)
    assert shards.transform.tolist() == [rotation[-1] for rotation in rotations]
    assert interleave.tolist() == sorted(range(len(prefixes)), key=prefixes.__getitem__)
    for prev_row, row, actual_lcp in zip(interleave, interleave[1:], lcp[1:]):
        exact_lcp = len(os.path.commonprefix([prefixes[prev_row], prefixes[row]]))
        assert exact_lcp - symbols_per_pass < actual_lcp <= exact_lcp and (
            actual_lcp == depth
        ) == (exact_lcp == depth)
    first_bytes = bytes(rotations[row][0] - 2 for row in shards.rows_of_bytes())
    assert first_bytes == b"".join(
        passage for passages in groups for passage in passages
    )


def test_removes_windows_seen_in_earlier_documents(spark):
    rows = generate_corpus(random.Random(0))
    expected = compute_expected_dedup(rows, 50)
    copied_bytes = rows[-1][1].encode()
    expected_duplicates = [
        result for result in expected if result[0] in dict(rows[100:110])
    ]
    actual_df = remove_repeats(
        documents(spark, [*rows, *rows[100:110], (None, rows[-1][1])])
    )
    assert_rows(
        actual_df,
        [
            *expected,
            *expected_duplicates,
            (None, len(copied_bytes), 0, [], copied_bytes),
        ],
    )


def test_dedup_matches_reference_with_many_buckets_and_oversized_regions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(fingerprints, "RECORDS_PER_BUCKET", 2000)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(substring_dedup, "MOST_REGION_BYTES", 3000)
    rows = generate_corpus(random.Random(1))
    assert_rows(
        remove_repeats(documents(spark, rows), window_bytes=23),
        compute_expected_dedup(rows, 23),
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
