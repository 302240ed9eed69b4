"""Tests for winnowing-based decontamination against brute-force n-gram matching."""

import random
import re

import numpy as np
import pytest

from loanloom.llm import decontamination
from loanloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from loanloom.llm.tables import settled
from loanloom.runtime.literals import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    assign_random_ids,
    generate_words,
    positions_to_spans,
    sliding_windows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def compute_expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        size = min(10, len(tokenize(item_text)))
        item_ngrams = set(sliding_windows(tokenize(item_text), size)) if size else set()
        for start, ngram in enumerate(sliding_windows(words, size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        positions_to_spans(matched_positions),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
    )


def make_benchmark_df(spark, items: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize("window", range(1, 14))
def test_winnow_selects_same_fingerprint_and_offset_for_identical_windows(window):
    rng = np.random.default_rng(window)
    for _ in range(50):
        hashes = rng.integers(0, 2**63, 3, np.uint64)[rng.integers(0, 3, 40)]
        start = rng.integers(0, len(hashes) - window)
        (offset,), (fingerprint,) = winnow(
            hashes[start : start + window], np.array([0, window]), window
        )
        assert (start + offset, fingerprint) in zip(
            *winnow(hashes, np.array([0, len(hashes)]), window)
        )


def test_find_contamination_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)
    passages = [
        generate_words(rng, length) for length in (1, 2, 3, 6, 9, 10, 11, 40, 40)
    ] + [generate_words(rng, 300, 1)]
    items = [(i + 5, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[7],
        (None, " ".join(passages[8][5:])),
        (1, None),
        (2, " ?! "),
        (3, "A a, " * 20),
        (5, "😀 X"),
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 60_000, 1) + passages[5])]
    for words in passages * 6:
        excerpt = words[rng.choice((0, 0, 1, 7)) :][: rng.choice((9, 10, 11, 40))]
        parts = (
            generate_words(rng, rng.randrange(3))
            + excerpt
            + generate_words(rng, rng.randrange(3))
            + excerpt[-10:]
        )
        texts.append(
            rng.choice([" ", ",\n", "_"]).join(parts).replace("w", rng.choice("wW"))
        )
    rows = assign_random_ids(rng, texts)
    rows += [
        rows[-2],
        (None, texts[-2]),
        (None, texts[-3]),
        (rows[-4][0], "another text under a used id"),
    ]

    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(
        result_df.drop("text_hash"),
        [
            (doc_id, *compute_expected_contamination(text, items))
            for doc_id, text in rows
        ],
    )


def test_shared_instruction_prefix_does_not_cause_join_explosion(
    spark, as_if_large, monkeypatch
):
    row_counts = []

    def record_row_count(df, purpose):
        materialized_df = settled(df, purpose)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(decontamination, "settled", record_row_count)
    instruction = (
        "read the question below and then choose the best of these four answers"
    )
    items = [(item_id, f"{instruction} q{item_id}") for item_id in range(200)]
    rows = [
        (doc_id, f"{instruction if doc_id % 2 else instruction[:48]} d{doc_id}")
        for doc_id in range(200)
    ]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(
        result_df.drop("text_hash"),
        [
            (doc_id, *compute_expected_contamination(text, items))
            for doc_id, text in rows
        ],
    )
    assert max(row_counts) < 10 * len(rows)


def test_drops_only_contaminated_rows_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, "What is two plus two?"),
            (1, "two plus three"),
            (None, "TWO plus two"),
            (2, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(0, "two plus two")])
    )
    assert_rows(
        clean_df.select("doc_id", "text", "text_hash"),
        [(1, "two plus three", "clash"), (2, None, "clash")],
    )


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(0, "a")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert_rows(result_df.drop("text_hash"), [(1, 2, [], 0, [])])
