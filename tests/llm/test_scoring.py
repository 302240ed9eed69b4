"""Test PPM scoring against a reference implementation with symbol exclusion, and unigram scoring against word counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanloom.errors import LoanloomError
from loanloom.llm import scoring
from loanloom.llm.ppm import BOUNDARY, load_ppm, train_ppm
from loanloom.llm.unigram import train_unigram
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    assign_random_ids,
    generate_words,
    split_words,
)
from tests.support import assert_rows

RNG = random.Random(0)
TRAINING_DOCS = (
    assign_random_ids(
        RNG,
        [
            *EDGE_CASE_TEXTS[:4],
            *(" ".join(generate_words(RNG, 40, 60)) for _ in range(12)),
        ],
    )
    * 2
)
SCORING_DOCS = assign_random_ids(
    RNG,
    [*EDGE_CASE_TEXTS, TRAINING_DOCS[5][1], " ".join(generate_words(RNG, 5_000, 150))],
)
SCORING_DOCS += [
    SCORING_DOCS[5],
    (None, "w1 unheard"),
    (None, "w1 unheard"),
    (SCORING_DOCS[3][0], "another text under a used id"),
]


class ReferencePpm:
    def __init__(self, texts: list[str | None], order: int, method: str):
        self.order = order
        self.seen = defaultdict(Counter)
        # A symbol's first occurrence adds to both its own count and the escape count: 1 for method C, 0.5 for D.
        self.first_count = {"C": 1.0, "D": 0.5}[method]
        for context, symbol in (event for text in texts for event in self.events(text)):
            for offset in range(order + 1):
                counts = self.seen[context[offset:]]
                counts[symbol] += 1 if symbol in counts else self.first_count

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = (
            bytes([BOUNDARY] * self.order) + lower(text).encode() + bytes([BOUNDARY])
        )
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (self.seen.get(context[offset:]) for offset in range(self.order + 1))
        ):
            escape_count = self.first_count * len(counts)
            total = (
                sum(
                    count
                    for candidate, count in counts.items()
                    if candidate not in excluded
                )
                + escape_count
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = (
                escape_prob * escape_count / total,
                excluded | counts.keys(),
            )
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


@pytest.mark.parametrize("method", ["C", "D"])
def test_reference_probabilities_sum_to_one(method):
    model = ReferencePpm([text for _, text in TRAINING_DOCS], 3, method)
    for context in (b" w1", b"zz ", b"zzz"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "method", "most_broadcast"), [(1, "C", 10**6), (6, "C", 50), (5, "D", 50)]
)
def test_ppm_scores_match_reference(spark, monkeypatch, order, method, most_broadcast):
    monkeypatch.setattr(scoring, "MOST_BROADCAST_EVENTS", most_broadcast)
    reference = ReferencePpm([text for _, text in TRAINING_DOCS], order, method)
    scores_df = train_ppm(documents(spark, TRAINING_DOCS), order, method).score(
        documents(spark, SCORING_DOCS)
    )
    expected = [
        (doc_id, len(reference.events(text)), reference.score(text))
        for doc_id, text in SCORING_DOCS
    ]
    assert_rows(scores_df.select("doc_id", "n_events", "log_prob"), expected)


def test_ppm_scores_match_reference_after_save_and_load(spark, tmp_path):
    with pytest.raises(LoanloomError, match="nothing has been published"):
        load_ppm(spark, str(tmp_path))
    train_ppm(documents(spark, TRAINING_DOCS), 3, save_to=str(tmp_path))
    reference = ReferencePpm([text for _, text in TRAINING_DOCS], 3, "D")
    scores_df = load_ppm(spark, str(tmp_path)).score(documents(spark, SCORING_DOCS))
    assert_rows(
        scores_df.select("doc_id", "log_prob"),
        [(doc_id, reference.score(text)) for doc_id, text in SCORING_DOCS],
    )


@pytest.mark.parametrize("settings", [{"order": 0}, {"order": 7}, {"method": "X"}])
def test_train_ppm_rejects_invalid_settings(spark, settings):
    with pytest.raises(LoanloomError, match="must be"):
        train_ppm(documents(spark, []), **settings)


def test_rare_events_are_aggregated_per_text_before_join():
    event_counts = scoring._count_events_by_text(
        np.array([7, -1, 7, 7, 7]), np.array([0, 0, 4, 5, 5])
    )
    assert [
        [tuple(entry.values()) for entry in entries]
        for entries in event_counts.to_pylist()
    ] == [
        [],
        [(-1, 1), (7, 3)],
        [(7, 1)],
        [],
    ]


def test_unigram_scores_match_reference_without_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(scoring, "MOST_BROADCAST_EVENTS", 0)
    counts = Counter(
        token
        for _, text in TRAINING_DOCS
        for token in [*split_words(lower(text)), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_expected(text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*split_words(lower(text)), None]]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(math.log10((count + 0.5) / total) for count in token_counts),
        )

    model = train_unigram(documents(spark, TRAINING_DOCS))
    assert model.n_events == counts.total()
    scores_df = model.score(documents(spark, SCORING_DOCS)).drop("text_hash")
    assert_rows(
        scores_df, [(doc_id, *compute_expected(text)) for doc_id, text in SCORING_DOCS]
    )


def test_untrained_model_is_uniform_and_empty_input_returns_no_scores(spark):
    model = train_ppm(documents(spark, []))
    assert_rows(
        model.score(documents(spark, [(1, "ab")])).drop("text_hash"),
        [(1, 3, 0, -3 * math.log10(256))],
    )
    assert model.score(documents(spark, [])).isEmpty()
