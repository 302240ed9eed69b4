"""Tests for GRU language identification: a numerical gradient check and predictions on two synthetic languages."""

import random

import numpy as np
import pytest

from loanloom.llm.gru import PADDING, ByteGru
from loanloom.llm.language_id import LanguageIdentifier
from loanloom.runtime.literals import create_local_df
from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows

# Both languages have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"up": ["abc", "def", "ghi"], "down": ["cba", "fed", "ihg"]}


def generate_text(language: str, n_words: int, rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (language, generate_text(language, rng.randrange(1, 30), rng))
        for language in ["up", "up", "down"] * 100
    ]
    rows += [(None, "no label"), ("xx", None), ("yy", "123"), *[rows[0]] * 200]
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def identifier(labelled) -> LanguageIdentifier:
    return LanguageIdentifier.fit(labelled, most_examples=100, n_steps=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(np.float64) for weights in ByteGru.random(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[3:, 1] = PADDING
    valid_mask = symbols != PADDING

    def compute_loss(model: ByteGru) -> float:
        label_probs = model.probabilities(symbols)[:, labels, np.arange(len(labels))]
        return -(
            np.log(np.where(valid_mask, label_probs, 1)).sum(axis=0)
            / valid_mask.sum(axis=0)
        ).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradient(symbols, labels)
    ):
        step = (
            1e-6 * rng.normal(size=weights.shape) * ((weights != 0) | (name == "bias"))
        )
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network._replace(**{name: weights - step}))
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-5)


def test_padding_does_not_affect_probabilities(identifier):
    symbols = np.frombuffer(b"abcdef fed", np.uint8).astype(np.int16)[:, None]
    padded_probs = identifier.network.probabilities(
        np.vstack((symbols, np.full((9, 1), PADDING)))
    )
    assert (
        padded_probs[:10] == pytest.approx(identifier.network.probabilities(symbols))
        and not padded_probs[10:].any()
    )


def test_predict_uses_full_text_and_returns_undetermined_without_letters(
    spark, identifier
):
    rng = random.Random(1)
    mostly_down = (
        generate_text("up", 10_000, rng) + " " + generate_text("down", 30_000, rng)
    )
    cases = [
        (doc_id, generate_text(language, 5, rng), language)
        for doc_id, language in enumerate(["up", "down"] * 20)
    ]
    cases += [
        (100, mostly_down, "down"),
        (101, None, "und"),
        (102, "", "und"),
        (103, "12 ?! 😀", "und"),
    ]
    cases += [cases[0], (None, cases[1][1], "down")]
    predictions_df = identifier.predict(documents(spark, [case[:2] for case in cases]))
    assert identifier.languages == ("down", "up")
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(doc_id, language) for doc_id, _, language in cases],
    )
    rows_by_id = {row.doc_id: row for row in predictions_df.collect()}
    assert rows_by_id[100].probabilities == pytest.approx(
        {"down": 0.75, "up": 0.25}, abs=0.05
    )
    assert (
        rows_by_id[100].score == rows_by_id[100].probabilities["down"]
        and rows_by_id[101].score == 0
    )


def test_label_spans_detects_language_boundary(spark, identifier):
    rng = random.Random(2)
    text = generate_text("up", 64, rng) + " " + generate_text("down", 64, rng)
    spans = sorted(
        identifier.label_spans(documents(spark, [(1, text), (2, None)])).collect()
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert len(labels) == len(text)
    assert labels[:448].count("up") > 420 and labels[448:].count("down") > 420


def test_fit_is_independent_of_partitioning(labelled):
    network_a, network_b = (
        LanguageIdentifier.fit(labelled.repartition(n), 50, n_steps=3).network
        for n in (1, 5)
    )
    assert all(map(np.array_equal, network_a, network_b))


def test_load_restores_latest_saved_identifier(spark, identifier, tmp_path):
    untrained = LanguageIdentifier((), None)
    untrained.save(spark, str(tmp_path))
    assert LanguageIdentifier.load(spark, str(tmp_path)) == untrained
    identifier.save(spark, str(tmp_path))
    loaded = LanguageIdentifier.load(spark, str(tmp_path))
    assert all(map(np.array_equal, loaded.network, identifier.network))
    predictions_df = loaded.predict(
        documents(spark, [(1, generate_text("up", 9, random.Random(3)))])
    )
    assert_rows(predictions_df.select("doc_id", "lang_pred"), [(1, "up")])


def test_fit_and_predict_handle_empty_input(spark, labelled, identifier):
    untrained = LanguageIdentifier.fit(labelled.limit(0))
    assert_rows(
        untrained.predict(documents(spark, [(1, "abc")])), [(1, "und", 0.0, [])]
    )
    assert identifier.predict(documents(spark, [])).isEmpty()
