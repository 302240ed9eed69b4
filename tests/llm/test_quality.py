"""Tests for quality metrics (against pure Python), binomial bounds (against exact fractions) and cutoff calibration."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from loanloom.llm.quality import (
    N_LEVELS,
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality,
    compute_quality_metrics,
    tolerated_rejections,
)
from loanloom.llm.text_signals import count_signals
from loanloom.runtime.literals import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    sliding_windows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_executed_plan


def compute_expected_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = sliding_windows(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    char_counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        sum(map(str.isupper, text)),
    )
    return (
        len(words),
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_docs_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, lang string, text string")
    )


def make_labels_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, quality int")
    )


def test_signal_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("a " * length for length in range(4, 8)),
        " ".join(generate_words(rng, 50_000, 4)),
    ]
    texts += [
        "".join(rng.choices(["a ", "a ", "b ", "A\n", "\n", " \n", "#<\t"], k=n))
        for n in range(120)
    ]
    signals_df = count_signals(
        create_local_df(spark, enumerate(texts), "number int, text string")
    )
    assert_rows(
        signals_df,
        [(i, *compute_expected_metrics(text)) for i, text in enumerate(texts)],
    )


def test_tolerated_rejections_match_exact_binomial_distribution(spark):
    def compute_exact_bound(n: int) -> int:
        cdf_numerators = accumulate(
            math.comb(n, k) * 19 ** (n - k) for k in range(n // 20 + 1)
        )
        return (
            sum(
                Fraction(numerator, 20**n) <= Fraction(1, 100)
                for numerator in cdf_numerators
            )
            - 1
        )

    sample_sizes = [0, 1, 89, 90, 129, 130, 1000, 9000]
    result_df = tolerated_rejections(
        create_local_df(spark, zip(sample_sizes), "n_good bigint"),
        rate=0.05,
        error=0.01,
    )
    assert_rows(
        result_df,
        [
            (n, compute_exact_bound(n))
            for n in sample_sizes
            if compute_exact_bound(n) >= 0
        ],
    )


def test_calibration_selects_only_levels_within_false_rejection_bound(spark):
    # Each group is (stratum, label, first rejecting level, document count).
    groups = [("clean", 1, N_LEVELS, 300), ("clean", 0, 4, 50), ("clean", 0, 15, 50)]
    groups += [
        ("noisy", 1, N_LEVELS, 288),
        ("noisy", 1, 10, 12),
        ("noisy", 0, 4, 50),
        ("noisy", 0, 15, 50),
    ]
    groups += [("rare", 1, N_LEVELS, 50), ("rare", 0, 7, 5), ("", 1, N_LEVELS, 50)]
    rows = [group[:3] for group in groups for _ in range(group[3])]
    metrics = [
        (doc_id, stratum, level, False)
        for doc_id, (stratum, _, level) in enumerate(rows)
    ]
    metrics = create_local_df(
        spark,
        metrics * 2,
        "doc_id bigint, stratum string, rejected_from int, base_failed boolean",
    )
    labels_df = make_labels_df(
        spark,
        [
            *((doc_id, row[1]) for doc_id, row in enumerate(rows)),
            (0, None),
            (1, 0),
            (None, 1),
        ],
    )
    cutoffs_df = calibrate_cutoffs(metrics, labels_df).select(
        "stratum", "pooled", "n_good", "level"
    )
    # In the noisy stratum, level 15 would reject only 4% of good documents, but the upper confidence bound exceeds 5%.
    pooled_rows = [("rare", True, 100, 7), ("", True, 100, 7)]
    assert_rows(
        cutoffs_df, [("clean", False, 300, 15), ("noisy", False, 300, 4), *pooled_rows]
    )


def test_drops_low_quality_documents_and_computes_metrics_without_udfs_or_shuffles(
    spark, as_if_large
):
    rng = random.Random(1)
    good_rows = [
        (i, None, " ".join(generate_words(rng, 30)).lower()) for i in range(100)
    ]
    bad_rows = [(100 + i, None, " | ".join(generate_words(rng, 30))) for i in range(10)]
    accepted_edge_cases = [
        good_rows[0],
        (None, None, good_rows[1][2]),
        (200, "unlabelled", bad_rows[0][2]),
    ]
    rejected_edge_cases = [
        bad_rows[0],
        (None, None, bad_rows[1][2]),
        (201, None, None),
        (202, "unlabelled", "far too short"),
    ]
    docs_df = make_docs_df(
        spark, good_rows + bad_rows + accepted_edge_cases + rejected_edge_cases
    )
    filtered_df = drop_low_quality(
        docs_df,
        make_labels_df(
            spark, [(doc_id, int(doc_id < 100)) for doc_id in range(20, 105)]
        ),
    )
    assert_rows(
        filtered_df.select("doc_id", "lang", "text", "kept"),
        [(*row, "clash") for row in good_rows + accepted_edge_cases],
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        get_executed_plan(compute_quality_metrics(docs_df)),
    )


def test_falls_back_to_base_rules_without_labels(spark):
    repeated_prefix = "a b c d e " * 2
    unique_words = [str(i) for i in range(40)]
    texts = [
        " ".join(unique_words[:9]),
        " ".join(unique_words[:10]),
        repeated_prefix + " ".join(unique_words),
        repeated_prefix + " ".join(unique_words[1:]),
    ]
    docs_df = make_docs_df(
        spark, [(doc_id, "en", text) for doc_id, text in enumerate(texts)]
    )
    result_df = evaluate_quality(docs_df, make_labels_df(spark, []))
    assert_rows(
        result_df.select("doc_id", "kept"),
        [(0, False), (1, True), (2, True), (3, False)],
    )
    assert evaluate_quality(
        make_docs_df(spark, []), make_labels_df(spark, [(1, 1)])
    ).isEmpty()
