"""Tests for ROC AUC, checked against a pairwise reference implementation."""

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from loanloom.functions.numbers import round_half_up
from loanloom.operators.roc import auc_per_column, binned_auc
from loanloom.plans.scores import AGENCY_SCORES, score_auc_binned
from loanloom.runtime.literals import create_local_df
from tests.support import pairwise_auc, run_sql, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_scores() -> dict[str, list]:
    rng = random.Random(3)
    labels = [int(rng.random() < 0.2) for _ in range(4000)]
    continuous_scores = [rng.gauss(label, 1) for label in labels]
    edge_case_values = [None, math.nan, 0.0, -0.0, math.inf, -math.inf, 5e-324, 1e308]
    return {
        "label": labels,
        "smooth": continuous_scores,
        "negated": [-score for score in continuous_scores],
        "third_tied": [
            0.5 if rng.random() < 1 / 3 else score for score in continuous_scores
        ],
        "odd": [rng.choice(edge_case_values[: 8 - label]) for label in labels],
        "constant": [1.0] * len(labels),
        "one_label": [None if label else 0.1 for label in labels],
        "absent": [None] * len(labels),
    }


COLUMNS = generate_scores()
SCORE_COLUMNS = [name for name in COLUMNS if name != "label"]


@pytest.fixture
def scored(spark):
    return create_local_df(
        spark,
        zip(*COLUMNS.values()),
        "label int, " + ", ".join(f"{name} double" for name in SCORE_COLUMNS),
    )


@pytest.mark.parametrize(
    ("rate", "error"), [(auc_per_column, 1e-12), (binned_auc, 0.002)]
)
def test_auc_matches_pairwise_reference(scored, rate, error):
    actual = {row.score_name: row.auc for row in rate(scored, SCORE_COLUMNS).collect()}
    assert actual == pytest.approx(
        {name: pairwise_auc(COLUMNS["label"], COLUMNS[name]) for name in SCORE_COLUMNS},
        abs=error,
    )


def test_round_half_up_rounds_ties_away_from_zero_and_preserves_extreme_values(spark):
    expected = {
        0.0078125: 0.007813,
        -0.0078125: -0.007813,
        0.0078124: 0.007812,
        1e305: 1e305,
        -math.inf: -math.inf,
    }
    df = create_local_df(spark, zip(expected), "score double")
    assert dict(to_tuples(df.select("score", round_half_up(df.score, 6)))) == expected


def test_auc_matches_unbinned_spark_evaluator(scored):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="third_tied", numBins=0)
    assert auc_per_column(scored, ["third_tied"]).first().auc == pytest.approx(
        evaluator.evaluate(scored), abs=1e-12
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_binned_auc_of_agency_scores_matches_pairwise_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    metrics = {
        row.score_name: row for row in score_auc_binned(spark, data_dir).collect()
    }
    for name in AGENCY_SCORES:
        valid = run_sql(
            f"SELECT target, {name} FROM application_train WHERE NOT isnan({name})",
            data_dir,
        ).to_pydict()
        assert (metrics[name].n_pos, metrics[name].n_neg) == (
            valid["target"].count(1),
            valid["target"].count(0),
        )
        assert metrics[name].auc == pytest.approx(
            pairwise_auc(valid["target"], valid[name]), abs=0.002
        )
