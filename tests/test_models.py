"""Tests for model training, tuning and explainability.

Checks held-out performance and compares each optimisation with a reference implementation.
"""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.models import classifiers
from loanloom.models.classifiers import (
    Boosted,
    Forest,
    Logistic,
    get_daily_models,
    fit,
    with_probability,
)
from loanloom.models.diagnostics import PENALTIES, compute_regularization_path
from loanloom.models.encoding import Encoding
from loanloom.models.examples import Examples, default_class, choose_partition_count
from loanloom.models.explain import compute_permutation_importances
from loanloom.models.forests import with_staged_probabilities
from loanloom.models.scorer import Scorer
from loanloom.operators.features import build_features
from loanloom.operators.splits import TRAIN, with_split
from loanloom.plans import features, models
from loanloom.plans.features_sql import FEATURE_AUC_RANKING
from loanloom.runtime.literals import create_local_df
from loanloom.sources.tables import read_loan_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    pairwise_auc,
    run_sql,
    to_tuples,
)

SMALL_MODELS = {"rf": Forest(3, 4), "lr": Logistic(5, 0.03), "gbt": Boosted(2, 2)}


@pytest.fixture(scope="module")
def feature_table(spark, tiny_dir):
    return build_features(read_loan_tables(spark, tiny_dir)).computed()


@pytest.fixture(scope="module")
def examples(feature_table):
    return Examples.of(feature_table)


@pytest.fixture(scope="module")
def scorer(examples):
    return Scorer.train(SMALL_MODELS, examples.part(TRAIN), examples.encoding)


@pytest.fixture(scope="module")
def hashed(spark, small_dir) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature matrix and labels for all applications."""
    rows = features.hashed_features(spark, small_dir).collect()
    return np.array([row.features for row in rows]), np.array(
        [row.label for row in rows]
    )


@pytest.fixture(scope="module")
def slot_sources(spark, small_dir, hashed) -> list[str]:
    terms = features.hash_slot_map(spark, small_dir).collect()
    slots = range(hashed[0].shape[1])
    return [
        ",".join(sorted({term.column_name for term in terms if term.slot == slot}))
        for slot in slots
    ]


@pytest.mark.parametrize(
    "query", [models.forest_scores, models.logistic_scores, models.boosted_scores]
)
@pytest.mark.parametrize(
    ("tables", "lowest_auc"), [("small_dir", 0.65), ("odd_dir", 0.0)]
)
def test_scores_all_applications_with_held_out_auc_in_expected_range(
    spark, request, query, tables, lowest_auc
):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    labels_sql = "SELECT sk_id_curr, target AS label FROM application_train"
    assert_matches_sql(result_df.select("sk_id_curr", "label"), labels_sql, data_dir)
    scores = result_df.toPandas()
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    held_out = scores[scores.split == "test"]
    assert lowest_auc < pairwise_auc(held_out.label, held_out.probability) < 0.95


def test_training_is_independent_of_test_labels_and_partitioning(
    feature_table, examples, scorer
):
    flipped_df = with_split(feature_table.unfilled).withColumn(
        "label", F.expr("if(split = 'test', 1 - label, label)")
    )
    flipped_examples = Examples.of(
        replace(feature_table, unfilled=flipped_df.drop("split").repartition(5))
    )
    retrained_scorer = Scorer.train(
        SMALL_MODELS, flipped_examples.part(TRAIN), flipped_examples.encoding
    )
    assert_rows(
        retrained_scorer.predict(examples.rows),
        to_tuples(scorer.predict(examples.rows)),
    )


def test_save_and_load_preserves_scores(spark, feature_table, scorer, tmp_path):
    scorer.save(spark, str(tmp_path))
    expected = to_tuples(scorer.score(feature_table.unfilled, "sk_id_curr"))
    assert_rows(
        Scorer.load(spark, str(tmp_path)).score(feature_table.rows, "sk_id_curr"),
        expected,
    )


@pytest.mark.parametrize(
    ("labels", "index"),
    [([0, 0, 1], 1), ([1, 1, 0], 0), ([1, 0], 1), ([0], 1), ([1], 0)],
)
def test_majority_label_is_class_zero(spark, labels, index):
    assert default_class(create_local_df(spark, zip(labels), "label int")) == index


def test_probability_of_default_is_independent_of_class_index(examples):
    first, second = (
        Scorer.train(get_daily_models("lr"), examples.rows, examples.encoding, index)
        for index in (0, 1)
    )
    assert_rows(first.predict(examples.rows), to_tuples(second.predict(examples.rows)))


@pytest.mark.parametrize("index", [0, 1])
def test_large_forest_scores_match_without_sending_full_model_to_each_task(
    examples, monkeypatch, index
):
    forest = fit(Forest(5, 8), examples.part(TRAIN), index)
    duplicated_df = examples.rows.union(examples.rows)
    expected = (
        with_probability(duplicated_df, forest, "rf", index)
        .orderBy("sk_id_curr")
        .collect()
    )
    monkeypatch.setattr(classifiers, "_MOST_NODES_PER_TASK", forest.totalNumNodes - 1)
    monkeypatch.setattr(
        forest,
        "transform",
        lambda *args: pytest.fail("every task got the whole forest"),
    )
    assert (
        with_probability(duplicated_df, forest, "rf", index)
        .orderBy("sk_id_curr")
        .collect()
        == expected
    )


def test_training_without_applications_raises_clear_error(spark, empty_dir):
    with pytest.raises(LoanloomError, match="no applications"):
        models.logistic_scores(spark, empty_dir)


@pytest.mark.parametrize("num_trees", [1, 5])
def test_truncated_deep_forest_matches_shallow_forest_scores(examples, num_trees):
    depths = (0, 2, 5, 12)
    forests = [fit(Forest(num_trees, depth), examples.part(TRAIN)) for depth in depths]
    scored_df = with_staged_probabilities(examples.rows, forests[-1], depths, "staged")
    for depth, forest in zip(depths, forests):
        scored_df = with_probability(scored_df, forest, f"alone_{depth}")
    rows = scored_df.collect()
    assert [row.staged for row in rows] == [
        [row[f"alone_{depth}"] for depth in depths] for row in rows
    ]


def test_tuning_large_tables_limits_partitions_and_concurrent_fits(spark, examples):
    assert (
        replace(examples, n_rows=2_000_000).for_many_fits().rows.rdd.getNumPartitions()
        == 4
    )
    memory_bound_examples = replace(
        examples, n_rows=spark.sparkContext.defaultParallelism * 1_000_000
    )
    assert memory_bound_examples.fits_at_once == 2 < examples.fits_at_once


def test_single_fit_adds_partitions_only_when_they_become_too_large():
    row_counts = (2_000, 20_000, 2_000_000, 12_000_000, 50_000_000)
    assert [choose_partition_count(n_rows) for n_rows in row_counts] == [
        1,
        4,
        12,
        12,
        50,
    ]


def test_partition_count_grows_sublinearly_to_limit_histogram_shuffle(examples):
    datasets = [
        replace(examples, n_rows=n_rows).for_many_fits()
        for n_rows in (2_000_000, 12_000_000)
    ]
    assert [dataset.rows.rdd.getNumPartitions() for dataset in datasets] == [4, 12]
    assert all(dataset.rows.count() == examples.n_rows for dataset in datasets)


def test_encoding_large_table_limits_partitions_and_preserves_row_count(
    feature_table, examples
):
    large_examples = Examples.encode(
        feature_table.unfilled, examples.encoding, n_rows=12_000_000
    )
    assert (
        large_examples.rows.rdd.getNumPartitions(),
        large_examples.rows.count(),
    ) == (12, examples.n_rows)


def test_baseline_train_auc_exceeds_test_auc(spark, small_dir):
    metrics = {
        (row.model, row.split): row
        for row in models.baseline_model_comparison(spark, small_dir).collect()
    }
    assert len(metrics) == 6
    for model in SMALL_MODELS:
        train = metrics[model, "train"]
        test = metrics[model, "test"]
        assert train.n_rows + test.n_rows == test.n_total == 2000
        assert 0.65 < test.auc < train.auc


def test_more_boosting_rounds_improve_train_auc(spark, small_dir):
    curve = (
        models.boosting_round_curve(spark, small_dir).toPandas().set_index("n_rounds")
    )
    assert list(curve.index) == list(range(1, 21))
    assert curve.train_auc[20] > curve.train_auc[1]
    assert list(curve.index[curve.is_best]) == [curve.test_auc.idxmax()]
    assert 0.65 < curve.test_auc.max() < 0.95


def test_more_hash_slots_reduce_collisions_and_improve_auc(spark, small_dir, hashed):
    baseline, *_, largest = sorted(
        models.slot_count_comparison(spark, small_dir).collect()
    )
    assert baseline.n_slots == hashed[0].shape[1]
    assert largest.n_colliding_columns < baseline.n_colliding_columns
    assert largest.auc > baseline.auc > 0.65


def minimize_with_newton(
    vectors: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, float]:
    """Fit L2-regularised logistic regression on standardised features using Newton's method.

    Return the objective and the log loss at the optimum.
    """
    varying = vectors[:, np.ptp(vectors, axis=0) > 0]
    inputs = np.column_stack(
        [
            np.ones(len(labels)),
            (varying - varying.mean(axis=0)) / varying.std(axis=0, ddof=1),
        ]
    )
    penalties = np.array([0.0] + [penalty] * varying.shape[1])
    weights = np.zeros(len(penalties))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        gradient = (
            inputs.T @ (probabilities - labels) / len(labels) + penalties * weights
        )
        hessian = (inputs.T * probabilities * (1 - probabilities)) @ inputs / len(
            labels
        ) + np.diag(penalties)
        weights -= np.linalg.solve(hessian, gradient)
    log_loss = np.mean(np.logaddexp(0, inputs @ weights) - labels * (inputs @ weights))
    return log_loss + penalties @ weights**2 / 2, log_loss


def test_regularization_path_matches_newton_solver(spark, small_dir, hashed):
    path = sorted(models.logistic_penalty_path(spark, small_dir).collect())
    assert [row.penalty for row in path] == list(PENALTIES)
    for row in path:
        assert (row.objective, row.log_loss) == pytest.approx(
            minimize_with_newton(*hashed, row.penalty), rel=1e-6
        )


def test_tree_importances_sum_to_one_and_list_source_columns_per_slot(
    spark, small_dir, slot_sources
):
    importances = (
        models.tree_importances(spark, small_dir).toPandas().sort_values("slot")
    )
    for model in ("rf", "gbt"):
        model_importances = importances[importances.model == model]
        assert list(model_importances.source_columns) == slot_sources
        assert model_importances.importance.sum() == pytest.approx(1)
        assert (
            model_importances.importance[model_importances.source_columns == ""] == 0
        ).all()


def test_coefficient_sign_matches_correlation_for_most_correlated_slot(
    spark, small_dir, hashed, slot_sources
):
    vectors, labels = hashed
    slots = sorted(models.logistic_coefficients(spark, small_dir).collect())
    assert [row.source_columns for row in slots] == slot_sources
    assert all(row.coefficient_text == f"{row.coefficient:.10f}" for row in slots)
    correlations = np.array(
        [
            np.corrcoef(values, labels)[0, 1] if np.ptp(values) else 0
            for values in vectors.T
        ]
    )
    most_correlated_slot = np.abs(correlations).argmax()
    assert (
        slots[most_correlated_slot].coefficient * correlations[most_correlated_slot] > 0
    )
    assert all(row.coefficient == 0 for row in slots if correlations[row.slot] == 0)


def test_permutation_importance_finds_predictive_column_despite_hash_collisions(spark):
    df = spark.range(1200).selectExpr(
        "id AS sk_id_curr",
        "int(id % 10 > 6) AS label",
        "id % 10 AS risk",
        "id % 7 / 100 AS noise",
        "'x' AS constant",
    )
    encoding = Encoding.of(df, use_id=False, n_slots=1)
    lr_scorer = Scorer.train(
        get_daily_models("lr"), encoding.encode(df, "label"), encoding
    )
    importances_df = compute_permutation_importances(lr_scorer, df, n_rows=1200).select(
        "column_name", "importance"
    )
    assert_rows(importances_df, [("risk", 1.0), ("noise", 0.0), ("constant", 0.0)])


def test_permutation_importance_does_not_rescore_unchanged_rows(spark, monkeypatch):
    df = spark.range(100).selectExpr(
        "id AS sk_id_curr",
        "int(id > 70) AS label",
        "id AS risk",
        "'x' AS constant",
        "double(NULL) AS absent",
    )
    encoding = Encoding.of(df, use_id=False)
    lr_scorer = Scorer.train(
        get_daily_models("lr"), encoding.encode(df, "label"), encoding
    )
    scored_row_counts = []
    original_score = Scorer.score

    def spy_on_score(self, permuted_df, *passthrough_columns):
        scored_row_counts.append(permuted_df.count())
        return original_score(self, permuted_df, *passthrough_columns)

    monkeypatch.setattr(Scorer, "score", spy_on_score)
    importances_df = compute_permutation_importances(lr_scorer, df, n_rows=100).select(
        "column_name", "importance"
    )
    assert_rows(importances_df, [("risk", 1.0), ("constant", 0.0), ("absent", 0.0)])
    assert scored_row_counts == [200]


def test_most_important_column_is_strong_univariate_predictor(spark, small_dir):
    strengths = dict(
        to_tuples(
            run_sql(
                f"SELECT column_name, strength FROM ({FEATURE_AUC_RANKING})", small_dir
            )
        )
    )
    ranking = (
        models.column_importances(spark, small_dir).toPandas().set_index("column_name")
    )
    for model in SMALL_MODELS:
        model_ranking = ranking[ranking.model == model].sort_values("importance_rank")
        assert list(model_ranking.importance_rank) == list(
            range(1, len(model_ranking) + 1)
        )
        assert strengths[model_ranking.index[0]] > 0.7
        assert model_ranking.importance["flag_mobil"] == 0
