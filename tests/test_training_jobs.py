"""End-to-end tests for the training, tuning and scoring jobs."""

import json
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loanloom.errors import MissingColumnsError
from loanloom.jobs.training import (
    EVALUATED_MODEL_NAMES,
    run_daily_training,
    run_experiment,
    run_tuned_ensemble,
)
from loanloom.models.scorer import Scorer
from loanloom.plans import models
from loanloom.plans.feed_sql import MERGE_APPLICATION_UPDATES
from loanloom.sinks.versions import read_published
from loanloom.sources.feed import read_feed_table
from loanloom.sources.tables import read_table
from tests.support import pairwise_auc, run_sql, to_tuples


def read_metrics(output_dir: Path) -> dict:
    return json.loads((output_dir / "metrics.json").read_text())


def test_daily_training_evaluates_three_models_and_four_ensembles(
    spark, csv_dir, tmp_path: Path
):
    (tmp_path / "metrics.json").write_text("left by an earlier run")
    rows = [
        row.asDict()
        for row in run_daily_training(spark, csv_dir, str(tmp_path)).collect()
    ]
    report = read_metrics(tmp_path)
    assert report["metrics"] == rows
    assert [row["model"] for row in rows] == list(EVALUATED_MODEL_NAMES)
    assert all(0.65 < row["auc"] < 0.95 and 500 < row["n_test"] < 700 for row in rows)
    assert (report["n_feature_rows"], report["n_feature_columns"]) == (
        2000,
        rows[0]["n_slots"] + 1,
    )
    dropped_columns = report["dropped_columns"]["application_train"]
    assert "entrances_avg" in dropped_columns and "floorsmax_avg" not in dropped_columns


def test_daily_training_scores_each_test_application_once(
    spark, csv_dir, tmp_path, monkeypatch
):
    n_scored = spark.sparkContext.accumulator(0)

    def score_and_count(borrower):
        n_scored.add(1)
        return borrower % 100 / 100

    def predict(encoded_df):
        scored_df = encoded_df.withColumn(
            "rf", F.udf(score_and_count, "double").asNondeterministic()("sk_id_curr")
        )
        return scored_df.selectExpr("label", "rf", "rf AS lr", "rf AS gbt")

    monkeypatch.setattr(Scorer, "train", lambda *args: SimpleNamespace(predict=predict))
    assert (
        run_daily_training(spark, csv_dir, str(tmp_path)).first().n_test
        == n_scored.value
    )


def test_experiment_metrics_match_published_predictions_and_weights(
    spark, csv_dir, tmp_path: Path
):
    rows = run_experiment(spark, csv_dir, str(tmp_path)).collect()
    predictions = read_published(spark, f"{tmp_path}/predictions").toPandas()
    weights = (
        read_published(spark, f"{tmp_path}/slot_weights").toPandas().set_index("slot")
    )
    top_features = weights.weight.abs().groupby(weights.model).idxmax()
    assert predictions.sk_id_curr.is_unique
    assert list(predictions.w1) == pytest.approx(
        list(predictions.eval("0.2 * rf + 0.2 * lr + 0.6 * gbt"))
    )
    for row in rows:
        assert (
            0.65
            < row.auc
            == pytest.approx(pairwise_auc(predictions.label, predictions[row.model]))
        )
        assert row.top_slot == top_features.get(row.model)
    assert read_metrics(tmp_path)["parameters"]["rf"]["num_trees"] == 20


def test_tuned_ensemble_selects_columns_from_schema_file(
    spark, small_dir, csv_dir, tmp_path
):
    applications = read_table(spark, small_dir, "application_train")
    schema_path = f"{csv_dir}/application_test.csv"
    rows = run_tuned_ensemble(
        applications.withColumn("answer", F.col("target")), schema_path, str(tmp_path)
    ).collect()
    assert [(row.model, row.n_slots) for row in rows] == [
        (name, len(applications.columns) - 1) for name in EVALUATED_MODEL_NAMES
    ]
    assert all(0.58 < row.auc < 0.95 and 0.45 < row.hard_auc < row.auc for row in rows)
    with pytest.raises(
        MissingColumnsError, match="the training data lacks needed columns: days_birth"
    ):
        run_tuned_ensemble(applications.drop("days_birth"), schema_path, str(tmp_path))


@pytest.mark.parametrize(
    ("search", "axes"),
    [
        (
            models.forest_grid_search,
            {"num_trees": (10, 20, 30), "max_depth": (5, 10, 15)},
        ),
        (
            models.logistic_grid_search,
            {"max_iter": (5, 10, 15), "penalty": (0.01, 0.255, 0.5)},
        ),
        (
            models.boosted_grid_search,
            {"max_depth": (4, 7, 10), "max_iter": (10, 15, 20)},
        ),
    ],
)
def test_grid_search_fits_each_hyperparameter_combination(
    spark, small_dir, search, axes
):
    trials = search(spark, small_dir).toPandas().set_index("grid_point")
    assert list(trials[list(axes)].itertuples(index=False)) == list(
        product(*axes.values())
    )
    assert list(trials.index[trials.is_best]) == [trials.mean_auc.idxmax()]
    assert trials.mean_auc.nunique() > 3 and 0.7 < trials.mean_auc.max() < 0.95


def test_new_applications_are_scored_by_each_model_and_mean_ensemble(spark, small_dir):
    scores = models.score_new_applications(spark, small_dir).toPandas()
    assert scores.sk_id_curr.is_unique and len(scores) == 400
    assert list(scores.probability) == pytest.approx(
        list(scores.eval("(rf + lr + gbt) / 3"))
    )
    assert all(
        pairwise_auc(scores.label, scores[name]) > 0.6
        for name in ("rf", "lr", "gbt", "probability")
    )


@pytest.mark.parametrize(
    ("tables", "lowest_auc"), [("small_dir", 0.65), ("odd_dir", 0.0)]
)
def test_retraining_uses_labelled_rows_from_merged_table(
    spark, request, tables, lowest_auc
):
    data_dir = request.getfixturevalue(tables)
    metrics = {
        row.model: row for row in models.retrain_after_merge(spark, data_dir).collect()
    }
    for model, source in {
        "batch": "application_train",
        "merged": f"({MERGE_APPLICATION_UPDATES})",
    }.items():
        counts_sql = f"SELECT count(*), count(*) FILTER (target = 1) FROM {source} WHERE target IN (0, 1)"
        assert [(metrics[model].n_train, metrics[model].n_train_defaults)] == to_tuples(
            run_sql(counts_sql, data_dir)
        )
        assert metrics[model].auc > lowest_auc
