"""Training, tuning, explaining and applying the default-risk models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs.grid_search import run_grid_search, tune_and_score
from loanloom.jobs.scoring import (
    publish_scores,
    run_retraining,
    train_and_score,
    train_scorer,
)
from loanloom.models import diagnostics
from loanloom.models.classifiers import DAILY_MODELS, get_daily_models
from loanloom.models.examples import Examples
from loanloom.models.explain import (
    compute_permutation_importances,
    build_slot_weight_table,
)
from loanloom.models.scorer import Scorer
from loanloom.operators.features import (
    DAILY_NULL_THRESHOLD,
    EXPERIMENT_NULL_THRESHOLD,
    FeatureTable,
    build_features,
)
from loanloom.operators.splits import (
    SPLIT_FRACTIONS,
    SPLIT_COL,
    TEST,
    TRAIN,
    with_split,
)
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.sources.feed import read_feed_table
from loanloom.sources.tables import NEW_APPLICATIONS_TABLE, read_loan_tables, read_table


def _load_features(
    spark: SparkSession, data_dir: str, null_limit: float = DAILY_NULL_THRESHOLD
) -> FeatureTable:
    return build_features(read_loan_tables(spark, data_dir), null_limit)


def _train_scorer(examples: Examples, *models: str) -> Scorer:
    return Scorer.train(
        get_daily_models(*models), examples.part(TRAIN), examples.encoding
    )


def _compute_slot_weights(
    spark: SparkSession, data_dir: str, *models: str
) -> DataFrame:
    features = _load_features(spark, data_dir)
    return build_slot_weight_table(
        _train_scorer(Examples.of(features), *models), features.unfilled
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and predict every application's default probability."""
    return train_and_score(read_loan_tables(spark, data_dir), "rf")


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the training split and predict every application's default probability."""
    return train_and_score(read_loan_tables(spark, data_dir), "lr")


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and predict every application's default probability."""
    return train_and_score(read_loan_tables(spark, data_dir), "gbt")


def baseline_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the untuned models' train and test AUC to detect overfitting."""
    return diagnostics.compute_train_test_auc(
        Examples.of(_load_features(spark, data_dir, EXPERIMENT_NULL_THRESHOLD))
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test AUC after each of 20 boosting rounds to help choose the number of trees."""
    return diagnostics.compute_boosting_curve(
        Examples.of(_load_features(spark, data_dir))
    )


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence for each penalty to isolate the effect of regularization."""
    return diagnostics.compute_regularization_path(
        Examples.of(_load_features(spark, data_dir))
    )


def slot_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression test AUC across hash vector sizes to measure the impact of collisions."""
    return diagnostics.compute_hash_size_curve(
        _load_features(spark, data_dir).computed()
    )


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count and depth by three-fold cross-validation, and refit the best model."""
    return run_grid_search(
        read_loan_tables(spark, data_dir),
        "rf",
        create_scratch_dir(spark, "forest-search"),
    )


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression's max iterations and penalty by three-fold cross-validation, and refit the best model."""
    return run_grid_search(
        read_loan_tables(spark, data_dir),
        "lr",
        create_scratch_dir(spark, "logistic-search"),
    )


def boosted_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the depth and number of boosted trees by three-fold cross-validation, and refit the best model."""
    return run_grid_search(
        read_loan_tables(spark, data_dir),
        "gbt",
        create_scratch_dir(spark, "boosted-search"),
    )


def tune_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the three models, save the best of each, and score the new applications with the saved models."""
    new_applications = read_table(spark, data_dir, NEW_APPLICATIONS_TABLE)
    return tune_and_score(
        read_loan_tables(spark, data_dir),
        new_applications,
        create_scratch_dir(spark, "tuning"),
    )


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest and boosted tree feature importances per hash slot, with its source columns."""
    weights = _compute_slot_weights(spark, data_dir, "rf", "gbt")
    return weights.selectExpr("model", "slot", "source_columns", "weight AS importance")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficient per hash slot, with its source columns."""
    weights = _compute_slot_weights(spark, data_dir, "lr")
    return weights.selectExpr(
        "slot",
        "source_columns",
        "weight AS coefficient",
        "weight_text AS coefficient_text",
    )


def column_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the source columns by permutation importance (drop in test AUC) for each model."""
    features = _load_features(spark, data_dir).computed()
    scorer = _train_scorer(Examples.of(features), *DAILY_MODELS)
    test_df = with_split(features.unfilled).filter(F.col(SPLIT_COL) == TEST)
    return compute_permutation_importances(
        scorer, test_df, round(features.n_rows * SPLIT_FRACTIONS[TEST])
    )


def score_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three models, then score the new applications with each model and their ensemble mean."""
    tables = read_loan_tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "scoring")
    train_scorer(tables).save(spark, f"{scratch_dir}/model")
    return publish_scores(
        f"{scratch_dir}/model",
        read_table(spark, data_dir, NEW_APPLICATIONS_TABLE),
        tables,
        f"{scratch_dir}/scores",
    )


def retrain_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic regression trained with and without feed records on the labelled new applications."""
    return run_retraining(
        read_loan_tables(spark, data_dir),
        read_feed_table(spark, data_dir),
        read_table(spark, data_dir, NEW_APPLICATIONS_TABLE),
        create_scratch_dir(spark, "retraining"),
    )
