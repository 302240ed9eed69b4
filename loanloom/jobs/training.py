"""Train the three models on 70% of the applications and evaluate them and their voting ensembles on the rest."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from loanloom.errors import require_columns
from loanloom.models.classifiers import (
    DAILY_MODELS,
    TUNED_MODELS,
    get_fitted_params,
    with_probability,
)
from loanloom.models.encoding import Encoding
from loanloom.models.examples import Examples, default_class
from loanloom.models.explain import build_slot_weight_table, top_slot
from loanloom.models.scorer import DECISION_THRESHOLD, Scorer
from loanloom.operators.features import (
    DAILY_NULL_THRESHOLD,
    EXPERIMENT_NULL_THRESHOLD,
    FeatureTable,
    build_features,
    rename_target_to_label,
)
from loanloom.operators.roc import (
    SCORE_NAME_COL,
    auc_per_column,
    compute_auc_at_threshold,
)
from loanloom.operators.splits import TEST, TRAIN
from loanloom.operators.voting import WEIGHTINGS, join_by_key, with_votes
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.scratch import checkpoint_df, materialize_to_parquet
from loanloom.runtime.session import temporary_settings
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    LABEL_COL,
    TARGET_COL,
    LoanTables,
)
from loanloom.sinks.metrics import report_metrics
from loanloom.sinks.versions import publish
from loanloom.sources.tables import read_csv_table, read_loan_csvs

BASE_MODEL_NAMES = tuple(DAILY_MODELS)
EVALUATED_MODEL_NAMES = (*BASE_MODEL_NAMES, *WEIGHTINGS)

# Whole-stage codegen reads all columns in one method that is too large for the JVM to compile. With it enabled,
# just planning the training summary also serialises the entire forest.
_DISABLE_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}


def _collect_metrics_by_name(metrics_df: DataFrame) -> dict[str, Row]:
    return {row[SCORE_NAME_COL]: row for row in metrics_df.collect()}


def _score_test_set(scorer: Scorer, examples: Examples) -> DataFrame:
    """Score the test set with every model and ensemble. Checkpointed because evaluation reads it several times."""
    return checkpoint_df(
        with_votes(scorer.predict(examples.part(TEST)), BASE_MODEL_NAMES).select(
            LABEL_COL, *EVALUATED_MODEL_NAMES
        )
    )


def _feature_summary(features: FeatureTable) -> dict[str, object]:
    return {
        "n_dropped_columns": {
            table: len(columns) for table, columns in features.dropped.items()
        },
        "dropped_columns": features.dropped,
        "n_feature_rows": features.n_rows,
        "n_feature_columns": len(features.unfilled.columns),
    }


def materialize_csv_tables(tables: LoanTables) -> LoanTables:
    """Materialize as Parquet the two CSV tables that are scanned twice, once for null ratios and once for values."""
    spark = tables.applications.sparkSession
    reused_dfs = (tables.applications, tables.previous)
    return LoanTables(
        *map_concurrently(
            spark, lambda df: materialize_to_parquet(df, "parsed-csv"), reused_dfs
        ),
        tables.payments,
    )


def run_daily_training(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    null_limit: float = DAILY_NULL_THRESHOLD,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train on the three CSV files in ``input_dir`` and report the test AUC of three models and four ensembles.

    All models score the same rows in one pass, so their probabilities need no join. The metrics
    overwrite those of the previous run in ``<output_path>/metrics.json``.
    """
    features = build_features(
        materialize_csv_tables(read_loan_csvs(spark, input_dir, csv_options)),
        null_limit,
    )
    examples = Examples.of(features)
    scorer = Scorer.train(
        DAILY_MODELS,
        examples.part(TRAIN),
        examples.encoding,
        default_class(examples.rows),
    )
    metrics = _collect_metrics_by_name(
        auc_per_column(_score_test_set(scorer, examples), EVALUATED_MODEL_NAMES)
    )
    n_slots = examples.encoding.n_slots
    return report_metrics(
        spark,
        output_path,
        {
            "model": "string",
            "n_rows": "bigint",
            "n_slots": "int",
            "n_test": "bigint",
            "auc": "double",
        },
        [
            (
                name,
                examples.n_rows,
                n_slots,
                metrics[name].n_pos + metrics[name].n_neg,
                metrics[name].auc,
            )
            for name in EVALUATED_MODEL_NAMES
        ],
        **_feature_summary(features),
    )


def run_experiment(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    null_limit: float = EXPERIMENT_NULL_THRESHOLD,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train the daily models with a looser null threshold and publish diagnostics for analysis.

    Besides ``metrics.json``, which lists the fitted parameters, this publishes ``predictions`` (each test
    application's model and ensemble probabilities) and ``slot_weights`` (feature importances and coefficients).
    """
    features = build_features(
        materialize_csv_tables(read_loan_csvs(spark, input_dir, csv_options)),
        null_limit,
    )
    examples = Examples.of(features)
    scorer = Scorer.train(DAILY_MODELS, examples.part(TRAIN), examples.encoding)

    test_df = examples.part(TEST)
    score_dfs = [
        with_probability(test_df, model, name).select(BORROWER_ID_COL, name)
        for name, model in scorer.models.items()
    ]
    predictions_df = with_votes(
        join_by_key(
            [test_df.select(BORROWER_ID_COL, LABEL_COL), *score_dfs], BORROWER_ID_COL
        ),
        BASE_MODEL_NAMES,
    )
    metrics = _collect_metrics_by_name(
        auc_per_column(
            publish(predictions_df, f"{output_path}/predictions"), EVALUATED_MODEL_NAMES
        )
    )

    publish(
        build_slot_weight_table(scorer, features.unfilled),
        f"{output_path}/slot_weights",
    )
    top_slots = {name: top_slot(model) for name, model in scorer.models.items()}
    return report_metrics(
        spark,
        output_path,
        {"model": "string", "n_slots": "int", "auc": "double", "top_slot": "int"},
        [
            (name, examples.encoding.n_slots, metrics[name].auc, top_slots.get(name))
            for name in EVALUATED_MODEL_NAMES
        ],
        **_feature_summary(features),
        parameters={
            name: get_fitted_params(model) for name, model in scorer.models.items()
        },
    )


def run_tuned_ensemble(
    applications_df: DataFrame,
    layout_csv: str,
    output_path: str,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Evaluate the tuned models and their ensembles on probabilities (``auc``) and predicted labels (``hard_auc``).

    Args:
        layout_csv: a second labelled file that defines the input columns and the label index.
    """
    spark = applications_df.sparkSession
    layout_df = read_csv_table(spark, layout_csv, APPLICATION, csv_options)
    require_columns(layout_df.columns, [TARGET_COL], layout_csv)
    require_columns(
        applications_df.columns,
        [BORROWER_ID_COL, *layout_df.columns],
        "the training data",
    )
    encoding = Encoding.of(rename_target_to_label(layout_df))
    with temporary_settings(spark, _DISABLE_CODEGEN_CONF):
        examples = Examples.encode(
            rename_target_to_label(applications_df), encoding, applications_df.count()
        )
        scorer = Scorer.train(
            TUNED_MODELS,
            examples.part(TRAIN),
            encoding,
            default_class(rename_target_to_label(layout_df)),
        )

    predictions_df = _score_test_set(scorer, examples)
    metrics = _collect_metrics_by_name(
        auc_per_column(predictions_df, EVALUATED_MODEL_NAMES)
    )
    hard_metrics = _collect_metrics_by_name(
        compute_auc_at_threshold(
            predictions_df, EVALUATED_MODEL_NAMES, DECISION_THRESHOLD
        )
    )
    return report_metrics(
        spark,
        output_path,
        {"model": "string", "n_slots": "int", "auc": "double", "hard_auc": "double"},
        [
            (name, encoding.n_slots, metrics[name].auc, hard_metrics[name].auc)
            for name in EVALUATED_MODEL_NAMES
        ],
    )
