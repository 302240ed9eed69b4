"""Queries for the feature table, its components, feature hashing and model training splits."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numbers import loan_duration, round_half_up
from loanloom.jobs.feature_table import publish_feature_table
from loanloom.models.encoding import FEATURES_COL, Encoding
from loanloom.operators.drift import compute_psi
from loanloom.operators.features import (
    DERIVED_COLUMNS,
    EXPERIMENT_NULL_THRESHOLD,
    LOAN_DURATION_COL,
    build_features,
    profile_imputation,
    rename_target_to_label,
    compute_payment_means,
    compute_previous_means,
    with_history_features,
    fill_missing_with_zero,
)
from loanloom.operators.ordering import get_first_n_rows
from loanloom.operators.reshape import get_numeric_columns, union_with_source
from loanloom.operators.roc import (
    SCORE_COL,
    SCORE_NAME_COL,
    compute_exact_auc,
    create_score_names_df,
    unpivot_scores,
)
from loanloom.operators.splits import with_fold, with_split
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    INSTALLMENT,
    LABEL_COL,
    PREVIOUS,
)
from loanloom.sources.tables import NEW_APPLICATIONS_TABLE, read_loan_tables, read_table

WORKING_SET_SIZE = 10_000
# Means that are equal when rounded to this many decimal places are ranked as ties.
FEATURE_DECIMALS = 6


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_target_to_label(read_table(spark, data_dir, APPLICATION.table))


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full feature table and return its amount columns, derived columns and column count."""
    features_df = publish_feature_table(
        read_loan_tables(spark, data_dir), create_scratch_dir(spark, "features")
    )
    return features_df.selectExpr(
        BORROWER_ID_COL,
        LABEL_COL,
        "amt_credit",
        "amt_annuity",
        *DERIVED_COLUMNS,
        f"{len(features_df.columns)} AS n_columns",
    )


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the experiment feature table, reporting zero-imputed values and how defaulters differ."""
    return profile_imputation(
        build_features(read_loan_tables(spark, data_dir), EXPERIMENT_NULL_THRESHOLD)
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC for predicting default; ``strength`` ignores the direction."""
    features_df = build_features(read_loan_tables(spark, data_dir)).rows
    numeric_cols = get_numeric_columns(features_df.drop(BORROWER_ID_COL, LABEL_COL))
    scores_df = unpivot_scores(features_df, numeric_cols).withColumn(
        SCORE_COL, round_half_up(F.col(SCORE_COL), FEATURE_DECIMALS)
    )
    return compute_exact_auc(
        scores_df, [SCORE_NAME_COL], create_score_names_df(spark, numeric_cols)
    ).selectExpr(
        f"{SCORE_NAME_COL} AS column_name", "auc", "greatest(auc, 1 - auc) AS strength"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the training data and new applications."""
    tables = read_loan_tables(spark, data_dir)
    new_features_df = fill_missing_with_zero(
        with_history_features(
            read_table(spark, data_dir, NEW_APPLICATIONS_TABLE), tables
        )
    )
    return compute_psi(
        build_features(tables).rows.drop(BORROWER_ID_COL, LABEL_COL), new_features_df
    )


def loan_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each current and previous loan as a number of regular payments."""
    durations_by_table = {
        record_type.table: read_table(spark, data_dir, record_type.table).select(
            F.col(record_type.key[0]).alias("loan_id"),
            BORROWER_ID_COL,
            loan_duration().alias(LOAN_DURATION_COL),
        )
        for record_type in (APPLICATION, PREVIOUS)
    }
    return union_with_source(durations_by_table, "table_name")


def previous_application_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each borrower's previous applications into seven mean features."""
    return compute_previous_means(read_table(spark, data_dir, PREVIOUS.table))


def installment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each borrower's payment history into four mean features."""
    return compute_payment_means(read_table(spark, data_dir, INSTALLMENT.table))


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed feature vector used as model input for each application."""
    features_df = build_features(read_loan_tables(spark, data_dir)).unfilled
    encoding = Encoding.of(features_df)
    return encoding.encode(features_df, BORROWER_ID_COL, LABEL_COL).select(
        BORROWER_ID_COL,
        LABEL_COL,
        F.lit(encoding.n_slots).alias("n_slots"),
        vector_to_array(F.col(FEATURES_COL)).alias(FEATURES_COL),
    )


def hash_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and categorical values that map to each hash slot."""
    features_df = build_features(read_loan_tables(spark, data_dir)).unfilled
    return Encoding.of(features_df).slot_map(features_df)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to the train or test set using a reproducible 70/30 split."""
    return with_split(
        _read_applications(spark, data_dir).select(BORROWER_ID_COL, LABEL_COL)
    )


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to one of three reproducible cross-validation folds."""
    return with_fold(
        _read_applications(spark, data_dir).select(BORROWER_ID_COL, LABEL_COL)
    )


def first_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 applications with the lowest IDs as a reproducible working set."""
    return get_first_n_rows(
        _read_applications(spark, data_dir), BORROWER_ID_COL, WORKING_SET_SIZE
    ).select(
        BORROWER_ID_COL,
        "row_no",
        LABEL_COL,
        "name_contract_type",
        "code_gender",
        "amt_credit",
        "amt_annuity",
    )
