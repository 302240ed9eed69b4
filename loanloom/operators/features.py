"""Build the feature table: applications enriched with loan duration and per-borrower history means.

Both history tables are aggregated to one row per borrower before the join. With map-side partial
aggregation, an account that holds a large share of all payments shuffles only one row per
task, and the aggregates have unique join keys.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import MissingColumnsError, require_columns
from loanloom.functions.numbers import loan_duration
from loanloom.functions.sql_text import quoted
from loanloom.operators.profiling import NullShares
from loanloom.operators.reshape import compute_column_statistics, get_numeric_columns
from loanloom.operators.skew import SkewedRows
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.scratch import materialize_to_parquet
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    INSTALLMENT,
    LABEL_COL,
    PREVIOUS,
    TARGET_COL,
    LoanTables,
    RecordType,
)

log = logging.getLogger(__name__)

DAILY_NULL_THRESHOLD = 0.4
EXPERIMENT_NULL_THRESHOLD = 0.5

LOAN_DURATION_COL = "loan_duration"

# The history columns that are averaged per borrower.
PREVIOUS_MEASURES = (
    "amt_annuity",
    "amt_application",
    "amt_credit",
    "amt_goods_price",
    "days_decision",
    "cnt_payment",
)
PAYMENT_MEASURES = (
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
)

# Map each mean feature's name to its source column.
PREVIOUS_MEANS = {
    f"prev_mean_{name}": name for name in (LOAN_DURATION_COL, *PREVIOUS_MEASURES)
}
PAYMENT_MEANS = {f"pay_mean_{name}": name for name in PAYMENT_MEASURES}

DERIVED_COLUMNS = (LOAN_DURATION_COL, *PREVIOUS_MEANS, *PAYMENT_MEANS)

REQUIRED_COLUMNS = {
    APPLICATION: (BORROWER_ID_COL, TARGET_COL, "amt_credit", "amt_annuity"),
    PREVIOUS: (BORROWER_ID_COL, *PREVIOUS_MEASURES),
    INSTALLMENT: (BORROWER_ID_COL, *PAYMENT_MEASURES),
}


def rename_target_to_label(applications_df: DataFrame) -> DataFrame:
    """Rename the ``target`` column to ``label``."""
    return applications_df.withColumnRenamed(TARGET_COL, LABEL_COL)


def with_loan_duration(loans_df: DataFrame) -> DataFrame:
    return loans_df.withColumn(LOAN_DURATION_COL, loan_duration())


def fill_missing_with_zero(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns. String columns are unchanged, including their nulls."""
    return df.fillna(0)


def _compute_borrower_means(
    history_df: DataFrame, count_col: str, mean_cols: Mapping[str, str]
) -> DataFrame:
    mean_exprs = [
        F.expr(f"avg({source_col}) AS {name}") for name, source_col in mean_cols.items()
    ]
    return history_df.groupBy(BORROWER_ID_COL).agg(
        F.count("*").alias(count_col), *mean_exprs
    )


def compute_previous_means(previous_df: DataFrame) -> DataFrame:
    """Compute ``n_previous`` and the seven previous-application means per borrower."""
    return _compute_borrower_means(
        with_loan_duration(previous_df), "n_previous", PREVIOUS_MEANS
    )


def compute_payment_means(payments_df: DataFrame) -> DataFrame:
    """Compute ``n_payments`` and the four payment means per borrower."""
    return _compute_borrower_means(payments_df, "n_payments", PAYMENT_MEANS)


def compute_history_means(tables: LoanTables) -> DataFrame:
    """Compute all eleven means for each borrower with previous applications or payments."""
    means_df = compute_previous_means(tables.previous).join(
        compute_payment_means(tables.payments), BORROWER_ID_COL, "full"
    )
    return means_df.select(BORROWER_ID_COL, *PREVIOUS_MEANS, *PAYMENT_MEANS)


def with_history_features(
    applications_df: DataFrame, tables: LoanTables, repeated_ids: bool = False
) -> DataFrame:
    """Add loan duration and the history means from ``tables``, without imputing missing values.

    Args:
        repeated_ids: use a skew-aware join because a borrower may have many applications, as in raw files.
    """
    base_df = with_loan_duration(rename_target_to_label(applications_df))
    if repeated_ids:
        return SkewedRows.detect(base_df, [BORROWER_ID_COL]).join(
            compute_history_means(tables), "left"
        )
    with_previous_df = base_df.join(
        compute_previous_means(tables.previous).drop("n_previous"),
        BORROWER_ID_COL,
        "left",
    )
    return with_previous_df.join(
        compute_payment_means(tables.payments).drop("n_payments"),
        BORROWER_ID_COL,
        "left",
    )


@dataclass(frozen=True)
class FeatureTable:
    """One feature row per application, plus the sparse columns dropped from each input table."""

    unfilled: DataFrame
    n_rows: int
    dropped: Mapping[str, list[str]]

    @property
    def rows(self) -> DataFrame:
        """The model input, with missing numeric values imputed as zero."""
        return fill_missing_with_zero(self.unfilled)

    def computed(self) -> "FeatureTable":
        """Return a materialized copy so consumers do not each recompute the history aggregates."""
        return replace(self, unfilled=materialize_to_parquet(self.unfilled, "features"))


def require_feature_inputs(tables: LoanTables) -> None:
    """Raise if any of the three tables is missing a column required to build the features."""
    for record_type, df in tables.by_record().items():
        require_columns(df.columns, REQUIRED_COLUMNS[record_type], record_type.table)


def _find_columns_to_drop(
    record_type: RecordType, null_stats: NullShares, null_threshold: float
) -> list[str]:
    dropped_cols = null_stats.sparse_columns(null_threshold)
    log.info(
        "%s: dropped %d columns with more than %s nulls: %s",
        record_type.table,
        len(dropped_cols),
        null_threshold,
        dropped_cols,
    )
    dropped_required = [
        f"{name} ({null_stats.ratios[name]:.1%} null)"
        for name in dropped_cols
        if name in REQUIRED_COLUMNS[record_type]
    ]
    if dropped_required:
        raise MissingColumnsError(
            f"null limit {null_threshold} drops needed columns of {record_type.table}: {', '.join(dropped_required)}"
        )
    return dropped_cols


def build_features(
    tables: LoanTables, null_threshold: float = DAILY_NULL_THRESHOLD
) -> FeatureTable:
    """Drop columns whose null ratio exceeds ``null_threshold``, then add loan duration and history features.

    Raises:
        MissingColumnsError: a required column is missing or too sparse.
    """
    require_feature_inputs(tables)
    applications_df = rename_target_to_label(tables.applications)
    application_nulls, previous_nulls = map_concurrently(
        applications_df.sparkSession, NullShares.of, (applications_df, tables.previous)
    )
    dropped_cols = {
        APPLICATION.table: _find_columns_to_drop(
            APPLICATION, application_nulls, null_threshold
        ),
        PREVIOUS.table: _find_columns_to_drop(PREVIOUS, previous_nulls, null_threshold),
    }
    features_df = with_history_features(
        applications_df.drop(*dropped_cols[APPLICATION.table]), tables
    )
    log.info(
        "feature table: %d rows, %d columns",
        application_nulls.n_rows,
        len(features_df.columns),
    )
    return FeatureTable(features_df, application_nulls.n_rows, dropped_cols)


def profile_imputation(features: FeatureTable) -> DataFrame:
    """Report each feature's zero-imputed count, remaining null count and mean per label."""
    inputs_df = features.unfilled.drop(BORROWER_ID_COL, LABEL_COL)
    numeric_cols = get_numeric_columns(inputs_df)

    def build_stat_exprs(name: str) -> tuple[str, ...]:
        if name not in numeric_cols:
            return (
                "false",
                "0L",
                f"count(*) - count({quoted(name)})",
                "double(NULL)",
                "double(NULL)",
            )
        value = f"nanvl(double({quoted(name)}), NULL)"
        mean_exprs = [
            f"avg(if({LABEL_COL} = {label}, coalesce({value}, 0), NULL))"
            for label in (0, 1)
        ]
        return "true", f"count(*) - count({value})", "0L", *mean_exprs

    return compute_column_statistics(
        features.unfilled,
        ("is_numeric", "n_filled", "n_null", "mean_repaid", "mean_defaulted"),
        {name: build_stat_exprs(name) for name in inputs_df.columns},
    )
