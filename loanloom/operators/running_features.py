"""Incremental borrower label, loan duration and history means, kept as exact sums that support inserts and retractions.

A borrower has at most one application, so its label and duration can be treated as single-value means and
aggregated like the rest. History records can therefore arrive long before or after the application, and no join is needed.
"""

from pyspark.sql import DataFrame

from loanloom.functions.sql_text import literal
from loanloom.operators.exact_means import WEIGHT_COL, ExactMeans
from loanloom.operators.features import (
    DERIVED_COLUMNS,
    LOAN_DURATION_COL,
    PAYMENT_MEANS,
    PREVIOUS_MEANS,
    with_loan_duration,
    fill_missing_with_zero,
)
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    COLLECTION_COL,
    INSTALLMENT,
    LABEL_COL,
    PREVIOUS,
    TARGET_COL,
)

FEATURE_MEANS = ExactMeans(
    BORROWER_ID_COL, "n_applications", (LABEL_COL, *DERIVED_COLUMNS)
)

_SOURCE_COLUMNS = {
    APPLICATION: {LABEL_COL: TARGET_COL, LOAN_DURATION_COL: LOAN_DURATION_COL},
    PREVIOUS: PREVIOUS_MEANS,
    INSTALLMENT: PAYMENT_MEANS,
}


def compute_feature_sums(records_df: DataFrame) -> DataFrame:
    """Compute ``FEATURE_MEANS.sums`` over all three record types. Requires ``collection`` and ``weight`` columns."""
    measure_exprs = [
        f"if({COLLECTION_COL} = {literal(record_type.collection)}, {source_col}, NULL) AS {feature_name}"
        for record_type, column_mapping in _SOURCE_COLUMNS.items()
        for feature_name, source_col in column_mapping.items()
    ]
    is_application = f"{COLLECTION_COL} = {literal(APPLICATION.collection)} AS {FEATURE_MEANS.counted}"
    valid_df = with_loan_duration(records_df.dropna(subset=BORROWER_ID_COL))
    return FEATURE_MEANS.sums(
        valid_df.selectExpr(BORROWER_ID_COL, WEIGHT_COL, is_application, *measure_exprs)
    )


def build_features_from_means(band_means_df: DataFrame) -> DataFrame:
    """Build zero-filled features from ``FEATURE_MEANS.band_means`` for borrowers who have an application."""
    filled_df = fill_missing_with_zero(FEATURE_MEANS.means(band_means_df))
    return filled_df.selectExpr(
        BORROWER_ID_COL, f"int({LABEL_COL}) AS {LABEL_COL}", *DERIVED_COLUMNS
    )
