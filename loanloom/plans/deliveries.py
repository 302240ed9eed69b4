"""Validate and load the raw CSV delivery."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.delivery import delivery_features, load_table
from loanloom.operators.features import DERIVED_COLUMNS
from loanloom.operators.reshape import union_all
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    INSTALLMENT,
    LABEL_COL,
    LINE_ID_COL,
    PREVIOUS,
    RECORD_TYPES,
    RecordType,
)
from loanloom.sources.csv_delivery import (
    LINE_COLUMNS,
    build_delivery_report,
    infer_columns,
    parse_lines,
    read_delivery_table,
)


def _load_accepted_rows(
    spark: SparkSession, data_dir: str, record_type: RecordType
) -> DataFrame:
    return load_table(
        read_delivery_table(spark, data_dir),
        record_type,
        create_scratch_dir(spark, "delivery"),
    ).accepted


def csv_load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the application files into a typed table, quarantining invalid lines."""
    return _load_accepted_rows(spark, data_dir, APPLICATION)


def csv_load_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous application files into a typed table, quarantining invalid lines."""
    return _load_accepted_rows(spark, data_dir, PREVIOUS)


def csv_load_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the installment payment files into a typed table, quarantining invalid lines."""
    return _load_accepted_rows(spark, data_dir, INSTALLMENT)


def csv_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's header validity, accepted line count and rejected line counts by reason."""
    return build_delivery_report(read_delivery_table(spark, data_dir))


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that fails validation, with its location and rejection reason, to report to the supplier."""
    lines_df = read_delivery_table(spark, data_dir)
    validated_df = union_all(
        parse_lines(lines_df, record_type).select(*LINE_COLUMNS, "reason")
        for record_type in RECORD_TYPES
    )
    return validated_df.filter("reason IS NOT NULL")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types for each file kind from its header and all of its values."""
    return infer_columns(read_delivery_table(spark, data_dir))


def csv_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw CSV delivery and return the label and derived columns."""
    features_df = delivery_features(
        read_delivery_table(spark, data_dir), create_scratch_dir(spark, "delivery")
    )
    return features_df.select(LINE_ID_COL, BORROWER_ID_COL, LABEL_COL, *DERIVED_COLUMNS)
