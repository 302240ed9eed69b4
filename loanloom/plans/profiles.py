"""Data profiling for the loan tables: missing values, quantiles, cardinality and join coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.jobs.feature_table import publish_pruned_tables
from loanloom.operators.breakdowns import compute_label_frequencies
from loanloom.operators.features import rename_target_to_label
from loanloom.operators.history import compute_history_coverage
from loanloom.operators.profiling import count_missing_values
from loanloom.operators.reshape import (
    get_numeric_columns,
    get_string_columns,
    union_with_source,
)
from loanloom.operators.sketches import estimate_distinct_counts, estimate_quantiles
from loanloom.operators.upserts import find_duplicate_keys
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    INSTALLMENT,
    LOAN_ID_COL,
    PREVIOUS,
    TARGET_COL,
)
from loanloom.sources.tables import NEW_APPLICATIONS_TABLE, read_loan_tables, read_table

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
# Null thresholds for the daily job and the experiments, respectively.
NULL_THRESHOLD_PERCENTS = (40, 50)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and NaNs for every column of the three loan tables, scanning each table once."""
    tables = read_loan_tables(spark, data_dir).by_name()
    return union_with_source(
        {name: count_missing_values(df) for name, df in tables.items()}, "table_name"
    )


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both application tables without sparse columns, and report the columns retained at each null threshold."""
    tables = {
        record.table: rename_target_to_label(read_table(spark, data_dir, record.table))
        for record in (APPLICATION, PREVIOUS)
    }
    return publish_pruned_tables(
        tables, NULL_THRESHOLD_PERCENTS, create_scratch_dir(spark, "pruned")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every numeric column except IDs and the target, for chart axes and outlier checks."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    quantiles = {
        name: estimate_quantiles(
            df,
            get_numeric_columns(df.drop(BORROWER_ID_COL, LOAN_ID_COL, TARGET_COL)),
            probabilities,
        )
        for name, df in read_loan_tables(spark, data_dir).by_name().items()
    }
    return (
        union_with_source(quantiles, "table_name")
        .select(
            "*",
            F.posexplode(F.lit(list(QUANTILE_PERCENTS))).alias("position", "percent"),
        )
        .selectExpr(
            "table_name",
            "column_name",
            "percent",
            "n_values",
            "estimates[position] AS estimate",
        )
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of borrowers, loans and category values, to size collections and the hash space."""
    counts = {
        record.table: estimate_distinct_counts(
            df, [*record.ids, *get_string_columns(df)]
        )
        for record, df in read_loan_tables(spark, data_dir).by_record().items()
    }
    return union_with_source(counts, "table_name")


def label_balance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and label indices for each labelled table."""
    table_names = (APPLICATION.table, NEW_APPLICATIONS_TABLE)
    return union_with_source(
        {
            name: compute_label_frequencies(
                rename_target_to_label(read_table(spark, data_dir, name))
            )
            for name in table_names
        },
        "table_name",
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers by whether they have an application, previous loans and payments, including orphaned history."""
    return compute_history_coverage(read_loan_tables(spark, data_dir))


def installment_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installment keys with multiple payment rows, which a keyed collection would deduplicate."""
    payments = read_table(spark, data_dir, INSTALLMENT.table)
    return find_duplicate_keys(payments, INSTALLMENT).withColumnRenamed(
        "total", "total_paid"
    )
