"""Load the document store and query its collections."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.collections import backfill, load_feed
from loanloom.operators.breakdowns import count_values, get_distinct_values
from loanloom.operators.reshape import get_string_columns
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.schemas import (
    APPLICATION,
    DOC_ID_COL,
    INSTALLMENT,
    LINE_ID_COL,
    PREVIOUS,
    RECORD_TYPES,
    RecordType,
)
from loanloom.sinks.store import Collection, Database
from loanloom.sources.feed import read_feed_table
from loanloom.sources.tables import read_loan_tables

GENDER_CAPTIONS = {"M": "Male", "F": "Female"}
REVOLVING = "Revolving loans"


def _ingest_feed(
    spark: SparkSession, data_dir: str, *record_types: RecordType
) -> Database:
    database = Database(spark, create_scratch_dir(spark, "store"))
    load_feed(read_feed_table(spark, data_dir), database, record_types)
    return database


def _load_collection(
    spark: SparkSession, data_dir: str, record_type: RecordType
) -> Collection:
    return _ingest_feed(spark, data_dir, record_type)[record_type.collection]


def collections_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three collections from the batch tables and list their documents."""
    database = Database(spark, create_scratch_dir(spark, "store"))
    backfill(read_loan_tables(spark, data_dir), database)
    return database.summary().drop(LINE_ID_COL)


def collection_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, revolving loan count and an example document ID for each collection."""
    overview_df = _ingest_feed(spark, data_dir, *RECORD_TYPES).overview(
        "name_contract_type", REVOLVING
    )
    return overview_df.withColumnRenamed("n_matching", "n_revolving")


def dashboard_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the male/female breakdown of stored applications for the dashboard pie chart."""
    counts_df = count_values(
        _load_collection(spark, data_dir, APPLICATION).read(),
        "code_gender",
        GENDER_CAPTIONS,
    )
    return counts_df.withColumnsRenamed(
        {"caption": "gender", "n_rows": "n_applications"}
    )


def collection_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each string field in the stored applications, for dashboard filters."""
    documents_df = (
        _load_collection(spark, data_dir, APPLICATION).read().drop(DOC_ID_COL)
    )
    return get_distinct_values(documents_df, get_string_columns(documents_df))


def find_revolving_loans(
    spark: SparkSession,
    data_dir: str,
    field: str = "name_contract_type",
    value: object = REVOLVING,
) -> DataFrame:
    """Return the stored applications where ``field`` equals ``value`` (revolving loans by default)."""
    return (
        _load_collection(spark, data_dir, APPLICATION)
        .find({field: value})
        .selectExpr(*APPLICATION.columns, LINE_ID_COL)
    )


def scan_installment_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current installment documents as a flat, typed table."""
    return (
        _load_collection(spark, data_dir, INSTALLMENT)
        .find()
        .selectExpr(DOC_ID_COL, LINE_ID_COL, *INSTALLMENT.columns)
    )


def scan_previous_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current documents for previous applications as a flat, typed table."""
    return (
        _load_collection(spark, data_dir, PREVIOUS)
        .find()
        .selectExpr(DOC_ID_COL, LINE_ID_COL, *PREVIOUS.columns)
    )
