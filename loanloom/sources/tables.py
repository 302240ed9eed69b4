"""Readers for loan tables stored as Parquet or well-formed CSV."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.filesystem import StoragePath
from loanloom.schemas import LoanTables, RecordType, to_ddl

NEW_APPLICATIONS_TABLE = "application_test"

# Comma-separated; quotes inside a quoted field are escaped by doubling.
CSV_DIALECT = {"quote": '"', "escape": '"'}

_MIN_BYTES_PER_TASK = 256 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def estimate_task_count(n_bytes: float) -> int:
    """Estimate how many tasks to use for parsing or serializing rows that occupy ``n_bytes`` in Parquet."""
    return max(1, math.ceil(n_bytes / _MIN_BYTES_PER_TASK))


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Increase the parallelism of ``df``, read from ``path``, for work that costs far more per row than a shuffle.

    A small file often has a single row group and is read by a single task, so small tables with fewer files
    than cores are repartitioned. Other tables are returned unchanged.
    """
    location = StoragePath(df.sparkSession, path)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if location.file_count() >= n_cores or location.size() > n_cores * _ROW_GROUP_BYTES:
        return df
    n_tasks = min(n_cores, estimate_task_count(location.size()))
    return df.repartition(n_tasks) if n_tasks > 1 else df


def read_lines_table(
    spark: SparkSession, data_dir: str, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet table of raw lines, repartitioning it for parsing if needed."""
    path = get_table_path(data_dir, table_name)
    return repartition_small_input(
        spark.read.schema(to_ddl(columns)).parquet(path), path
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    record_type: RecordType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header row and lowercase the column names.

    Column names come from the header and types from ``record_type``, so the files are read once.
    An extra pass infers the types of columns missing from ``record_type``, or of all columns if
    ``options`` enables ``inferSchema``. A value that does not match its type fails the job;
    use ``loanloom.jobs.delivery`` for files that may contain malformed lines.
    """
    csv_options = {
        **CSV_DIALECT,
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        **(options or {}),
    }
    infer_schema = csv_options.pop("inferSchema", "false").lower() == "true"
    names = [
        name.lower() for name in spark.read.options(**csv_options).csv(path).columns
    ]
    types = {} if infer_schema else dict(record_type.columns)
    if not types.keys() >= set(names):
        types = (
            dict(
                spark.read.options(**csv_options)
                .csv(path, inferSchema=True)
                .toDF(*names)
                .dtypes
            )
            | types
        )
    return spark.read.options(**csv_options).csv(
        path, schema=to_ddl({name: types[name] for name in names})
    )


def read_loan_tables(spark: SparkSession, data_dir: str) -> LoanTables:
    """Read ``<table>.parquet`` for each of the three loan tables."""

    def read(record_type: RecordType) -> DataFrame:
        return read_table(spark, data_dir, record_type.table)

    return LoanTables(*map_concurrently(spark, read, LoanTables.RECORDS))


def read_loan_csvs(
    spark: SparkSession, data_dir: str, options: Mapping[str, str] | None = None
) -> LoanTables:
    """Read ``<table>.csv`` for each of the three loan tables."""

    def read(record_type: RecordType) -> DataFrame:
        return read_csv_table(
            spark, f"{data_dir}/{record_type.table}.csv", record_type, options
        )

    return LoanTables(*map_concurrently(spark, read, LoanTables.RECORDS))
