"""Helpers for comparing results and for building small inputs."""

import csv
import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.runtime.literals import create_local_df
from loanloom.schemas import to_ddl
from loanloom.sources.feed import LINE_COLUMNS

TABLES = (
    "application_train",
    "application_test",
    "previous_application",
    "installments_payments",
    "feed_lines",
    "csv_lines",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns))


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within a tolerance."""
    actual_rows = sorted(to_tuples(actual_df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, wanted {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, to_tuples(expected))


def pairwise_auc(labels: Sequence[int], scores: Sequence[float | None]) -> float | None:
    """Compute the AUC by comparing every positive-negative pair. Null and NaN scores are ignored."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    positives, negatives = (
        scores[(labels == label) & ~np.isnan(scores)] for label in (1, 0)
    )
    if not positives.size or not negatives.size:
        return None
    return float(
        np.mean(
            (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
        )
    )


def make_feed_line(kind: str, **fields: object) -> str:
    return json.dumps(
        {"type": kind, "data": {name.upper(): value for name, value in fields.items()}}
    )


def make_payment_line(loan_id: int, installment_number: int, **fields: object) -> str:
    return make_feed_line(
        "installment",
        sk_id_prev=loan_id,
        num_instalment_version=1,
        num_instalment_number=installment_number,
        **fields,
    )


def make_feed_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a feed DataFrame from ``lines``, with line IDs starting at 1."""
    return create_local_df(
        spark,
        ((line_id, None, text) for line_id, text in enumerate(lines, 1)),
        to_ddl(LINE_COLUMNS),
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the file scan's row count after data skipping. The query must not shuffle."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def write_csv_files(data_dir: str, output_dir: Path) -> str:
    """Export the application and history tables as CSV files with upper-case headers."""
    for name in TABLES[:4]:
        table = run_sql(f"SELECT * FROM {name}", data_dir)
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            rows = [
                ["NaN" if value != value else value for value in row]
                for row in to_tuples(table)
            ]
            csv.writer(file, lineterminator="\n").writerows(
                [map(str.upper, table.column_names), *rows]
            )
    return str(output_dir)
