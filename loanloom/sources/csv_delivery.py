"""Parse and validate a delivery of CSV files that may contain malformed lines.

A delivery is a table of raw lines: ``line_id``, ``file_kind`` (the table the file holds),
``file_name``, ``line_no`` (1 is the header) and ``line_text``. Each line is validated independently,
so uneven file sizes do not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.csv_values import (
    TYPES_BY_WIDTH,
    infer_type_index,
    split_fields,
    cast_field,
)
from loanloom.functions.sql_text import literal
from loanloom.operators.reshape import prevent_inlining, union_all
from loanloom.schemas import LINE_ID_COL, RECORD_TYPES, RecordType
from loanloom.sources.tables import read_lines_table
from loanloom.sources.text_lines import assign_line_numbers, with_file_metadata

DELIVERY_TABLE = "csv_lines"
LINE_COLUMNS = {
    LINE_ID_COL: "bigint",
    "file_kind": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# Rejection reasons in priority order; the first match applies.
REJECT_REASONS = ("empty", "wrong_width", "bad_number", "missing_id")


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw lines from the files in ``input_dir``, named ``<kind>.csv`` or ``<kind>_<number>.csv``."""
    lines_df = assign_line_numbers(with_file_metadata(spark.read.text(input_dir)))
    file_kind = F.regexp_replace("file_name", r"([_-][0-9]+)?\.csv(\.\w+)?$", "")
    return lines_df.withColumn("file_kind", file_kind).select(*LINE_COLUMNS)


def read_delivery_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery's raw lines from its Parquet table in ``data_dir``."""
    return read_lines_table(spark, data_dir, DELIVERY_TABLE, LINE_COLUMNS)


def _fields() -> Column:
    return prevent_inlining(F.expr(split_fields("line_text"))).alias("fields")


def parse_lines(lines_df: DataFrame, record_type: RecordType) -> DataFrame:
    """Parse one record type's data lines into typed columns and a rejection ``reason`` (null if valid)."""
    raw_exprs = {
        name: f"get(fields, {position})"
        for position, name in enumerate(record_type.columns)
    }
    cast_exprs = [
        f"{cast_field(raw_exprs[name], sql_type)} AS {name}"
        for name, sql_type in record_type.columns.items()
    ]
    numeric_cols = [
        name for name, sql_type in record_type.columns.items() if sql_type != "string"
    ]
    reject_conditions = (
        "line_text = ''",
        f"size(fields) != {len(raw_exprs)}",
        " OR ".join(
            f"({name} IS NULL AND {raw_exprs[name]} != '')" for name in numeric_cols
        ),
        " OR ".join(f"{name} IS NULL" for name in record_type.ids),
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in zip(REJECT_REASONS, reject_conditions, strict=True)
    )
    return (
        lines_df.filter(
            (F.col("file_kind") == record_type.table) & (F.col("line_no") != 1)
        )
        .select(*LINE_COLUMNS, _fields())
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *LINE_COLUMNS, *record_type.columns, f"CASE {reason_cases} END AS reason"
        )
    )


def build_delivery_report(lines_df: DataFrame) -> DataFrame:
    """Report header validity and data line counts by validation result for each file of a known kind."""
    header_cases = " ".join(
        f"WHEN {literal(record_type.table)} THEN {literal(','.join(record_type.columns).upper())}"
        for record_type in RECORD_TYPES
    )
    headers_df = (
        lines_df.filter("line_no = 1")
        .selectExpr(
            "file_kind",
            "file_name",
            f"line_text = CASE file_kind {header_cases} END AS header_ok",
        )
        .filter("header_ok IS NOT NULL")
    )
    validation_dfs = [
        parse_lines(lines_df, record_type).selectExpr(
            "file_kind", "file_name", "coalesce(reason, 'accepted') AS verdict"
        )
        for record_type in RECORD_TYPES
    ]
    return (
        union_all([headers_df, *validation_dfs])
        .groupBy("file_kind", "file_name")
        .agg(
            F.expr("count_if(header_ok) > 0 AS header_ok"),
            F.expr("count(verdict) AS n_lines"),
            *[
                F.expr(f"count_if(verdict = '{status}') AS n_{status}")
                for status in (*REJECT_REASONS, "accepted")
            ],
        )
    )


def _explode_fields(lines_df: DataFrame) -> DataFrame:
    """Explode lines into one row per field: ``file_kind``, ``width`` (field count), ``ordinal`` and ``text``."""
    return (
        lines_df.select("file_kind", _fields())
        .withColumn("width", F.size("fields"))
        .selectExpr("file_kind", "width", "posexplode(fields) AS (position, text)")
        .selectExpr("file_kind", "width", "position + 1 AS ordinal", "text")
    )


def infer_columns(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the non-empty values for each file kind and column.

    Each file kind uses the header with the lowest line ID. Values are aggregated by field count before
    the join, so each header matches only lines with the same number of fields.
    """
    join_keys = ["file_kind", "width", "ordinal"]
    headers_df = (
        lines_df.filter("line_no = 1")
        .groupBy("file_kind")
        .agg(F.min_by("line_text", LINE_ID_COL).alias("line_text"))
    )
    type_stats_df = (
        _explode_fields(lines_df.filter("line_no != 1"))
        .filter("text != ''")
        .groupBy(join_keys)
        .agg(
            F.expr(f"max({infer_type_index('text')}) AS type_rank"),
            F.expr("count(*) AS n_values"),
        )
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(TYPES_BY_WIDTH)), "type_rank"), F.lit("string")
    )
    return (
        _explode_fields(headers_df)
        .join(type_stats_df, join_keys, "left")
        .select(
            "file_kind",
            "ordinal",
            F.col("text").alias("column_name"),
            inferred_type.alias("inferred_type"),
            "n_values",
        )
        .fillna(0, "n_values")
    )
