"""Load a raw CSV delivery into typed tables, quarantining rejected lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.features import with_history_features, fill_missing_with_zero
from loanloom.runtime.concurrency import map_concurrently
from loanloom.schemas import (
    APPLICATION,
    INSTALLMENT,
    LINE_ID_COL,
    PREVIOUS,
    LoanTables,
    RecordType,
    to_ddl,
)
from loanloom.sinks.versions import new_version, publish, get_published_path
from loanloom.sources.csv_delivery import parse_lines

_REJECT_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
}


@dataclass(frozen=True)
class LoadedTable:
    """Typed rows for accepted lines, and rejected lines with their file name, line number and rejection reason."""

    accepted: DataFrame
    rejected: DataFrame


def read_loaded_table(
    spark: SparkSession, output: str, record_type: RecordType
) -> LoadedTable:
    """Read the latest version that ``load_table`` wrote under ``output`` for a record type."""
    schema = to_ddl(
        {
            LINE_ID_COL: "bigint",
            **record_type.columns,
            **_REJECT_COLUMNS,
            "status": "string",
        }
    )
    df = spark.read.schema(schema).parquet(
        get_published_path(spark, f"{output}/{record_type.table}")
    )
    return LoadedTable(
        df.filter("status = 'accepted'").selectExpr(LINE_ID_COL, *record_type.columns),
        df.filter("status = 'rejected'").selectExpr(LINE_ID_COL, *_REJECT_COLUMNS),
    )


def load_table(
    lines_df: DataFrame, record_type: RecordType, output: str
) -> LoadedTable:
    """Parse the lines of one record type into ``<output>/<table>``, replacing the previous load.

    Writes the ``status=accepted`` and ``status=rejected`` partitions in a single pass, without a shuffle.
    """
    parsed_df = parse_lines(lines_df, record_type).selectExpr(
        LINE_ID_COL,
        *record_type.columns,
        *[f"if(reason IS NULL, NULL, {name}) AS {name}" for name in _REJECT_COLUMNS],
        "if(reason IS NULL, 'accepted', 'rejected') AS status",
    )
    with new_version(
        lines_df.sparkSession, f"{output}/{record_type.table}"
    ) as version_dir:
        parsed_df.write.partitionBy("status").parquet(version_dir)
    return read_loaded_table(lines_df.sparkSession, output, record_type)


def load_delivery(lines_df: DataFrame, output: str) -> LoanTables:
    """Load all three record types and return their accepted rows."""
    loaded_tables = map_concurrently(
        lines_df.sparkSession,
        lambda record_type: load_table(lines_df, record_type, output),
        (APPLICATION, PREVIOUS, INSTALLMENT),
    )
    return LoanTables(*(table.accepted for table in loaded_tables))


def delivery_features(lines_df: DataFrame, output: str) -> DataFrame:
    """Load a delivery and publish ``<output>/feature_table``: one unpruned row per accepted application line."""
    tables = load_delivery(lines_df, output)
    return publish(
        fill_missing_with_zero(
            with_history_features(tables.applications, tables, repeated_ids=True)
        ),
        f"{output}/feature_table",
    )
