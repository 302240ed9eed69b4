"""Parse the mixed JSON feed and route its records by type.

The feed is a table or stream of raw lines: ``line_id`` (arrival order), ``sent_at`` (the sender's
timestamp) and ``line_text``, which should be ``{"type": ..., "data": {...}}``. A line is *valid*
if it is a single JSON object of a known type whose ``data`` contains that type's key fields as
integers. For each key, the valid line with the highest ``line_id`` is the *document*.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.json_members import get_member, parse_members
from loanloom.functions.json_values import (
    PARSE_TYPES,
    has_parse_error,
    is_single_object,
    parse_object,
    get_parsed_fields,
    cast_parsed_value,
)
from loanloom.functions.sql_text import literal
from loanloom.operators.reshape import prevent_inlining
from loanloom.operators.upserts import get_latest_per_key
from loanloom.schemas import (
    COLLECTION_COL,
    COLUMN_TYPES,
    DOC_ID_COL,
    EXTRA_FIELDS_COL,
    LINE_ID_COL,
    RECORD_TYPES,
    RecordType,
    to_ddl,
)
from loanloom.sources.tables import read_lines_table
from loanloom.sources.text_lines import (
    FILE_PATH,
    assign_line_numbers,
    with_file_metadata,
)

FEED_TABLE = "feed_lines"
LINE_COLUMNS = {LINE_ID_COL: "bigint", "sent_at": "timestamp", "line_text": "string"}

# Feed files contain raw lines (text) or rows with the ``LINE_COLUMNS`` schema (json, parquet).
FORMATS = ("text", "json", "parquet")

# Matches files written by ``loanloom.jobs.feed_batches``, which wrap each raw line with its ID and timestamp.
_SPLIT_BATCH_FILE_PATTERN = r"/batch_no=\d+/[^/]+\.json$"

_KEY_COLUMNS = list(
    dict.fromkeys(name for record_type in RECORD_TYPES for name in record_type.key)
)


def text_to_feed_lines(text_df: DataFrame, first_line_id: int | None = 0) -> DataFrame:
    """Convert ``with_file_metadata`` output to feed lines, with IDs in read order and file mtimes as ``sent_at``.

    Streams cannot be numbered, so pass ``first_line_id=None`` to omit the IDs. Lines from a split feed are
    detected by their path and unwrapped, preserving their original IDs and timestamps.
    """
    if first_line_id is not None:
        text_df = assign_line_numbers(text_df).withColumn(
            LINE_ID_COL, F.col(LINE_ID_COL) + first_line_id
        )
    lines_df = text_df.withColumnRenamed("modified_at", "sent_at")
    wrapper = F.when(
        F.col(FILE_PATH).rlike(_SPLIT_BATCH_FILE_PATTERN),
        F.from_json("line_text", to_ddl(LINE_COLUMNS)),
    )
    output_cols = [name for name in LINE_COLUMNS if name in lines_df.columns]
    unwrap_exprs = [
        f"if(wrapper.line_text IS NULL, {name}, wrapper.{name}) AS {name}"
        for name in output_cols
    ]
    return lines_df.select("*", prevent_inlining(wrapper).alias("wrapper")).selectExpr(
        *unwrap_exprs
    )


def read_feed(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    """Read lines from feed files. See ``text_to_feed_lines`` for how raw text is handled."""
    if file_format == "text":
        return text_to_feed_lines(
            with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
        )
    return spark.read.load(
        path,
        file_format,
        to_ddl(LINE_COLUMNS),
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def read_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's raw lines from its Parquet table in ``data_dir``."""
    return read_lines_table(spark, data_dir, FEED_TABLE, LINE_COLUMNS)


def field(column: str) -> str:
    """Build SQL to extract a column requested from ``parse_lines``; null if it is missing or has the wrong type."""
    return cast_parsed_value(f"data.{column.upper()}", COLUMN_TYPES[column])


def build_collection_case_sql(
    exprs_by_type: Mapping[RecordType, str], collection_col: str = COLLECTION_COL
) -> str:
    """Build a SQL CASE that selects the expression for a row's collection, or null for unlisted collections."""
    cases = " ".join(
        f"WHEN {literal(record_type.collection)} THEN {expr}"
        for record_type, expr in exprs_by_type.items()
    )
    return f"CASE {collection_col} {cases} END"


def _build_envelope_schema(columns: Iterable[str]) -> str:
    fields = {
        name.upper(): PARSE_TYPES[COLUMN_TYPES[name]]
        for name in (*_KEY_COLUMNS, *columns)
    }
    return f"type string, data struct<{to_ddl(fields)}>"


def extract_data_fields() -> Column:
    """Extract the ``name`` and raw ``json`` of every field in a valid line's ``data``."""
    return parse_members(get_member(F.col("line_text"), "data"))


def _reparse_keys(parsed: Column, sql_type: str) -> Column:
    """Reparse the key fields as ``sql_type`` for the rare parse errors that may be a 64-bit integer overflow."""
    line_text = F.col("line_text")
    key_schema = to_ddl({name.upper(): sql_type for name in _KEY_COLUMNS})
    reparsed_keys = get_parsed_fields(
        parse_object(line_text, f"data struct<{key_schema}>")
    )["data"]
    return F.when(
        has_parse_error(parsed) & line_text.rlike(r":\s*+-?\d{19}"), reparsed_keys
    )


def _build_doc_id_sql(record_type: RecordType) -> str:
    """Build SQL to concatenate the key fields. On overflow, use the raw digits if the value is a JSON integer."""

    def build_key_field_sql(name: str) -> str:
        is_integer = f"numbers.{name} IS NOT NULL AND digits.{name} RLIKE '^-?[0-9]+$'"
        return f"coalesce(string(data.{name}), if({is_integer}, digits.{name}, NULL))"

    return " || '-' || ".join(
        build_key_field_sql(name.upper()) for name in record_type.key
    )


@cache
def extra_fields() -> Column:
    """Map each non-null ``data`` field outside the collection's schema to its raw JSON, for a valid parsed line.

    The result is null for most lines, where a regex pre-check finds only schema columns and the two envelope keys.
    """
    known_field_exprs, unknown_count_exprs = {}, {}
    for record_type in RECORD_TYPES:
        field_names = [name.upper() for name in record_type.columns]
        unknown_field_pattern = (
            rf'[{{,]\s*+"(?!(?:{"|".join(field_names)})")(?:[^"\\]++|\\.)*+"\s*+:'
        )
        known_field_exprs[record_type] = (
            f"array({', '.join(map(literal, field_names))})"
        )
        unknown_count_exprs[record_type] = (
            f"regexp_count(line_text, {literal(unknown_field_pattern)})"
        )

    def is_extra(member: Column) -> Column:
        return (member["json"] != "null") & ~F.array_contains(
            F.expr(build_collection_case_sql(known_field_exprs)), member["name"]
        )

    return F.when(
        F.expr(build_collection_case_sql(unknown_count_exprs)) > 2,
        F.map_from_entries(F.filter(extract_data_fields(), is_extra)),
    )


@cache
def _build_parse_columns(columns: tuple[str, ...]) -> tuple[Column, dict[str, Column]]:
    """Build ``parsed`` and its derived columns. Cached because every micro-batch needs the same expressions."""
    line_text = F.col("line_text")
    parsed = F.col("parsed")
    envelope = get_parsed_fields(parsed)
    return prevent_inlining(
        parse_object(line_text, _build_envelope_schema(columns))
    ).alias("parsed"), {
        "is_object": is_single_object(line_text, parsed),
        "type": envelope["type"],
        "data": envelope["data"],
        "numbers": _reparse_keys(parsed, "double"),
        "digits": _reparse_keys(parsed, "string"),
    }


def parse_lines(lines_df: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Parse each line once and add its validation result. Also supports streaming DataFrames.

    Valid lines get a ``collection`` and a ``doc_id`` (the key fields joined by ``-``). Invalid lines
    get a ``reason`` instead: ``malformed``, ``unknown_type`` or ``missing_key``.

    Args:
        columns: Columns to keep in ``data`` in addition to the keys. The parser skips all other fields.
    """
    known_types_sql = ", ".join(
        literal(record_type.collection) for record_type in RECORD_TYPES
    )
    doc_id_sql = build_collection_case_sql(
        {record_type: _build_doc_id_sql(record_type) for record_type in RECORD_TYPES},
        "type",
    )
    collection_sql = f"if({DOC_ID_COL} IS NULL, NULL, type)"
    reason_sql = f"""CASE WHEN {DOC_ID_COL} IS NOT NULL THEN NULL WHEN NOT is_object THEN 'malformed'
        WHEN type IN ({known_types_sql}) THEN 'missing_key' ELSE 'unknown_type' END"""
    parsed, derived_cols = _build_parse_columns(tuple(columns))
    return (
        lines_df.select("*", parsed)
        .withColumns(derived_cols)
        .select(
            "*",
            prevent_inlining(F.expr(f"if(is_object, {doc_id_sql}, NULL)")).alias(
                DOC_ID_COL
            ),
        )
        .selectExpr(
            *lines_df.columns,
            "data",
            f"{collection_sql} AS {COLLECTION_COL}",
            DOC_ID_COL,
            f"{reason_sql} AS reason",
        )
    )


def parse_lines_by_type(
    record_type: RecordType, lines_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Parse the valid lines of one record type. A pre-filter skips lines that cannot contain the type name."""
    line_text = F.col("line_text")
    # JSON can Unicode-escape any character; type names only use U+005F to U+007A.
    may_match = line_text.contains(f'"{record_type.collection}"') | (
        line_text.contains("\\u00") & line_text.rlike(r"\\u00[5-7]")
    )
    return parse_lines(lines_df.filter(may_match), columns).filter(
        F.col(COLLECTION_COL) == record_type.collection
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that belong to a collection."""
    return parsed_df.filter(f"{DOC_ID_COL} IS NOT NULL")


def select_records(
    parsed_df: DataFrame, record_type: RecordType, columns: Iterable[str] | None = None
) -> DataFrame:
    """Select ``doc_id``, ``line_id`` and the typed ``columns`` (default: all) from one record type's valid lines.

    The ``extra_fields`` column is passed through if ``parsed_df`` has it.
    """
    cast_exprs = [f"{field(name)} AS {name}" for name in columns or record_type.columns]
    passthrough_cols = [name for name in parsed_df.columns if name == EXTRA_FIELDS_COL]
    return parsed_df.filter(F.col(COLLECTION_COL) == record_type.collection).selectExpr(
        DOC_ID_COL, LINE_ID_COL, *cast_exprs, *passthrough_cols
    )


def parse_records(
    lines_df: DataFrame, record_type: RecordType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse raw lines into records of one type. See ``select_records`` for the output columns."""
    return select_records(
        parse_lines_by_type(record_type, lines_df, columns or record_type.columns),
        record_type,
        columns,
    )


def documents(
    lines_df: DataFrame, record_type: RecordType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse raw lines of one record type and return the latest record for each ``doc_id``."""
    return get_latest_per_key(
        parse_records(lines_df, record_type, columns), [DOC_ID_COL], LINE_ID_COL
    )
