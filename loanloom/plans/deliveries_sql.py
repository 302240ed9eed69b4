"""DuckDB reference SQL for validating and loading the CSV delivery."""

from loanloom.plans.features_sql import FILLED_DERIVED_COLUMNS, join_history_sql
from loanloom.schemas import (
    APPLICATION,
    INSTALLMENT,
    PREVIOUS,
    RECORD_TYPES,
    RecordType,
)

_SPLIT_LINES = """(
    SELECT *, [
        nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
        FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"[^,]*|".*|[^,]*),', 1)
    ] AS fields
    FROM csv_lines
)"""


def _try_cast_sql(value_sql: str, sql_type: str) -> str:
    if sql_type == "string":
        return value_sql
    pattern = (
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN"
        if sql_type == "double"
        else r"[+-]?\d+"
    )
    return f"if(regexp_full_match({value_sql}, '{pattern}'), try_cast({value_sql} AS {sql_type}), NULL)"


def _validate_lines_sql(record_type: RecordType) -> str:
    field_exprs = {
        name: f"fields[{ordinal}]"
        for ordinal, name in enumerate(record_type.columns, 1)
    }
    return f"""(
        SELECT *, CASE
            WHEN line_text = '' THEN 'empty'
            WHEN len(fields) <> {len(field_exprs)} THEN 'wrong_width'
            WHEN {" OR ".join(f"({name} IS NULL AND {field_sql} IS NOT NULL)" for name, field_sql in field_exprs.items())}
                THEN 'bad_number'
            WHEN {" OR ".join(f"{name} IS NULL" for name in record_type.ids)} THEN 'missing_id'
        END AS reason
        FROM (
            SELECT *, {", ".join(f"{_try_cast_sql(field_exprs[name], record_type.columns[name])} AS {name}" for name in field_exprs)}
            FROM {_SPLIT_LINES}
            WHERE file_kind = '{record_type.table}'
        )
    )"""


def _accepted_rows_sql(record_type: RecordType) -> str:
    return f"SELECT line_id, {', '.join(record_type.columns)} FROM {_validate_lines_sql(record_type)} WHERE line_no <> 1 AND reason IS NULL"


_VALIDATED_LINES = " UNION ALL ".join(
    f"""SELECT line_id, file_kind, file_name, line_no, line_text, reason,
        '{",".join(record_type.columns).upper()}' AS header FROM {_validate_lines_sql(record_type)}"""
    for record_type in RECORD_TYPES
)

CSV_LOAD_APPLICATIONS = _accepted_rows_sql(APPLICATION)
CSV_LOAD_PREVIOUS_APPLICATIONS = _accepted_rows_sql(PREVIOUS)
CSV_LOAD_INSTALLMENTS = _accepted_rows_sql(INSTALLMENT)

CSV_REJECTED_LINES = f"SELECT * EXCLUDE (header) FROM ({_VALIDATED_LINES}) WHERE line_no <> 1 AND reason IS NOT NULL"

CSV_DELIVERY_REPORT = f"""
SELECT file_kind, file_name, bool_or(line_no = 1 AND line_text = header) AS header_ok,
    count(*) FILTER (line_no <> 1) AS n_lines,
    count(*) FILTER (line_no <> 1 AND reason = 'empty') AS n_empty,
    count(*) FILTER (line_no <> 1 AND reason = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (line_no <> 1 AND reason = 'bad_number') AS n_bad_number,
    count(*) FILTER (line_no <> 1 AND reason = 'missing_id') AS n_missing_id,
    count(*) FILTER (line_no <> 1 AND reason IS NULL) AS n_accepted
FROM ({_VALIDATED_LINES})
GROUP BY ALL
"""

CSV_INFER_SCHEMA = f"""
WITH headers AS (SELECT file_kind, arg_min(fields, line_id) AS names FROM {_SPLIT_LINES} WHERE line_no = 1 GROUP BY ALL),
cells AS (
    SELECT file_kind, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS cell
    FROM {_SPLIT_LINES} JOIN headers USING (file_kind)
    WHERE line_no <> 1 AND len(fields) = len(names)
)
SELECT file_kind, ordinal::int AS ordinal, coalesce(name, '') AS column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({_try_cast_sql("cell", "int")}) THEN 'int'
        WHEN count({_try_cast_sql("cell", "bigint")}) THEN 'bigint'
        WHEN count({_try_cast_sql("cell", "double")}) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_values
FROM (SELECT file_kind, generate_subscripts(names, 1) AS ordinal, unnest(names) AS name FROM headers)
LEFT JOIN cells USING (file_kind, ordinal)
GROUP BY file_kind, ordinal, name
"""

CSV_FEATURE_TABLE = f"""
WITH applications AS ({CSV_LOAD_APPLICATIONS}), loans AS ({CSV_LOAD_PREVIOUS_APPLICATIONS}),
    payments AS ({CSV_LOAD_INSTALLMENTS})
SELECT line_id, sk_id_curr, coalesce(target, 0) AS label, {FILLED_DERIVED_COLUMNS}
FROM {join_history_sql("applications", "loans", "payments")}
"""
