"""SQL expression builders for splitting CSV lines and strictly casting their fields.

These handle arbitrary, possibly malformed input. Spark's ``from_csv`` fails the job on a line with too
many fields and truncates lines at U+FFFF, and a plain cast would accept whitespace around a number and
forms such as ``1d`` or ``inf``.
"""

from loanloom.functions.sql_text import literal

_INTEGER_PATTERN = literal(r"\A[+-]?[0-9]+\z")
_NUMBER_PATTERN = literal(
    r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
)
# Matches a field and its trailing comma: quoted, unterminated (consumes the rest of the line), or unquoted.
_FIELD_PATTERN = literal(r'(?s)("(?:[^"]++|"")*+"[^,]*+|".*|[^,]*+),')

# Ordered from narrowest to widest.
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def cast_field(field_expr: str, sql_type: str) -> str:
    """Return SQL that casts a field to one of ``TYPES_BY_WIDTH``, yielding null for empty or invalid values."""
    if sql_type == "string":
        return f"if({field_expr} = '', NULL, {field_expr})"
    return f"if({field_expr} RLIKE {_NUMBER_PATTERN if sql_type == 'double' else _INTEGER_PATTERN}, try_cast({field_expr} AS {sql_type}), NULL)"


def infer_type_index(field_expr: str) -> str:
    """Return SQL for the ``TYPES_BY_WIDTH`` index of the narrowest type that fits the field; null for a null field."""
    return f"""coalesce(
        int({cast_field(field_expr, "bigint")} NOT BETWEEN {-(2**31)} AND {2**31 - 1}),
        CASE WHEN {field_expr} RLIKE {_NUMBER_PATTERN} THEN 2 WHEN {field_expr} IS NOT NULL THEN 3 END)"""


def split_fields(line_expr: str) -> str:
    """Return SQL that splits a CSV line into a string array. Fields may be quoted, with embedded quotes doubled."""
    unquote_expr = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quoted_split_expr = f"transform(regexp_extract_all({line_expr} || ',', {_FIELD_PATTERN}), field -> {unquote_expr})"
    return f"""if(contains({line_expr}, '"'), {quoted_split_expr}, split({line_expr}, ','))"""
