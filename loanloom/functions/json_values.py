"""Strict JSON parsing.

By default, Spark's parser ignores trailing content after the first value, accepts single quotes,
reads ``"NaN"`` as a number and coerces any value to a string. Here the input must be exactly one
JSON object, and a value is accepted only if its JSON type matches its column type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CORRUPT_RECORD_FIELD = "fault"
_CHECKSUM_FIELD = "text checksum"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
    **dict.fromkeys(("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}

# Input up to this size cannot exceed the parser's key length limit or nest deeply enough to overflow its stack.
_SANITIZE_THRESHOLD_BYTES = 3000
_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_DATA_KEY_PATTERN = r"(?:d|\\u0064)(?:a|\\u0061)(?:t|\\u0074)(?:a|\\u0061)"
# Matches each string in turn, capturing its content except for very long keys and container keys other than "data".
_NEXT_STRING_PATTERN = rf'\G([^"]*+")(?:{_CHAR_PATTERN}{{1000,}}+"(?=\s*:)|(?!{_DATA_KEY_PATTERN}"){_CHAR_PATTERN}*+"(?=\s*:\s*[\[{{])|({_CHAR_PATTERN}*+)")'

# Intermediate parse type for each column type, so that ``cast_parsed_value`` can validate the value.
PARSE_TYPES = {
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
    "string": "variant",
}


def _sanitize_json(raw_json: Column) -> Column:
    """Blank the keys of unused members that could crash the parser, preserving the input's validity."""
    return F.when(
        F.octet_length(raw_json) > _SANITIZE_THRESHOLD_BYTES,
        F.regexp_replace(raw_json, _NEXT_STRING_PATTERN, '$1$2"'),
    ).otherwise(raw_json)


def parse_object(raw_json: Column, fields_ddl: str) -> Column:
    """Parse ``raw_json`` using ``fields_ddl``; inspect the result with ``get_parsed_fields`` and ``is_single_object``.

    The input is wrapped in an array, followed by a sentinel element containing its checksum.
    The parser finds that checksum in the second element only if the input was one complete value.
    """
    checksum = F.xxhash64(raw_json).cast("string")
    wrapped_json = F.concat(
        F.lit('{"values":['),
        _sanitize_json(raw_json),
        F.lit(f',{{"{_CHECKSUM_FIELD}":"'),
        checksum,
        F.lit('"}]}'),
    )
    return F.from_json(
        wrapped_json,
        f"values array<struct<{fields_ddl}, `{_CHECKSUM_FIELD}` string>>, {_CORRUPT_RECORD_FIELD} string",
        _STRICT_JSON_OPTIONS,
    )


def get_parsed_fields(parsed: Column) -> Column:
    """Return the fields parsed by ``parse_object``. Missing fields and type mismatches are null."""
    return F.get(parsed["values"], 0)


def has_parse_error(parsed: Column) -> Column:
    """Check whether ``parse_object`` encountered a syntax error or a type mismatch."""
    return parsed[_CORRUPT_RECORD_FIELD].isNotNull()


def _is_clean_parse(raw_json: Column, parsed: Column) -> Column:
    checksum_matches = F.get(parsed["values"], 1)[_CHECKSUM_FIELD].eqNullSafe(
        F.xxhash64(raw_json).cast("string")
    )
    return (
        ~has_parse_error(parsed)
        & get_parsed_fields(parsed).isNotNull()
        & checksum_matches
    )


def is_single_object(raw_json: Column, parsed: Column) -> Column:
    """Check whether ``raw_json`` is exactly one well-formed object, given its ``parse_object`` result ``parsed``.

    The parser reports type mismatches and syntax errors the same way, so the few inputs that fail
    are reparsed with a schema that cannot cause a type mismatch.
    """
    return F.when(_is_clean_parse(raw_json, parsed), True).otherwise(
        _is_clean_parse(raw_json, parse_object(raw_json, "any string"))
    )


def cast_parsed_value(value_expr: str, sql_type: str) -> str:
    """Return SQL that casts a value parsed as ``PARSE_TYPES[sql_type]`` to ``sql_type``; null if it does not fit."""
    if sql_type == "string":
        return f"if(schema_of_variant({value_expr}) = 'STRING', string({value_expr}), NULL)"
    return f"try_cast({value_expr} AS {sql_type})"
