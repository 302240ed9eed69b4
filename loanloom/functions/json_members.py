"""Extract the members of a well-formed JSON object, preserving their raw text.

Spark's built-in readers convert values while parsing, so they reject or alter duplicate keys, long numbers
and deep nesting. These expressions only split the text, so any valid JSON is preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.arrays import bind_once

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_CONTAINER_PATTERN = rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\]}}]'
# Starting after the opening brace, matches up to the next bracket or comma that is not inside a string or a
# flat container (an array or object with no nested containers).
_FRAGMENT_PATTERN = rf'(?:^\s*+\{{(?!\s*+\}})|\G(?!^))((?:{_STRING_PATTERN}|[^"\[\]{{}},]++|{_FLAT_CONTAINER_PATTERN})*+[\[\]{{}},])'
_JSON_WHITESPACE = " \t\r\n"


def _join_member_fragments(pieces: Column) -> Column:
    """Concatenate fragments into one string per member. A member ends at the first top-level comma or closing brace."""

    def scan_fragment(acc: Column, fragment: Column) -> Column:
        delimiter = F.right(fragment, F.lit(1))
        position = acc["place"] + 1
        depth = acc["depth"] + F.when(delimiter.isin("[", "{"), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        end_positions = F.when(
            (acc["depth"] == 0) & (depth <= 0), F.array_append(acc["ends"], position)
        )
        return F.struct(
            position.alias("place"),
            depth.alias("depth"),
            end_positions.otherwise(acc["ends"]).alias("ends"),
        )

    def build_members(acc: Column) -> Column:
        end_positions = acc["ends"]
        return F.transform(
            F.slice(end_positions, 2, F.size(end_positions)),
            lambda end, index: F.array_join(
                F.slice(pieces, end_positions[index] + 1, end - end_positions[index]),
                "",
            ),
        )

    initial_state = F.expr(
        "cast(struct(0, 0, array(0)) AS struct<place: int, depth: int, ends: array<int>>)"
    )
    is_nested = F.exists(
        pieces, lambda fragment: fragment.endswith("[") | fragment.endswith("{")
    )
    return F.when(
        is_nested, F.aggregate(pieces, initial_state, scan_fragment, build_members)
    ).otherwise(pieces)


def decode_json_string(raw_json: Column) -> Column:
    """Unquote and unescape a JSON string literal."""
    unescaped = F.from_json(
        F.concat(F.lit("["), raw_json, F.lit("]")), "array<string>"
    )[0]
    return F.when(raw_json.contains("\\"), unescaped).otherwise(
        F.btrim(raw_json, F.lit('"'))
    )


def _parse_member(text: Column) -> Column:
    def split_key_value(raw_key: Column) -> Column:
        remainder = F.substring(
            text, F.length(raw_key) + 1, F.length(text) - F.length(raw_key) - 1
        )
        value = F.btrim(remainder, F.lit(f":{_JSON_WHITESPACE}"))
        return F.struct(
            decode_json_string(F.btrim(raw_key, F.lit(_JSON_WHITESPACE))).alias("name"),
            value.alias("json"),
        )

    return bind_once(
        F.regexp_extract(text, rf"^\s*+{_STRING_PATTERN}", 0), split_key_value
    )


def _deduplicate_members(members: Column) -> Column:
    def drop_duplicates(names: Column) -> Column:
        def is_last_occurrence(member: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(names, index + 2, F.size(names)), member["name"]
            )

        return F.when(
            F.size(F.array_distinct(names)) < F.size(names),
            F.filter(members, is_last_occurrence),
        ).otherwise(members)

    return bind_once(members["name"], drop_duplicates)


def _parse_all_members(json_object: Column) -> Column:
    return F.transform(
        bind_once(
            F.regexp_extract_all(json_object, F.lit(_FRAGMENT_PATTERN)),
            _join_member_fragments,
        ),
        _parse_member,
    )


def parse_members(json_object: Column) -> Column:
    """Return an array of each member's unescaped ``name`` and raw ``json`` value. Duplicate keys keep the last value."""
    return bind_once(_parse_all_members(json_object), _deduplicate_members)


def get_member(json_object: Column, name: str) -> Column:
    """Return the raw JSON value of the last member called ``name``, or null if there is none."""
    matches = F.filter(
        _parse_all_members(json_object), lambda member: member["name"] == name
    )
    return F.try_element_at(matches, F.lit(-1))["json"]


def json_type(raw_json: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``object`` or ``array``; null for JSON null."""
    first_char = F.left(raw_json, F.lit(1))
    return (
        F.when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char != "n", "number")
    )


def is_integer(raw_json: Column) -> Column:
    """Check whether a value is an integer literal of any length, with no fraction or exponent."""
    return raw_json.rlike(r"^-?\d++$")
