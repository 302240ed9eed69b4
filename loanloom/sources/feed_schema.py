"""Schema inference for feed records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.draws import uniform
from loanloom.functions.json_members import is_integer, json_type
from loanloom.schemas import (
    APPLICATION,
    COLLECTION_COL,
    INSTALLMENT,
    LINE_ID_COL,
    PREVIOUS,
)
from loanloom.sources.feed import extract_data_fields, parse_lines, filter_valid_lines

# Sampling rate per collection for schema inference; payments are by far the most common record type.
SAMPLE_RATES: Mapping[str, float] = {
    INSTALLMENT.collection: 0.01,
    PREVIOUS.collection: 0.1,
    APPLICATION.collection: 0.1,
}

_COMMON_TYPE_SQL = """CASE WHEN size(types) = 1 THEN types[0]
    WHEN array_sort(types) = array('bigint', 'double') THEN 'double' ELSE 'string' END"""


def _infer_json_type(json_value: Column) -> Column:
    """Infer a JSON value's SQL type (null for JSON null). A number with a fraction or exponent is a double, even ``1.0``."""
    value_type = json_type(json_value)
    numeric_type = F.when(is_integer(json_value), "bigint").otherwise("double")
    return (
        F.when(value_type == "number", numeric_type)
        .when(value_type == "object", "struct")
        .otherwise(value_type)
    )


def _describe_fields(parsed_df: DataFrame) -> DataFrame:
    type_counts_df = (
        filter_valid_lines(parsed_df)
        .select(
            COLLECTION_COL,
            LINE_ID_COL,
            F.inline(extract_data_fields()).alias("field_name", "json"),
        )
        .groupBy(
            COLLECTION_COL, "field_name", _infer_json_type(F.col("json")).alias("type")
        )
        .agg(F.count("*").alias("n_lines"), F.min(LINE_ID_COL).alias(LINE_ID_COL))
    )
    return (
        type_counts_df.groupBy(COLLECTION_COL, "field_name")
        .agg(
            F.expr("collect_list(type) AS types"),
            F.expr("sum(n_lines) AS n_present"),
            F.expr("sum(if(type IS NULL, 0, n_lines)) AS n_values"),
            F.expr(f"min({LINE_ID_COL}) AS first_line_id"),
        )
        .selectExpr(
            COLLECTION_COL,
            "field_name",
            f"{_COMMON_TYPE_SQL} AS inferred_type",
            "n_present",
            "n_values",
            "first_line_id",
        )
    )


def infer_fields(lines_df: DataFrame) -> DataFrame:
    """Return the inferred type, counts and first line ID of each ``data`` field in the valid lines, per collection.

    Mixed integers and doubles widen to ``double``; other mixed types and all-null fields fall back to ``string``.
    """
    return _describe_fields(parse_lines(lines_df))


def infer_fields_from_sample(
    lines_df: DataFrame, rates: Mapping[str, float] = SAMPLE_RATES, seed: int = 0
) -> DataFrame:
    """Infer fields from a random sample as in ``infer_fields``, extrapolating ``est_values`` to the full feed.

    A line's random value is independent of its text, so lines above the highest rate are dropped before parsing.
    """
    random_value = uniform(LINE_ID_COL, seed, "schema sample")
    rate = F.map_from_arrays(F.lit(list(rates)), F.lit(list(rates.values())))[
        F.col(COLLECTION_COL)
    ]
    sample_df = parse_lines(lines_df.filter(random_value < max(rates.values()))).filter(
        random_value < rate
    )
    return _describe_fields(sample_df).select(
        COLLECTION_COL,
        "field_name",
        "inferred_type",
        (F.col("n_values") / rate).alias("est_values"),
    )
