"""Select columns by type and reshape tables from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from loanloom.functions.sql_text import literal


def _get_columns_by_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    return _get_columns_by_type(df, NumericType)


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the floating-point columns, which can hold NaN."""
    return _get_columns_by_type(df, DoubleType, FloatType)


def get_string_columns(df: DataFrame) -> list[str]:
    return _get_columns_by_type(df, StringType)


def prevent_inlining(expr: Column) -> Column:
    """Wrap a ``select`` expression so it is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection, which
    would repeat an expensive parse. Filters on a generator's output cannot be pushed below it.
    """
    return F.explode_outer(F.array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames, adding a leading column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*")
        for name, df in dfs_by_source.items()
    )


def compute_column_statistics(
    df: DataFrame, stat_names: Sequence[str], aggregates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute statistics in a single pass over the table, returning one row per column.

    Args:
        stat_names: output column names for the statistics; they follow ``column_name`` in the result.
        aggregates: for each column, one SQL aggregate per statistic.
    """
    structs_sql = ", ".join(
        f"struct({literal(column)} AS column_name, "
        + ", ".join(
            f"{sql} AS {name}" for sql, name in zip(stat_exprs, stat_names, strict=True)
        )
        + ")"
        for column, stat_exprs in aggregates.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS statistics").select(
        F.inline("statistics")
    )
