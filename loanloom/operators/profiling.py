"""Profile missing values in wide tables and identify sparse columns to drop."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import quoted
from loanloom.operators.reshape import compute_column_statistics, get_float_columns
from loanloom.schemas import BORROWER_ID_COL, LABEL_COL, LOAN_ID_COL

PROTECTED_COLUMNS = (BORROWER_ID_COL, LOAN_ID_COL, LABEL_COL)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_nan`` and ``null_ratio`` per column. NaN does not count as null."""
    float_cols = get_float_columns(df)
    count_exprs = {
        name: (
            "count(*)",
            f"count(*) - count({quoted(name)})",
            f"count_if(isnan({quoted(name)}))" if name in float_cols else "0L",
        )
        for name in df.columns
    }
    profile_df = compute_column_statistics(
        df, ("n_rows", "n_null", "n_nan"), count_exprs
    )
    return profile_df.withColumn("null_ratio", F.try_divide("n_null", "n_rows"))


@dataclass(frozen=True)
class NullShares:
    """A table's row count and per-column null ratios. Ratios are 0 for an empty table."""

    n_rows: int
    ratios: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame) -> "NullShares":
        """Compute null ratios for all columns in a single pass."""
        n_rows, *non_null_counts = df.selectExpr(
            "count(*)", *[f"count({quoted(name)})" for name in df.columns]
        ).first()
        return cls(
            n_rows,
            {
                name: (n_rows - n) / max(n_rows, 1)
                for name, n in zip(df.columns, non_null_counts)
            },
        )

    def sparse_columns(
        self, null_threshold: float, protected_cols: Collection[str] = PROTECTED_COLUMNS
    ) -> list[str]:
        """Return the unprotected columns whose null ratio is strictly greater than ``null_threshold``."""
        return [
            name
            for name, ratio in self.ratios.items()
            if ratio > null_threshold and name not in protected_cols
        ]
