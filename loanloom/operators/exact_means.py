"""Incremental means that support retractions without accumulating rounding error.

A floating-point sum loses small values added to a large one, and an infinite value cannot be retracted.
Instead, each value is split into integer limbs and summed within its magnitude band. These sums are exact,
so they do not depend on the order or batching of inserts and retractions. Amounts from 0.001 to 17 billion
all fall in band 0, so a group nearly always has one row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_COL = "weight"
BAND_COL = "band"

# Band 0 holds zero and the magnitudes from 2**_LOWEST_BIT up to 2**(_LOWEST_BIT + _BAND_BITS).
_LOWEST_BIT = -10
_BAND_BITS = 44
# Non-finite values are only counted, each in a dedicated band.
_SPECIAL_BANDS = {"-Infinity": 100, "Infinity": 101, "NaN": 102}
# Each value is summed as four limbs of this width, which allows 2**38 values per group without overflow.
_LIMB_BITS = 25
# After scaling by 2**_SHIFT, a band 0 value uses two limbs for its integer part and two for its fraction.
_SHIFT = 15


def _power_of_two_sql(exponent: int) -> str:
    return f"{2.0**exponent!r}D"


def _band_sql(value: str) -> str:
    non_finite_cases = " ".join(
        f"WHEN {value} = double('{name}') THEN {band}"
        for name, band in _SPECIAL_BANDS.items()
    )
    in_band_zero = f"abs({value}) BETWEEN {_power_of_two_sql(_LOWEST_BIT)} AND {_power_of_two_sql(_LOWEST_BIT + _BAND_BITS)}"
    magnitude_band = f"int(floor((log2(abs({value})) - {_LOWEST_BIT}) / {_BAND_BITS}))"
    return f"CASE WHEN {value} IS NULL OR {value} = 0 OR {in_band_zero} THEN 0 {non_finite_cases} ELSE {magnitude_band} END"


def _scale_by_bands_sql(value: str, n_bands: str) -> str:
    """Build SQL to scale ``value`` up by ``n_bands`` bands, in two steps as the full factor may not fit a double."""
    sqrt_factor = f"pow(2, {_BAND_BITS // 2} * {n_bands})"
    return f"if({BAND_COL} = 0, {value}, {value} * {sqrt_factor} * {sqrt_factor})"


@dataclass(frozen=True)
class ExactMeans:
    """Aggregation by ``group`` that averages the ``measures`` columns and counts rows where ``counted`` is true."""

    group: str
    counted: str
    measures: Sequence[str]

    def sums(self, weighted_df: DataFrame) -> DataFrame:
        """Compute exact sums by group and ``band`` of a table or stream with ``weight`` 1 (insert) or -1 (retract)."""
        passthrough_cols = (self.group, BAND_COL, WEIGHT_COL, self.counted)
        band_exprs = {
            f"{name}_band": F.expr(_band_sql(f"double({name})"))
            for name in self.measures
        }
        all_in_band_zero = " AND ".join(f"{band_col} = 0" for band_col in band_exprs)
        row_bands = f"if({all_in_band_zero}, array(0), array_distinct(array(0, {', '.join(band_exprs)})))"
        is_finite = f"{BAND_COL} < {min(_SPECIAL_BANDS.values())}"
        scaled_exprs = [
            f"CASE WHEN {name} IS NULL OR {name}_band != {BAND_COL} THEN NULL WHEN {is_finite}"
            f" THEN {_scale_by_bands_sql(f'double({name})', f'-{BAND_COL}')} * {_power_of_two_sql(_SHIFT)} ELSE 0 END AS {name}"
            for name in self.measures
        ]
        sum_exprs = [
            f"sum(if({BAND_COL} = 0 AND {self.counted}, {WEIGHT_COL}, 0)) AS {self.counted}"
        ]
        for name in self.measures:
            parts = (
                f"bigint({name})",
                f"bigint(({name} - bigint({name})) * {_power_of_two_sql(2 * _LIMB_BITS)})",
            )
            limbs = [
                f"{part} {operator} {2**_LIMB_BITS}"
                for part in parts
                for operator in ("DIV", "%")
            ]
            sum_exprs += [
                f"sum({WEIGHT_COL} * ({limb})) AS {name}_{i}"
                for i, limb in enumerate(limbs)
            ]
            sum_exprs.append(f"sum(if({name} IS NULL, 0, {WEIGHT_COL})) AS {name}_n")
        banded_df = (
            weighted_df.withColumns(band_exprs)
            .withColumn(BAND_COL, F.explode(F.expr(row_bands)))
            .selectExpr(*passthrough_cols, *scaled_exprs)
        )
        return banded_df.groupBy(self.group, BAND_COL).agg(*map(F.expr, sum_exprs))

    def added_up(self, sums_df: DataFrame) -> DataFrame:
        """Merge a union of partial ``sums`` results into one row per group and band."""
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}")
            for name in sums_df.columns
            if name not in (self.group, BAND_COL)
        )
        return sums_df.groupBy(self.group, BAND_COL).agg(*sum_exprs)

    @property
    def band_columns(self) -> dict[str, str]:
        """The output schema of ``band_means``, as a mapping of column name to type."""
        count_cols = [self.counted, *(f"{name}_n" for name in self.measures)]
        value_types = dict.fromkeys(self.measures, "double") | dict.fromkeys(
            count_cols, "bigint"
        )
        return {self.group: "bigint", BAND_COL: "int", **value_types}

    def band_means(self, sums_df: DataFrame) -> DataFrame:
        """Compute each measure's mean and value count (``<measure>_n``) for each group and band in ``sums_df``."""

        def build_mean_sql(name: str) -> str:
            # Combine the limbs as decimals so they cancel exactly before any rounding.
            high, low = (
                f"cast({name}_{i} AS decimal(19)) * {2**_LIMB_BITS} + {name}_{i + 1}"
                for i in (0, 2)
            )
            total = f"(double({high}) + double({low}) * {_power_of_two_sql(-2 * _LIMB_BITS)}) * {_power_of_two_sql(-_SHIFT)}"
            non_finite_cases = " ".join(
                f"WHEN {BAND_COL} = {band} THEN double('{value}')"
                for value, band in _SPECIAL_BANDS.items()
            )
            finite_mean = _scale_by_bands_sql(f"{total} / {name}_n", BAND_COL)
            return f"CASE WHEN {name}_n = 0 THEN NULL {non_finite_cases} ELSE {finite_mean} END AS {name}"

        return sums_df.selectExpr(
            *(
                build_mean_sql(name) if name in self.measures else name
                for name in self.band_columns
            )
        )

    def means(self, band_means_df: DataFrame) -> DataFrame:
        """Return the count and means of each group with a positive count. A measure with no values has a null mean."""
        mean_exprs = (
            F.expr(f"try_divide(sum({name} * {name}_n), sum({name}_n)) AS {name}")
            for name in self.measures
        )
        group_means_df = band_means_df.groupBy(self.group).agg(
            F.sum(self.counted).alias(self.counted), *mean_exprs
        )
        return group_means_df.filter(F.col(self.counted) > 0)
