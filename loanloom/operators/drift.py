"""Measure feature drift between training applications and new applications."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import round_half_up
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.reshape import get_numeric_columns, union_all
from loanloom.runtime.literals import create_local_df
from loanloom.runtime.scratch import materialize_to_parquet

N_QUANTILES = 10
DECIMALS = 6


def _count_by_value(
    combined_df: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    structs = (
        F.struct(F.lit(name).alias("column_name"), expr.alias("value"))
        for name, expr in value_exprs.items()
    )
    struct_array = F.array(*structs)
    return (
        combined_df.select("_is_new", F.inline(struct_array))
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("_is_new")).alias("n_old"),
            F.count_if("_is_new").alias("n_new"),
        )
    )


def _assign_quantile_bins(counts_df: DataFrame) -> DataFrame:
    """Assign decile bins. A value is above the k-th cut point if at least ceil(k * n / 10) training values are smaller."""
    n_cuts_below = (
        f"{N_QUANTILES} * (running_n_old - n_old) DIV greatest(total_n_old, 1)"
    )
    ranked_df = with_running_totals(counts_df, ["column_name"], ["value"], ["n_old"])
    return ranked_df.withColumn(
        "bin", F.expr(f"least({n_cuts_below}, {N_QUANTILES - 1})")
    )


def _count_by_bin(
    combined_df: DataFrame, numeric_cols: list[str], categorical_cols: list[str]
) -> DataFrame:
    """Return ``column_name``, ``n_old`` and ``n_new`` for each non-empty bin."""
    multi_value_bins, single_value_bins = [], []
    if numeric_cols:
        value_exprs = {
            name: round_half_up(combined_df[name].cast("double"), DECIMALS)
            for name in numeric_cols
        }
        multi_value_bins.append(
            _assign_quantile_bins(_count_by_value(combined_df, value_exprs)).drop(
                "value"
            )
        )
    if categorical_cols:
        counts_df = _count_by_value(
            combined_df,
            {name: combined_df[name].cast("string") for name in categorical_cols},
        ).drop("value")
        multi_value_bins.append(
            counts_df.filter("n_old = 0").withColumn("bin", F.lit(0))
        )
        single_value_bins.append(counts_df.filter("n_old > 0"))
    bin_counts_df = (
        union_all(multi_value_bins)
        .groupBy("column_name", "bin")
        .agg(*(F.sum(n).alias(n) for n in ("n_old", "n_new")))
    )
    return union_all([bin_counts_df.drop("bin"), *single_value_bins])


def compute_psi(training_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute ``n_bins`` and the population stability index (``psi``) of each training column against ``new_df``.

    Numeric values must be non-null; they are rounded to six decimals and binned by the exact training deciles.
    Each training category, including null, gets its own bin, and unseen categories share one. Both counts in each
    bin are smoothed by adding 0.5 to avoid zeros. A PSI above 0.1 warrants review; above 0.25 indicates major drift.
    """
    columns = training_df.columns
    numeric_cols = get_numeric_columns(training_df)
    datasets = {False: training_df, True: new_df}
    combined_df = union_all(
        df.select(*columns, F.lit(is_new).alias("_is_new"))
        for is_new, df in datasets.items()
    )
    combined_df = materialize_to_parquet(combined_df, "drift-features")
    bins_df = materialize_to_parquet(
        _count_by_bin(
            combined_df,
            numeric_cols,
            [name for name in columns if name not in numeric_cols],
        ),
        "drift-bins",
    )
    totals_df = bins_df.groupBy("column_name").agg(
        *(
            F.expr(f"sum(n_{suffix} + 0.5D) AS all_{suffix}")
            for suffix in ("old", "new")
        )
    )
    old_share = (F.col("n_old") + 0.5) / F.col("all_old")
    new_share = (F.col("n_new") + 0.5) / F.col("all_new")
    psi_terms_df = bins_df.join(F.broadcast(totals_df), "column_name").select(
        "column_name",
        F.lit(1).alias("n_bins"),
        ((old_share - new_share) * F.log(old_share / new_share)).alias("psi"),
    )
    zero_rows = [(name, 0, 0.0) for name in columns]
    zeros_df = create_local_df(
        training_df.sparkSession,
        zero_rows,
        "column_name string, n_bins int, psi double",
    )
    return (
        psi_terms_df.union(zeros_df)
        .groupBy("column_name")
        .agg(F.sum("n_bins").alias("n_bins"), F.sum("psi").alias("psi"))
    )
