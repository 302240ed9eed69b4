"""Model explainability: weights per hash slot and permutation importance per input column."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.draws import uniform_int, uniform
from loanloom.functions.sql_text import quoted
from loanloom.models.classifiers import Model, slot_weights
from loanloom.models.scorer import Scorer
from loanloom.operators.roc import SCORE_NAME_COL, compute_exact_auc, unpivot_scores
from loanloom.operators.splits import SEED
from loanloom.runtime.literals import create_local_df
from loanloom.runtime.scratch import materialize_to_parquet
from loanloom.schemas import BORROWER_ID_COL, LABEL_COL

# Values are permuted within random groups of about this many rows.
_ROWS_PER_GROUP = 500
_MAX_ROWS_PER_TASK = 100_000
_UNCHANGED = -1


def top_slot(model: Model) -> int:
    """Return the slot with the largest importance or absolute coefficient, breaking ties by lowest index."""
    magnitudes = [abs(weight) for weight in slot_weights(model)]
    return magnitudes.index(max(magnitudes))


def build_slot_weight_table(scorer: Scorer, features_df: DataFrame) -> DataFrame:
    """Return the importance or coefficient per model and slot, with the slot's source columns in ``features_df``."""
    slot_sources = scorer.encoding.slot_sources(features_df)
    return create_local_df(
        features_df.sparkSession,
        (
            (name, slot, ",".join(sources), weight, f"{weight:.10f}")
            for name, model in scorer.models.items()
            for slot, (sources, weight) in enumerate(
                zip(slot_sources, slot_weights(model), strict=True)
            )
        ),
        "model string, slot int, source_columns string, weight double, weight_text string",
    )


def _build_permuted_copies(
    df: DataFrame, columns: Sequence[str], n_rows: int, seed: int
) -> DataFrame:
    """Return each original row, plus one copy per column with that column's value taken from another random row.

    Copies identical to the original are omitted and represented by the original row: ``variants`` lists the
    indices of the columns whose permutation each output row represents.
    """
    n_groups = max(1, n_rows // _ROWS_PER_GROUP)
    window = Window.partitionBy("_group").orderBy(
        uniform(BORROWER_ID_COL, seed, "permutation order"), BORROWER_ID_COL
    )
    values = F.struct(*map(quoted, columns))
    permuted_exprs = (
        f"if(variant = {i}, _donor.{quoted(name)}, {quoted(name)}) AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    unchanged_indices_sql = ", ".join(
        f"if(_donor.{quoted(name)} <=> {quoted(name)}, {i}, NULL)"
        for i, name in enumerate(columns)
    )
    # Set the partition count explicitly, since input size is a poor estimate of the work after the explode.
    # Keep it low, since every task has to deserialize the models.
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
    return (
        df.withColumn(
            "_group", uniform_int(n_groups, BORROWER_ID_COL, seed, "permutation group")
        )
        .repartition(n_tasks, "_group")
        .withColumn(
            "_donor",
            F.coalesce(F.lead(values).over(window), F.first(values).over(window)),
        )
        .withColumn("_equal", F.expr(f"array_compact(array({unchanged_indices_sql}))"))
        .withColumn(
            "variant",
            F.expr(
                f"explode(array_except(sequence({_UNCHANGED}, {len(columns) - 1}), _equal))"
            ),
        )
        .withColumn(
            "variants",
            F.expr(
                f"if(variant = {_UNCHANGED}, array_append(_equal, variant), array(variant))"
            ),
        )
        .selectExpr("variants", LABEL_COL, *permuted_exprs)
    )


def compute_permutation_importances(
    scorer: Scorer, holdout_df: DataFrame, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Rank the input columns by the drop in each model's AUC when the column's values are permuted.

    A slot's weight cannot be attributed to the individual columns that collide in it, so columns are
    permuted before hashing. All columns and models are evaluated in one pass.

    Args:
        holdout_df: About ``n_rows`` labeled rows of the feature table that were not used for training.

    Returns:
        ``model``, ``column_name``, ``auc_drop``, ``importance`` (the column's share of the model's total positive
        AUC drop) and a 1-based ``importance_rank``.
    """
    columns = scorer.encoding.columns
    copies_df = scorer.score(
        _build_permuted_copies(holdout_df, columns, n_rows, seed), "variants", LABEL_COL
    )
    scored_df = materialize_to_parquet(
        copies_df.select(
            F.explode("variants").alias("variant"), LABEL_COL, *scorer.models
        ),
        "permuted-scores",
    )
    auc_df = compute_exact_auc(
        unpivot_scores(scored_df, list(scorer.models), ["variant"]),
        [SCORE_NAME_COL, "variant"],
    )
    auc = {
        (row[SCORE_NAME_COL], row["variant"]): row["auc"] for row in auc_df.collect()
    }

    def rank_columns(model: str) -> list[tuple]:
        baseline_auc = auc.get((model, _UNCHANGED))
        if baseline_auc is None:
            return [(model, name, None, None, None) for name in columns]
        auc_drops = {
            name: baseline_auc - auc[model, i] for i, name in enumerate(columns)
        }
        total_drop = sum(drop for drop in auc_drops.values() if drop > 0) or 1.0
        ranked = sorted(auc_drops.items(), key=lambda item: (-item[1], item[0]))
        return [
            (model, name, drop, max(drop, 0.0) / total_drop, rank)
            for rank, (name, drop) in enumerate(ranked, 1)
        ]

    return create_local_df(
        holdout_df.sparkSession,
        (row for model in scorer.models for row in rank_columns(model)),
        "model string, column_name string, auc_drop double, importance double, importance_rank int",
    )
