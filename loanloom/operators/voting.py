"""Weighted soft voting over risk scores, and joins for aligning independently produced scores."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import round_half_up
from loanloom.functions.sql_text import quoted
from loanloom.operators.ordering import with_row_index
from loanloom.operators.roc import SCORE_COL, compute_exact_auc
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.literals import create_local_df
from loanloom.schemas import LABEL_COL

Weightings = Mapping[str, Sequence[float]]

# Default weights for three scores. For models, the order is random forest, logistic regression, gradient boosting.
WEIGHTINGS: Weightings = {
    "w0": (1 / 3, 1 / 3, 1 / 3),
    "w1": (0.2, 0.2, 0.6),
    "w2": (0.6, 0.2, 0.2),
    "w3": (0.2, 0.6, 0.2),
}

# Votes that are equal when rounded to this many decimal places are ranked as ties.
VOTE_DECIMALS = 9


def _weighted_sum_sql(score_cols: Sequence[str], weight_exprs: Sequence[str]) -> str:
    terms = (
        f"{weight} * {quoted(score_col)}"
        for weight, score_col in zip(weight_exprs, score_cols, strict=True)
    )
    return f"nanvl({' + '.join(terms)}, NULL)"


def _to_double_literals(weights: Sequence[float]) -> list[str]:
    return [f"{float(weight)!r}D" for weight in weights]


def with_votes(
    df: DataFrame, score_cols: Sequence[str], weightings: Weightings = WEIGHTINGS
) -> DataFrame:
    """Add a column per weighting with the weighted sum of ``score_cols``; null if any score is null or NaN."""
    return df.withColumns(
        {
            name: F.expr(_weighted_sum_sql(score_cols, _to_double_literals(weights)))
            for name, weights in weightings.items()
        }
    )


def compute_vote_auc(
    df: DataFrame, score_cols: Sequence[str], candidates: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute the exact soft-voting AUC for every candidate weighting in a single pass over ``df``.

    The ``candidate`` output column is the index into ``candidates``.
    """
    weight_arrays_sql = ", ".join(
        f"array({', '.join(_to_double_literals(weights))})" for weights in candidates
    )
    weighted_score = F.expr(
        _weighted_sum_sql(score_cols, [f"weights[{i}]" for i in range(len(score_cols))])
    )
    scored_df = (
        df.dropna(subset=list(score_cols))
        .select(
            LABEL_COL,
            *score_cols,
            F.expr(f"posexplode(array({weight_arrays_sql})) AS (candidate, weights)"),
        )
        .select(
            "candidate",
            LABEL_COL,
            round_half_up(weighted_score, VOTE_DECIMALS).alias(SCORE_COL),
        )
    )
    candidate_ids_df = create_local_df(
        df.sparkSession, [(i,) for i in range(len(candidates))], "candidate int"
    )
    return compute_exact_auc(scored_df, ["candidate"], candidate_ids_df)


def search_weights(
    df: DataFrame, score_cols: Sequence[str], steps: int = 10
) -> DataFrame:
    """Grid search all weights (``parts / steps``) that sum to 1 and flag the best by AUC."""
    grid = [
        parts
        for parts in product(range(steps + 1), repeat=len(score_cols))
        if sum(parts) == steps
    ]
    auc_df = compute_vote_auc(
        df, score_cols, [[part / steps for part in parts] for parts in grid]
    )
    candidates_df = create_local_df(
        df.sparkSession, enumerate(grid), "candidate int, parts array<int>"
    )
    # The join and the unpartitioned window only process one row per candidate.
    return auc_df.join(F.broadcast(candidates_df), "candidate").selectExpr(
        "parts", "auc", "coalesce(auc = max(auc) OVER (), false) AS is_best"
    )


def join_by_key(score_dfs: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Left join score DataFrames on a unique key, retaining every row of the first."""
    return reduce(lambda left, right: left.join(right, join_key, "left"), score_dfs)


def join_by_position(score_dfs: Sequence[DataFrame], order_col: str) -> DataFrame:
    """Inner join score DataFrames on ``row_index``, assigned independently to each by sorting on ``order_col``.

    ``order_col`` is only used for sorting: it is dropped and never compared across DataFrames.
    The result is truncated to the length of the shortest input.
    """

    def add_row_index(scores_df: DataFrame) -> DataFrame:
        return with_row_index(scores_df, [order_col]).drop(order_col)

    indexed_dfs = map_concurrently(score_dfs[0].sparkSession, add_row_index, score_dfs)
    return reduce(lambda left, right: left.join(right, "row_index"), indexed_dfs)
