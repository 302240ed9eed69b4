"""Diagnostic curves and comparisons that show how hyperparameters affect model performance."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.classifiers import (
    BASELINE_MODELS,
    Boosted,
    Logistic,
    ModelParams,
    get_daily_models,
    fit,
    with_staged_margins,
)
from loanloom.models.encoding import FEATURES_COL, Encoding
from loanloom.models.examples import Examples
from loanloom.models.scorer import PROBABILITY_COL, Scorer
from loanloom.models.tuning import best_position
from loanloom.operators.features import FeatureTable
from loanloom.operators.roc import (
    SCORE_COL,
    SCORE_NAME_COL,
    auc_per_column,
    compute_exact_auc,
    unpivot_scores,
)
from loanloom.operators.splits import SPLIT_COL, TEST, TRAIN, with_split
from loanloom.runtime.concurrency import map_concurrently
from loanloom.runtime.literals import create_local_df
from loanloom.schemas import LABEL_COL

# All L2 penalties used by the jobs and tuning grids.
PENALTIES = (0.01, 0.0255, 0.03, 0.255, 0.5)
LONG_BOOSTING = Boosted(max_depth=5, max_iter=20)
HASH_SIZE_MULTIPLIERS = (1, 4, 16)

_CONVERGENCE_ITERATIONS = 1000
_CONVERGENCE_TOLERANCE = 1e-12


def compute_train_test_auc(
    examples: Examples, settings: Mapping[str, ModelParams] = BASELINE_MODELS
) -> DataFrame:
    """Compute each model's AUC on the train and test splits; the gap indicates overfitting."""
    scorer = Scorer.train(settings, examples.part(TRAIN), examples.encoding)
    scored_df = unpivot_scores(
        scorer.predict(with_split(examples.rows)), list(settings), [SPLIT_COL]
    )
    groups_df = create_local_df(
        scored_df.sparkSession,
        [(name, split) for name in settings for split in (TRAIN, TEST)],
        f"{SCORE_NAME_COL} string, {SPLIT_COL} string",
    )
    return compute_exact_auc(
        scored_df, [SCORE_NAME_COL, SPLIT_COL], groups_df
    ).selectExpr(
        f"{SCORE_NAME_COL} AS model",
        SPLIT_COL,
        f"{examples.n_rows}L AS n_total",
        "n_pos + n_neg AS n_rows",
        "auc",
    )


def compute_boosting_curve(
    examples: Examples, settings: Boosted = LONG_BOOSTING
) -> DataFrame:
    """Compute train and test AUC after each boosting round, using one fit and one scoring pass."""
    model = Scorer.train(
        {"gbt": settings}, examples.part(TRAIN), examples.encoding
    ).models["gbt"]
    scored_df = with_staged_margins(
        with_split(examples.rows), model, "margins"
    ).selectExpr(
        SPLIT_COL, LABEL_COL, f"posexplode(margins) AS (position, {SCORE_COL})"
    )
    auc = {
        (row[SPLIT_COL], row["position"]): row["auc"]
        for row in compute_exact_auc(scored_df, [SPLIT_COL, "position"]).collect()
    }
    rounds = range(settings.max_iter)
    best_round = best_position([auc.get((TEST, i)) for i in rounds])
    return create_local_df(
        scored_df.sparkSession,
        (
            (
                i + 1,
                examples.n_rows,
                auc.get((TRAIN, i)),
                auc.get((TEST, i)),
                i == best_round,
            )
            for i in rounds
        ),
        "n_rounds int, n_rows bigint, train_auc double, test_auc double, is_best boolean",
    )


def compute_regularization_path(
    examples: Examples, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Fit logistic regression on all rows to convergence, once per penalty.

    ``objective`` is the final objective value: the mean ``log_loss`` plus half the penalty times the sum of
    the squared standardized coefficients. Both are null unless both classes are present.
    """
    spark = examples.rows.sparkSession
    examples = examples.for_many_fits()
    min_label, max_label = examples.rows.agg(F.min(LABEL_COL), F.max(LABEL_COL)).first()
    if min_label == max_label:
        results = [(None, None, 0)] * len(penalties)
    else:
        stddevs = (
            examples.rows.agg(Summarizer.std(F.col(FEATURES_COL))).first()[0].toArray()
        )

        def fit_with_penalty(penalty: float) -> tuple[float, float, int]:
            model = fit(
                Logistic(_CONVERGENCE_ITERATIONS, penalty, _CONVERGENCE_TOLERANCE),
                examples.rows,
            )
            objective = model.summary.objectiveHistory[-1]
            penalty_term = (
                penalty
                / 2
                * float(np.sum((model.coefficients.toArray() * stddevs) ** 2))
            )
            return objective, objective - penalty_term, model.summary.totalIterations

        results = map_concurrently(
            spark, fit_with_penalty, penalties, examples.fits_at_once
        )
    return create_local_df(
        spark,
        (
            (step, penalty, examples.n_rows, *result)
            for step, (penalty, result) in enumerate(zip(penalties, results), 1)
        ),
        "path_step int, penalty double, n_rows bigint, objective double, log_loss double, n_iterations int",
    )


def compute_hash_size_curve(
    features: FeatureTable, multipliers: Sequence[int] = HASH_SIZE_MULTIPLIERS
) -> DataFrame:
    """Compute logistic regression's test ``auc`` at several multiples of the default number of hash slots.

    ``n_colliding_columns`` counts the numeric columns that share a slot with another numeric column.
    In a collision, the column with the larger scale dominates, no matter how predictive the other is.
    """
    spark = features.unfilled.sparkSession
    default_encoding = Encoding.of(features.unfilled)

    def evaluate_hash_size(multiplier: int) -> tuple[int, int, float | None]:
        examples = Examples.of(features, n_slots=multiplier * default_encoding.n_slots)
        scorer = Scorer.train(
            get_daily_models("lr"), examples.part(TRAIN), examples.encoding
        )
        metrics = auc_per_column(
            scorer.predict(examples.part(TEST)), [PROBABILITY_COL]
        ).first()
        numeric_sources = replace(examples.encoding, text=[]).slot_sources(
            features.unfilled
        )
        return (
            examples.encoding.n_slots,
            sum(len(names) for names in numeric_sources if len(names) > 1),
            metrics.auc,
        )

    rows = map_concurrently(spark, evaluate_hash_size, multipliers)
    return create_local_df(
        spark, rows, "n_slots int, n_colliding_columns int, auc double"
    )
