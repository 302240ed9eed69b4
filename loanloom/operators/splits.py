"""Reproducible train/test splits and cross-validation folds, derived from the application ID."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.functions.draws import uniform_int, weighted_choice
from loanloom.schemas import BORROWER_ID_COL

SPLIT_COL = "split"
FOLD_COL = "fold"
TRAIN = "train"
TEST = "test"

SEED = 1234
SPLIT_FRACTIONS: Mapping[str, float] = {TRAIN: 0.7, TEST: 0.3}
N_FOLDS = 3


def with_split(
    applications_df: DataFrame,
    fractions: Mapping[str, float] = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that assigns each application to a named split, weighted by ``fractions``."""
    return applications_df.withColumn(
        SPLIT_COL, weighted_choice(fractions, BORROWER_ID_COL, seed, SPLIT_COL)
    )


def with_fold(
    applications_df: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 0 to ``n_folds - 1``."""
    return applications_df.withColumn(
        FOLD_COL, uniform_int(n_folds, BORROWER_ID_COL, seed, FOLD_COL)
    )
