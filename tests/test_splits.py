"""Tests for seeded train/test splits and cross-validation folds."""

import math

import pytest

from loanloom.operators.splits import with_fold, with_split
from loanloom.plans.features import cross_validation_folds, train_test_split
from tests.support import assert_matches_sql, assert_rows, to_tuples


def assert_sample_fraction(mask, fraction: float) -> None:
    """Assert that the proportion of true values is within five standard deviations of ``fraction``."""
    assert (
        abs(mask.sum() - fraction * len(mask))
        <= 5 * math.sqrt(fraction * (1 - fraction) * len(mask)) + 1
    )


@pytest.fixture
def borrowers(spark):
    return spark.range(0, 60_000, 3).toDF("sk_id_curr")


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "column", "chances"),
    [
        (train_test_split, "split", {"train": 0.7, "test": 0.3}),
        (cross_validation_folds, "fold", dict.fromkeys(range(3), 1 / 3)),
    ],
)
def test_applications_are_assigned_once_in_expected_proportions(
    spark, request, tables, query, column, chances
):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    assert_matches_sql(
        result.drop(column),
        "SELECT sk_id_curr, target AS label FROM application_train",
        data_dir,
    )
    assignments = result.toPandas().sort_values("sk_id_curr")
    assert set(assignments[column]) == set(chances)
    for subset in (
        assignments,
        assignments[assignments.label == 1],
        assignments[: len(assignments) // 2],
    ):
        for value, fraction in chances.items():
            assert_sample_fraction(subset[column] == value, fraction)


def test_assignments_do_not_depend_on_partitioning_or_id_type(borrowers):
    repartitioned_df = borrowers.repartition(7).selectExpr("int(sk_id_curr)")
    assert_rows(
        with_fold(with_split(repartitioned_df)),
        to_tuples(with_fold(with_split(borrowers))),
    )


def test_split_and_fold_are_independent_with_same_seed(borrowers):
    assignments = with_fold(
        with_split(borrowers, {"a": 1, "b": 2, "c": 1}), n_folds=5
    ).toPandas()
    assert_sample_fraction(
        (assignments.split == "b") & (assignments.fold == 4), 0.5 * 0.2
    )


def test_different_seeds_produce_independent_splits(borrowers):
    first, second = (
        with_split(borrowers, seed=seed).toPandas().split for seed in (1, 2)
    )
    assert_sample_fraction((first == "test") & (second == "test"), 0.3 * 0.3)


def test_invalid_split_weights_or_fold_count_raise(borrowers):
    with pytest.raises(ValueError, match="shares"):
        with_split(borrowers, {"train": 1.5, "test": -0.5})
    with pytest.raises(ValueError, match="one of 0"):
        with_fold(borrowers, n_folds=0)
