"""Test means computed from exact sums against ``Fraction`` arithmetic."""

import math
import random
from fractions import Fraction

from loanloom.operators.exact_means import ExactMeans
from loanloom.runtime.literals import create_local_df
from tests.support import to_tuples

MEANS = ExactMeans("owner", "n", ["value"])


def compute_means(spark, rows: list[tuple]) -> dict[int, float | None]:
    weighted_df = create_local_df(
        spark, rows, "owner bigint, weight int, value double"
    ).selectExpr("*", "true AS n")
    partial_sums = [
        MEANS.sums(weighted_df.filter(f"weight = {weight}")) for weight in (1, -1)
    ]
    return dict(
        to_tuples(
            MEANS.means(
                MEANS.band_means(MEANS.added_up(partial_sums[0].union(partial_sums[1])))
            ).drop("n")
        )
    )


def test_retracted_values_of_any_magnitude_do_not_affect_mean(spark):
    rng = random.Random(0)
    band_boundaries = [2.0 ** (44 * band - 10) for band in range(-23, 23)]
    retained_groups = [
        [math.nextafter(boundary, direction)]
        for boundary in band_boundaries
        for direction in (0, boundary, math.inf)
    ]
    retained_groups += [
        [rng.uniform(-1, 9) * 10.0**exponent for _ in range(5)]
        for exponent in range(-300, 300, 7)
    ]
    retained_groups += [
        [5e-324],
        [1.7e308],
        [0.0, -0.0],
        [0.1, 0.2, -0.3],
        [1e9, -1e9 + 2**-20],
    ]
    retracted_values = [
        1e300,
        -1e40,
        2e15,
        1e-200,
        0.7,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    rows = [
        (key, 1, value)
        for key, values in enumerate(retained_groups)
        for value in values + retracted_values
    ]
    rows += [
        (key, -1, value)
        for key in range(len(retained_groups))
        for value in retracted_values
    ]
    actual = compute_means(spark, rows)
    for key, values in enumerate(retained_groups):
        assert math.isclose(
            actual[key], sum(map(Fraction, values)) / len(values), rel_tol=1e-14
        )


def test_non_finite_and_null_values_follow_standard_mean_semantics(spark):
    groups = [
        [1.0, math.inf],
        [1.0, -math.inf],
        [math.inf, -math.inf],
        [1.0, math.nan],
        [None],
        [None, 3.0],
    ]
    rows = [(key, 1, value) for key, values in enumerate(groups) for value in values]
    actual = compute_means(spark, [*rows, (9, 1, 1.0), (9, -1, 1.0)])
    assert repr(sorted(actual.items())) == repr(
        list(enumerate([math.inf, -math.inf, math.nan, math.nan, None, 3.0]))
    )
