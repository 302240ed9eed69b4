"""Tests for distributed row numbering and running totals, checked against plain Python equivalents."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loanloom.operators.ordering import (
    get_first_n_rows,
    assign_window_blocks,
    with_row_index,
    with_running_totals,
)
from loanloom.operators.voting import join_by_key, join_by_position
from loanloom.runtime.literals import create_local_df
from tests.support import assert_rows, largest_partition_share

pytestmark = pytest.mark.usefixtures("as_if_large")

IDS = [*random.Random(0).sample(range(-5000, 5000), 2000), 2**63 - 1, -(2**63)]


@pytest.fixture
def ids(spark):
    return create_local_df(spark, zip(IDS), "id bigint").repartition(5)


def test_row_index_has_no_gaps(ids):
    assert_rows(
        with_row_index(ids, [F.desc("id")]),
        zip(sorted(IDS, reverse=True), range(len(IDS))),
    )


@pytest.mark.parametrize("n", [1, 50, len(IDS), 5000])
def test_get_first_n_rows_returns_lowest_ids(ids, n):
    assert_rows(get_first_n_rows(ids, "id", n), zip(sorted(IDS), range(1, n + 1)))


def test_running_totals_carry_across_blocks_of_skewed_group(spark):
    values = {
        "large": [position % 7 for position in range(900)],
        None: [5, -2],
        "single": [3],
    }
    rows = [
        (group, position, value)
        for group, series in values.items()
        for position, value in enumerate(series)
    ]
    df = create_local_df(spark, rows, "group string, place int, value bigint")
    expected = [
        (group, position, running_total, sum(series))
        for group, series in values.items()
        for position, running_total in enumerate(accumulate(series))
    ]
    assert_rows(
        with_running_totals(df, ["group"], ["place"], ["value"]).drop("value"), expected
    )


def test_single_group_is_spread_across_partitions(ids):
    blocks_df = assign_window_blocks(
        ids.withColumn("group", F.lit("only")), ["group", "id"]
    )
    assert largest_partition_share(blocks_df) < 0.2


def test_join_by_position_matches_on_row_index_instead_of_id(spark):
    left_df = create_local_df(
        spark, [(30, 0.3), (10, 0.1), (20, None)], "id int, left double"
    )
    right_df = create_local_df(spark, [(2, 0.8), (1, 0.9)], "id int, right double")
    assert_rows(
        join_by_position([left_df, right_df], "id"), [(0, 0.1, 0.9), (1, None, 0.8)]
    )


def test_join_by_key_keeps_all_left_rows(spark):
    left_df = create_local_df(spark, [(1, 0.1), (2, 0.2)], "id int, left double")
    right_df = create_local_df(spark, [(3, 0.7), (2, 0.8)], "id int, right double")
    assert_rows(join_by_key([left_df, right_df], "id"), [(1, 0.1, None), (2, 0.2, 0.8)])
