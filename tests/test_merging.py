"""Tests for salted joins, selecting the latest row per key, and merging the feed into batch tables."""

import pytest

from loanloom.jobs.merging import publish_merged
from loanloom.operators import skew
from loanloom.operators.skew import SkewedRows
from loanloom.operators.upserts import TableUpsert, get_latest_per_key
from loanloom.runtime.literals import create_local_df
from loanloom.schemas import APPLICATION, INSTALLMENT
from loanloom.sources.feed import read_feed_table
from loanloom.sources.tables import read_table
from tests.support import (
    assert_rows,
    get_executed_plan,
    largest_partition_share,
    to_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"
    return spark.range(9000, numPartitions=16).selectExpr(
        f"{key_expr} AS key", "if(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture
def partners(spark):
    return create_local_df(
        spark,
        [(7, "hot"), (7, "hot again"), (2, "cold"), (None, "no key")],
        "key bigint, name string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, partners, how):
    skewed_rows = SkewedRows.detect(skewed, ["key"])
    assert {row.key for row in skewed_rows.hot_keys.collect()} == {7, None}
    assert_rows(
        skewed_rows.join(partners, how), to_tuples(skewed.join(partners, "key", how))
    )


def test_salting_spreads_hot_keys_across_partitions(skewed, partners):
    assert largest_partition_share(skewed.join(partners, "key", "left")) > 1 / 3
    assert (
        largest_partition_share(
            SkewedRows.detect(skewed, ["key"]).join(partners, "left")
        )
        < 1 / 4
    )


@pytest.mark.parametrize(
    ("sql_type", "value", "before_shuffle"),
    [("double", 1.5, "partial_max_by"), ("string", "old", "1, Partial")],
)
def test_latest_per_key_keeps_entire_row_and_deduplicates_before_shuffle(
    spark, sql_type, value, before_shuffle
):
    rows = [
        ("a", 1, value),
        ("a", 3, None),
        ("a", 2, value),
        (None, 5, value),
        (None, 4, None),
    ]
    latest_df = get_latest_per_key(
        create_local_df(spark, rows, f"key string, version int, value {sql_type}"),
        ["key"],
        "version",
    )
    assert_rows(latest_df, [("a", 3, None), (None, 5, value)])
    assert before_shuffle in get_executed_plan(latest_df).split("Exchange")[-1]


@pytest.mark.parametrize(("bound", "is_shuffled"), [(2, False), (1, True)])
def test_upsert_shuffles_target_only_when_updates_exceed_broadcast_threshold(
    spark, monkeypatch, bound, is_shuffled
):
    monkeypatch.setattr(skew, "MOST_BROADCAST_ROWS", bound)
    target_df = spark.range(3).selectExpr("id AS sk_id_curr", "'old' AS code_gender")
    updates_df = create_local_df(
        spark, [(1, "new"), (5, None)], "sk_id_curr bigint, code_gender string"
    )
    merged_df = TableUpsert(target_df, updates_df, APPLICATION).rows()
    assert ("Exchange hashpartitioning" in get_executed_plan(merged_df)) == is_shuffled
    assert_rows(merged_df, [(0, "old"), (1, "new"), (2, "old"), (5, None)])


@pytest.mark.parametrize(
    "record", [APPLICATION, INSTALLMENT], ids=lambda record: record.collection
)
def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path, record):
    feed_df = read_feed_table(spark, odd_dir)
    merged_once_df = publish_merged(
        read_table(spark, odd_dir, record.table), feed_df, record, str(tmp_path)
    )
    merged_twice_df = publish_merged(merged_once_df, feed_df, record, str(tmp_path))
    assert_rows(
        merged_twice_df.select(*record.columns),
        to_tuples(merged_once_df.select(*record.columns)),
    )
