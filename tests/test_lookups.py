"""Tests for how much data is scanned and shuffled when looking up a batch of IDs."""

import re

import pytest

from loanloom.operators.lookups import LookupTable, WantedIds
from loanloom.sinks.keyed_table import KeyedTable
from tests.support import assert_rows, get_executed_plan, count_scanned_rows

N_ROWS = 2_000_000


@pytest.fixture(scope="module")
def table(spark) -> LookupTable:
    return LookupTable(
        spark.range(N_ROWS).selectExpr("4096 * id AS key", "id AS value"), "key"
    )


def test_small_batch_scans_small_fraction_of_table(spark, table):
    values = range(0, N_ROWS, N_ROWS // 10)
    matched_df = table.rows_for(
        spark.range(0, N_ROWS, values.step).selectExpr(
            "explode(array(4096 * id, NULL)) AS key"
        )
    )
    assert count_scanned_rows(matched_df) <= N_ROWS / 10
    assert_rows(matched_df, [(4096 * value, value) for value in values])
    assert not spark.catalog.listTables(pattern="lookup_*")


def test_large_batch_does_not_shuffle_bucketed_table(spark, as_if_large, table):
    matched_df = table.rows_for(spark.range(2000).selectExpr("2048 * id AS key"))
    assert_rows(matched_df, [(4096 * value, value) for value in range(1000)])
    (bucketed_side_plan,) = re.findall(
        r"Join .*?Bucketed: true", get_executed_plan(matched_df), re.DOTALL
    )
    assert "Exchange" not in bucketed_side_plan


def test_batch_too_large_to_collect_is_not_broadcast(spark, table):
    matched_df = table.rows_for(spark.range(2000).selectExpr("2048 * id AS key"))
    assert_rows(matched_df, [(4096 * value, value) for value in range(1000)])
    assert "Broadcast" not in get_executed_plan(matched_df)


def test_sorted_keyed_table_scan_is_pruned_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        {"id": "bigint", "parent": "bigint"},
        ["id"],
        sorted_by="parent",
    )
    table.upsert(
        spark.range(400_000, numPartitions=1).selectExpr(
            "id", "id * 7919 % 400000 AS parent"
        ),
        0,
    )
    lookup_ids = WantedIds.of(spark.range(1).toDF("parent"), "parent")
    assert count_scanned_rows(lookup_ids.rows_in(table.history())) <= 20_000
    table.compact()
    assert count_scanned_rows(lookup_ids.rows_in(table.history())) <= 20_000
    assert_rows(lookup_ids.rows_in(table.read()), [(0, 0)])
