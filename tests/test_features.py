"""Tests for sparse column pruning, feature table validation and feature store refreshes."""

import logging
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from loanloom.errors import MissingColumnsError
from loanloom.jobs.feature_table import (
    FeatureStore,
    publish_feature_table,
    publish_pruned_tables,
)
from loanloom.operators.features import (
    DERIVED_COLUMNS,
    build_features,
    fill_missing_with_zero,
)
from loanloom.runtime.literals import create_local_df
from loanloom.sinks.versions import read_published
from loanloom.sources.tables import read_loan_tables
from tests.made_up_tables import write_tables
from tests.support import assert_rows, make_feed_line, make_feed_df


@pytest.fixture
def tables(spark, tiny_dir):
    return read_loan_tables(spark, tiny_dir)


def test_pruning_drops_columns_above_null_threshold_and_keeps_ids_labels_and_nan(
    spark, tmp_path
):
    rows = [
        (None, None, math.nan, None if n < 2 else n, None if n < 3 else n)
        for n in range(5)
    ]
    df = create_local_df(
        spark,
        rows,
        "sk_id_curr bigint, label int, all_nan double, at_limit int, above_limit int",
    )
    publish_pruned_tables({"loans": df}, [40, 60], str(tmp_path))
    strict_df, lenient_df = (
        read_published(spark, f"{tmp_path}/loans_{percent}") for percent in (40, 60)
    )
    assert (strict_df.columns, strict_df.count()) == (df.columns[:-1], 5)
    assert lenient_df.columns == df.columns


def test_fill_missing_with_zero_skips_string_columns(spark):
    df = create_local_df(
        spark, [(None, math.nan, None)], "count int, amount double, name string"
    )
    assert_rows(fill_missing_with_zero(df), [(0, 0.0, None)])


def test_missing_required_column_is_named_in_error(tables):
    with pytest.raises(
        MissingColumnsError,
        match="installments_payments lacks needed columns: amt_payment",
    ):
        build_features(replace(tables, payments=tables.payments.drop("amt_payment")))


def test_sparse_required_column_is_named_in_error(tables):
    sparse_df = tables.previous.withColumn("cnt_payment", F.lit(None).cast("bigint"))
    with pytest.raises(
        MissingColumnsError, match=r"previous_application: cnt_payment \(100.0% null\)"
    ):
        build_features(replace(tables, previous=sparse_df))


def test_publishing_feature_table_replaces_previous_version(
    spark, tables, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "loanloom"):
        pruned_df = publish_feature_table(tables, str(tmp_path))
    assert "own_car_age" in caplog.text and "own_car_age" not in pruned_df.columns
    publish_feature_table(tables, str(tmp_path), null_limit=1.0)
    current_df = read_published(spark, str(tmp_path))
    assert len(current_df.columns) == len(tables.applications.columns) + len(
        DERIVED_COLUMNS
    )
    assert current_df.count() == tables.applications.count()


def test_refresh_updates_both_borrowers_of_reassigned_loan_and_is_idempotent(
    spark, tmp_path
):
    rows_by_table = {
        "application_train": [{"sk_id_curr": n, "target": 0} for n in (1, 2, 3)],
        "previous_application": [
            {"sk_id_prev": 10 * n, "sk_id_curr": n, "amt_credit": 100.0 * n}
            for n in (1, 2, 3)
        ],
    }
    tables = read_loan_tables(spark, write_tables(tmp_path / "tables", rows_by_table))
    feed_df = make_feed_df(
        spark,
        [
            make_feed_line(
                "prev_application", sk_id_prev=10, sk_id_curr=2, amt_credit=600
            )
        ],
    )
    store = FeatureStore(spark, f"{tmp_path}/store")
    store.build(tables)
    for _ in range(2):
        store.refresh(tables, feed_df)
        result_df = store.read().select("sk_id_curr", "touched", "prev_mean_amt_credit")
        assert_rows(result_df, [(1, True, 0.0), (2, True, 400.0), (3, False, 300.0)])
