"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from loanloom.jobs.feature_table import compute_feed_deltas
from loanloom.jobs.merging import merge_feed
from loanloom.jobs.training import materialize_csv_tables
from loanloom.operators.features import build_features
from loanloom.plans import deliveries, features, portfolio, profiles, scores
from loanloom.runtime.session import temporary_settings
from loanloom.schemas import APPLICATION, INSTALLMENT
from loanloom.sources import csv_delivery, feed
from loanloom.sources.tables import read_loan_csvs, read_loan_tables
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark, as_if_large):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        features.hashed_features,
        scores.segment_auc,
        scores.roc_curve,
        scores.ensemble_auc,
        portfolio.default_rate_by_category,
        portfolio.repayment_by_contract_type,
        profiles.history_coverage,
        deliveries.csv_infer_schema,
    ],
)
def test_plan_has_no_cross_join_broadcast_single_partition_or_python_udf(
    spark, tiny_dir, query
):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|SinglePartition|Python|Pandas",
        plan,
    )


def test_null_profile_scans_each_table_once(spark, tiny_dir):
    assert (
        len(
            get_scanned_columns(
                get_executed_plan(profiles.null_profile(spark, tiny_dir))
            )
        )
        == 3
    )


def test_ensemble_weight_search_scans_only_required_columns_once(spark, tiny_dir):
    plan = get_executed_plan(scores.ensemble_weight_search(spark, tiny_dir))
    assert get_scanned_columns(plan) == [{"target", *scores.AGENCY_SCORES}]


def test_build_features_shuffles_each_table_once_and_preaggregates_history(
    spark, tiny_dir
):
    plan = get_executed_plan(build_features(read_loan_tables(spark, tiny_dir)).rows)
    assert plan.count("Exchange hashpartitioning") == 3
    assert len(re.findall(r"Exchange hashpartitioning.*\n.*partial_avg", plan)) == 2
    payment_columns = {
        "sk_id_curr",
        "days_instalment",
        "days_entry_payment",
        "amt_instalment",
        "amt_payment",
    }
    assert payment_columns in get_scanned_columns(plan)


def test_exact_auc_shuffles_scores_once(spark, tiny_dir):
    plan = get_executed_plan(scores.score_auc(spark, tiny_dir))
    assert re.findall(r"Exchange (\w+)\(.*\bscore#", plan) == ["rangepartitioning"]
    assert plan.count("Exchange") == 3


def test_training_jobs_parse_each_csv_file_once(spark, csv_dir):
    plan = get_executed_plan(
        build_features(materialize_csv_tables(read_loan_csvs(spark, csv_dir))).rows
    )
    assert re.findall(r"FileScan csv .*/(\w+)\.csv", plan) == [INSTALLMENT.table]


def test_refresh_scans_payments_once_and_aggregates_only_replaced_rows(spark, tiny_dir):
    plan = get_executed_plan(
        compute_feed_deltas(
            read_loan_tables(spark, tiny_dir), feed.read_feed_table(spark, tiny_dir)
        )
    )
    assert plan.count(f"{INSTALLMENT.table}.parquet") == 1
    assert plan.count("LeftSemi") == 3 and plan.rindex("HashAggregate") < plan.index(
        "LeftSemi"
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_audited_merge_scans_payments_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    upsert = merge_feed(
        read_loan_tables(spark, data_dir), feed.read_feed_table(spark, data_dir)
    )[INSTALLMENT]
    assert (
        get_executed_plan(upsert.audited_rows()).count(f"{INSTALLMENT.table}.parquet")
        == 1
    )


def test_csv_lines_are_parsed_once_and_file_kind_filter_is_pushed_down(spark, tiny_dir):
    parsed_df = csv_delivery.parse_lines(
        csv_delivery.read_delivery_table(spark, tiny_dir), INSTALLMENT
    )
    plan = get_executed_plan(parsed_df.where("reason IS NULL"))
    assert plan.count("split(line_text") == 1
    assert "EqualTo(file_kind,installments_payments)" in plan


def test_feed_lines_are_parsed_once_for_requested_fields_only(spark, tiny_dir):
    plan = get_executed_plan(
        feed.parse_records(
            feed.read_feed_table(spark, tiny_dir), APPLICATION, ["amt_credit"]
        )
    )
    assert plan.count("StructField(AMT_CREDIT") == 1
    assert "AMT_ANNUITY" not in plan and "Exchange" not in plan
