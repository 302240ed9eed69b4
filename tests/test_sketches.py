"""Tests comparing approximate quantiles and distinct counts with exact results."""

import numpy as np
import pytest

from loanloom.operators.sketches import estimate_distinct_counts, estimate_quantiles
from loanloom.plans.profiles import (
    QUANTILE_PERCENTS,
    approx_distinct_values,
    approx_feature_quantiles,
)
from loanloom.schemas import RECORD_TYPES
from tests.support import run_sql


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_non_missing_values(data_dir: str) -> dict[tuple[str, str], list]:
    return {
        (record_type.table, name): [
            value for value in values if value is not None and value == value
        ]
        for record_type in RECORD_TYPES
        for name, values in run_sql(f"SELECT * FROM {record_type.table}", data_dir)
        .to_pydict()
        .items()
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_by_column = {
        column: np.array(values)
        for column, values in read_non_missing_values(data_dir).items()
    }
    rows = approx_feature_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (record_type.table, name, percent)
        for record_type in RECORD_TYPES
        for name, sql_type in record_type.columns.items()
        if sql_type != "string" and name not in (*record_type.ids, "target")
        for percent in QUANTILE_PERCENTS
    )
    for table, name, percent, n_values, estimate in rows:
        values = values_by_column[table, name]
        assert n_values == len(values)
        if n_values == 0:
            assert estimate is None
            continue
        assert estimate in values
        assert np.sum(values < estimate) <= (percent / 100 + 0.001) * n_values + 1
        assert np.sum(values <= estimate) >= (percent / 100 - 0.001) * n_values - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    values_by_column = read_non_missing_values(data_dir)
    rows = approx_distinct_values(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (record_type.table, name)
        for record_type in RECORD_TYPES
        for name, sql_type in record_type.columns.items()
        if sql_type == "string" or name in record_type.ids
    )
    for table, name, n_values, estimate in rows:
        assert n_values == len(values_by_column[table, name])
        assert estimate == pytest.approx(
            len(set(values_by_column[table, name])), rel=0.05
        )


def test_quantiles_stay_accurate_when_input_far_exceeds_sketch_size(spark):
    probabilities = [0.01, 0.25, 0.5, 0.99]
    row = estimate_quantiles(
        spark.range(2_000_000, numPartitions=12), ["id"], probabilities
    ).first()
    assert [estimate / row.n_values for estimate in row.estimates] == pytest.approx(
        probabilities, abs=0.001
    )


def test_duplicate_rows_do_not_change_distinct_count(spark):
    ids_df = spark.range(300_000, numPartitions=1)
    baseline = estimate_distinct_counts(ids_df, ["id"]).first()
    with_duplicates = estimate_distinct_counts(
        ids_df.union(ids_df.repartition(5)), ["id"]
    ).first()
    assert (
        baseline.est_distinct
        == with_duplicates.est_distinct
        == pytest.approx(300_000, rel=0.05)
    )
