"""Test CLI commands using the shared test Spark session."""

import logging
from pathlib import Path

import pytest

from loanloom.cli import build_parser, main
from loanloom.jobs.feature_table import FeatureStore
from loanloom.models.classifiers import Logistic
from loanloom.models.scorer import load_model_params
from loanloom.plans import feed_sql, profiles_sql, streams_sql
from loanloom.sinks.versions import get_published_path, read_published
from tests.support import assert_matches_sql, assert_rows, make_feed_line

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str) -> None:
    assert main(command.split()) == 0


def test_failed_job_logs_error_and_returns_nonzero_exit_code(tmp_path: Path, caplog):
    for name in ("application_train", "previous_application", "installments_payments"):
        (tmp_path / f"{name}.csv").write_text("SK_ID_CURR\n1\n")
    with caplog.at_level(logging.ERROR):
        assert (
            main(
                [
                    "daily-training",
                    "--tables",
                    str(tmp_path),
                    "--output",
                    f"{tmp_path}/out",
                ]
            )
            == 1
        )
    assert (
        "application_train lacks needed columns: amt_annuity, amt_credit, target"
        in caplog.text
    )
    assert (
        main(
            [
                "daily-training",
                "--tables",
                f"{tmp_path}/nowhere",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_ingest_batch_interval_defaults_to_60_seconds():
    assert (
        build_parser()
        .parse_args(["ingest", "--feed", "in", "--output", "out"])
        .batch_seconds
        == 60
    )


def test_split_ingest_and_query_raw_feed(spark, tmp_path: Path, capsys):
    versions = [(1, "M"), (2, "F"), (1, "F"), (3, "M")]
    lines = [
        make_feed_line("application", sk_id_curr=borrower_id, code_gender=gender)
        for borrower_id, gender in versions
    ]
    (tmp_path / "feed.ndjson").write_text("\n".join(lines))
    run(
        f"split-feed --feed {tmp_path}/feed.ndjson --batches 4 --output {tmp_path}/batches"
    )
    batches_path = get_published_path(spark, f"{tmp_path}/batches")
    store_path = tmp_path / "store"
    run(f"ingest --feed {batches_path} --output {store_path} --once")
    run(f"compact application --store {store_path}")

    run(f"list-collections --store {store_path}")
    run(f"count application --store {store_path} --where CODE_GENDER=F")
    stdout_tokens = capsys.readouterr().out.split()
    assert stdout_tokens == [
        "credit.application",
        "credit.installment",
        "credit.prev_application",
        "2",
    ]
    run(
        f"find application --store {store_path} --where SK_ID_CURR=3 --output {tmp_path}/found"
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/found").select("doc_id", "code_gender"),
        [("3", "M")],
    )


def test_maintain_and_export_live_table(spark, odd_dir, tmp_path):
    assert main(["show", "quarantine", "--live", str(tmp_path)]) == 1
    run(
        f"maintain quarantine --feed {odd_dir}/feed_lines.parquet --feed-format parquet --output {tmp_path} --once"
    )
    run(f"show quarantine --live {tmp_path} --output {tmp_path}/export")
    assert_matches_sql(
        read_published(spark, f"{tmp_path}/export"),
        streams_sql.STREAM_QUARANTINE,
        odd_dir,
    )


def test_train_and_score_from_csv_files(spark, csv_dir, tmp_path):
    run(f"train --tables {csv_dir} --models lr --slots 256 --output {tmp_path}/model")
    applications_path = f"{csv_dir}/application_test.csv"
    run(
        f"score --model {tmp_path}/model --applications {applications_path} --tables {csv_dir} --output {tmp_path}/scores"
    )
    assert (
        read_published(spark, f"{tmp_path}/scores")
        .filter("probability BETWEEN 0 AND 1")
        .count()
        == 400
    )


def test_train_accepts_hyperparameters_from_flags_and_saved_models(
    spark, tiny_dir, tmp_path
):
    train_command = f"train --tables {tiny_dir} --table-format parquet --models lr"
    run(f"{train_command} --set lr.max_iter=2 --output {tmp_path}/first")
    run(
        f"{train_command} --settings-from {tmp_path}/first --set lr.penalty=0.5 --output {tmp_path}/second"
    )
    assert load_model_params(spark, f"{tmp_path}/second") == {
        "lr": Logistic(max_iter=2, penalty=0.5)
    }
    for invalid_override in ("lr.num_trees=2", "rf.num_trees=2", "lr.max_iter=many"):
        assert (
            main(
                f"{train_command} --set {invalid_override} --output {tmp_path}/third".split()
            )
            == 1
        )


def test_load_delivery_builds_feature_table(spark, csv_dir, tmp_path):
    run(f"load-delivery --delivery {csv_dir} --features --output {tmp_path}")
    assert read_published(spark, f"{tmp_path}/feature_table").count() == 2000


def test_refresh_features_updates_feature_store(spark, tiny_dir, tmp_path):
    common_args = f"--tables {tiny_dir} --table-format parquet --output {tmp_path}"
    run(f"store-features {common_args}")
    run(
        f"refresh-features {common_args} --feed {tiny_dir}/feed_lines.parquet --feed-format parquet"
    )
    assert_matches_sql(
        FeatureStore(spark, str(tmp_path)).read(),
        feed_sql.REFRESH_FEATURE_TABLE,
        tiny_dir,
    )


def test_runs_predefined_query_by_name(spark, tiny_dir, tmp_path):
    run(f"query history_coverage --tables {tiny_dir} --output {tmp_path}")
    assert_matches_sql(
        read_published(spark, str(tmp_path)), profiles_sql.HISTORY_COVERAGE, tiny_dir
    )


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("list-queries", "score_auc: The exact area under the ROC curve"),
        ("check-delivery --delivery {csv}", "installments_payments.csv"),
        ("delivery-schema --delivery {csv} --show 200", "AMT_PAYMENT"),
        (
            "feed-schema --feed {tiny}/feed_lines.parquet --feed-format parquet --show 200",
            "NUM_INSTALMENT_NUMBER",
        ),
    ],
)
def test_reports_are_printed(csv_dir, tiny_dir, capsys, command, printed):
    run(command.format(csv=csv_dir, tiny=tiny_dir))
    assert printed in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("features {tables} --output {out}", "."),
        (
            "grid-search lr {tables} --range max_iter 3 3 1 --range penalty 0.1 0.2 2 --output {out}",
            "slot_weights",
        ),
        ("merge {tables} {feed} --output {out}", "installments_payments"),
        ("backfill {tables} --store {out}", "credit/prev_application"),
        ("track-orphans {tables} {feed} --output {out} --once", "orphans"),
    ],
)
def test_jobs_write_output_tables(tiny_dir, tmp_path: Path, command, table):
    table_args = f"--tables {tiny_dir} --table-format parquet"
    feed_args = f"--feed {tiny_dir}/feed_lines.* --feed-format parquet"
    run(command.format(tables=table_args, feed=feed_args, out=tmp_path))
    assert list((tmp_path / table).rglob("*.parquet"))
