"""Tests for streaming job state across micro-batches, restarts and failures. All feed lines are synthetic."""

import json
import os
import re
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.plans import streams, streams_sql
from loanloom.schemas import RECORD_TYPES
from loanloom.sinks import keyed_table
from loanloom.sinks.store import Collection
from loanloom.sources import feed
from loanloom.sources.tables import read_loan_tables
from loanloom.streaming.arrivals import OverwriteAudit
from loanloom.streaming.ingest import Ingest, LineNumbering, Quarantine
from loanloom.streaming.live_tables import DashboardCounts, LiveFeatures, PaymentMeans
from loanloom.streaming.monitors import MinuteCounts
from loanloom.streaming.orphans import OrphanTracker
from loanloom.streaming.runner import FeedJob
from loanloom.streaming.source import FeedSource, create_replay_source
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    make_feed_line,
    make_feed_df,
    make_payment_line,
    run_sql,
    to_tuples,
)


class FeedInputFolder:
    """A streaming input directory where tests write numbered feed lines, one file per micro-batch."""

    def __init__(self, input_dir: Path):
        input_dir.mkdir()
        self.files: list[Path] = []
        self.source = FeedSource(
            str(input_dir), "json", files_per_batch=1, most_partitions=2
        )

    def deliver(self, lines: dict[int, str]) -> FeedSource:
        self.files.append(Path(self.source.path, f"{len(self.files)}.json"))
        rows = (
            json.dumps({"line_id": line_id, "line_text": text})
            for line_id, text in lines.items()
        )
        self.files[-1].write_text("\n".join(rows))
        return self.source


@pytest.fixture
def inbox(tmp_path: Path) -> FeedInputFolder:
    return FeedInputFolder(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return f"{tmp_path}/output"


def crash_in_second_batch(job: FeedJob, source: FeedSource) -> None:
    """Run the job and inject a failure after the second micro-batch is written but before it is committed."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up failure")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(source)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(Ingest, streams_sql.STREAM_INGEST_JOB, id="ingest"),
        pytest.param(Quarantine, streams_sql.STREAM_QUARANTINE, id="quarantine"),
        pytest.param(OverwriteAudit, streams_sql.STREAM_OVERWRITE_AUDIT, id="arrivals"),
        pytest.param(
            MinuteCounts, streams_sql.STREAM_MINUTE_COUNTS, id="minute counts"
        ),
        pytest.param(
            PaymentMeans, streams_sql.STREAM_PAYMENT_MEANS, id="payment means"
        ),
    ],
)
def test_batch_replay_after_crash_is_idempotent(spark, odd_dir, output, job, sql):
    source = create_replay_source(spark, f"{odd_dir}/feed_lines.parquet")
    crash_in_second_batch(job(spark, output), source)
    assert_matches_sql(job(spark, output).catch_up(source).read(), sql, odd_dir)


def test_orphan_tracker_recovers_from_crash_with_frequent_compaction(
    spark, odd_dir, output, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_CHECK", 1)
    source = create_replay_source(spark, f"{odd_dir}/feed_lines.parquet")
    tables = read_loan_tables(spark, odd_dir)
    crash_in_second_batch(
        OrphanTracker(spark, output, tables.applications, tables.previous), source
    )
    restarted_job = OrphanTracker(
        spark, output, tables.applications, tables.previous
    ).catch_up(source)
    assert_matches_sql(
        restarted_job.read(), streams_sql.STREAM_ORPHAN_DOCUMENTS, odd_dir
    )


def test_restarted_ingest_reads_only_unprocessed_files_even_if_empty_or_old(
    spark, inbox, output
):
    Ingest(spark, output).catch_up(
        inbox.deliver(
            {5: make_feed_line("application", sk_id_curr=1, amt_credit=50), 6: "?"}
        )
    )
    inbox.files[0].write_text("a job that read this file again would fail")
    inbox.deliver({})
    Ingest(spark, output).catch_up(inbox.source)
    inbox.deliver(
        {
            2: make_feed_line("application", sk_id_curr=1, amt_credit=20),
            7: make_payment_line(3, 1, amt_payment=9),
        }
    )
    os.utime(inbox.files[-1], (1, 1))
    for _ in range(2):
        ingest = Ingest(spark, output).catch_up(inbox.source)
        documents_df = ingest.read().select("collection", "doc_id", "line_id", "amount")
        assert_rows(
            documents_df,
            [("application", "1", 5, 50.0), ("installment", "3-1-1", 7, 9.0)],
        )
        log_df = ingest.batch_log.read().select(
            "batch_id", "n_received", "n_invalid", "n_application", "n_installment"
        )
        assert_rows(log_df, [(0, 2, 1, 1, 0), (1, 0, 0, 0, 0), (2, 2, 0, 1, 1)])


def test_batch_log_counts_and_timings_are_consistent(spark, tiny_dir):
    log = (
        streams.stream_batch_timings(spark, tiny_dir).toPandas().sort_values("batch_id")
    )
    assert len(log) == 3 and log.started_at.is_monotonic_increasing
    assert log.n_received.sum() == 400
    assert log.eval(
        "n_received == n_invalid + n_application + n_prev_application + n_installment"
    ).all()
    assert log.eval(
        "0 < seconds_application + seconds_prev_application + seconds_installment <= seconds_total"
    ).all()


def test_running_job_processes_new_raw_text_files(spark, tmp_path: Path, output):
    (tmp_path / "raw").mkdir()
    job = Quarantine(spark, output)
    query = job.start(FeedSource(f"{tmp_path}/raw"), batch_seconds=0.1)
    try:
        for index, text in enumerate(["first", "second"]):
            (tmp_path / "unfinished").write_text(f"{make_payment_line(1, 1)}\n{text}\n")
            (tmp_path / "unfinished").rename(tmp_path / "raw" / f"{index}.ndjson")
            time.sleep(0.2)
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.line_text for row in sorted(job.read().collect())] == [
        "first",
        "second",
    ]


def test_raw_line_ids_are_sequential_across_batches_crashes_and_restarts(
    spark, tmp_path: Path, output
):
    (tmp_path / "raw").mkdir()
    for index, amount in enumerate((5, 6, 7)):
        (tmp_path / "raw" / f"{index}.ndjson").write_text(
            f"{make_payment_line(1, 1, amt_payment=amount)}\n\n"
        )
        os.utime(tmp_path / "raw" / f"{index}.ndjson", (index + 1, index + 1))
    source = FeedSource(f"{tmp_path}/raw", files_per_batch=1)
    crash_in_second_batch(Ingest(spark, output), source)
    malformed_rows = [
        (line_id, None, None, None, None, "malformed") for line_id in (2, 4, 6)
    ]
    outcomes_df = Ingest(spark, output).catch_up(source).outcomes()
    assert_rows(
        outcomes_df, [(5, "installment", "1-1-1", None, 7.0, None), *malformed_rows]
    )


def test_old_files_are_skipped_when_max_file_age_is_set(spark, inbox, output):
    source = replace(inbox.deliver({1: "recent"}), remembered_days=7)
    Quarantine(spark, output).catch_up(source)
    inbox.deliver({2: "old"})
    os.utime(inbox.files[-1], (1, 1))
    assert_rows(
        Quarantine(spark, output).catch_up(source).read(), [(1, "malformed", "recent")]
    )


def test_in_place_replay_limits_bytes_per_batch(spark, odd_dir):
    source = create_replay_source(
        spark, f"{odd_dir}/feed_lines.parquet", least_batches=2
    )
    n_bytes = sum(file.stat().st_size for file in Path(source.path).iterdir())
    assert source.path.startswith(odd_dir)
    assert (source.files_per_batch, source.bytes_per_batch) == (None, -(-n_bytes // 2))


def test_child_collections_are_written_before_parents(spark, output, monkeypatch):
    write_order = []
    monkeypatch.setattr(
        Collection,
        "upsert",
        lambda collection, *_: write_order.append(collection.record.collection),
    )
    Ingest(spark, output).process(
        make_feed_df(spark, [make_feed_line("application", sk_id_curr=1)]), 0
    )
    assert write_order == ["installment", "prev_application", "application"]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_extra_fields_round_trip_through_collections(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    schema_columns = {
        record_type.collection: set(map(str.upper, record_type.columns))
        for record_type in RECORD_TYPES
    }
    latest_lines_sql = f"""SELECT collection, doc_id, line_id, line_text
        FROM ({streams_sql.STREAM_INGEST_JOB}) NATURAL JOIN feed_lines"""
    for collection, doc_id, line_id, text in to_tuples(
        run_sql(latest_lines_sql, data_dir)
    ):
        for name, value in json.loads(text)["data"].items():
            if name not in schema_columns[collection] and value is not None:
                expected[collection, doc_id, name, line_id] = value
    actual = to_tuples(streams.stream_extra_fields(spark, data_dir))
    assert {row[:4]: json.loads(row[-1]) for row in actual} == expected and len(
        actual
    ) == len(expected)
    assert {"IS_VERIFIED", "ORIGIN"} <= {row[2] for row in actual}


def test_updated_application_is_removed_from_previous_group(
    spark, tmp_path: Path, output
):
    (tmp_path / "raw").mkdir()
    raw_source = FeedSource(f"{tmp_path}/raw")
    numbering_job = LineNumbering(spark, output)
    counts_job = DashboardCounts(spark, output)
    with pytest.raises(LoanloomError, match="needs line ids"):
        counts_job.catch_up(raw_source)
    for index, gender in enumerate(["M", None]):
        (tmp_path / "raw" / f"{index}.ndjson").write_text(
            make_feed_line("application", sk_id_curr=1, code_gender=gender)
        )
        assert_rows(
            counts_job.catch_up(numbering_job.catch_up(raw_source).source).read(),
            [(gender, None, 1, 0, 1.0)],
        )


def test_correcting_extreme_amount_preserves_mean_precision(spark, inbox, output):
    amounts = {1: 0.1, 2: 1e14, 3: 1e300}
    initial_lines = {
        number: make_payment_line(9, number, sk_id_curr=1, amt_payment=amount)
        for number, amount in amounts.items()
    }
    PaymentMeans(spark, output).catch_up(inbox.deliver(initial_lines))
    inbox.deliver(
        {
            4: make_payment_line(9, 2, sk_id_curr=1, amt_payment=0.2),
            5: make_payment_line(9, 3, sk_id_curr=2**62 + 1),
        }
    )
    means_df = PaymentMeans(spark, output).catch_up(inbox.source).read()
    actual_df = means_df.select("sk_id_curr", "n_installments", "pay_mean_amt_payment")
    assert_rows(actual_df, [(1, 2, 0.15), (2**62 + 1, 1, None)])


@pytest.mark.parametrize(
    "batches", [[[0, 1]], [[0], [1]], [[1], [0], [1], [0]]], ids=str
)
def test_correcting_extreme_amounts_gives_same_means_regardless_of_batching(
    spark, inbox, output, batches
):
    initial_lines = [
        *(make_feed_line("application", sk_id_curr=borrower) for borrower in (1, 2)),
        make_payment_line(1, 1, sk_id_curr=1, amt_payment=1e40),
        make_payment_line(1, 2, sk_id_curr=1, amt_payment=2e15),
        make_payment_line(2, 1, sk_id_curr=2, amt_payment=0.5).replace("0.5", "1e999"),
        make_feed_line(
            "application", sk_id_curr=3, amt_credit=1e300, amt_annuity=1e-10
        ),
    ]
    corrections = [
        make_payment_line(loan, 1, sk_id_curr=loan, amt_payment=100) for loan in (1, 2)
    ]
    corrections.append(
        make_feed_line("application", sk_id_curr=3, amt_credit=100, amt_annuity=10)
    )
    line_groups = [dict(enumerate(initial_lines)), dict(enumerate(corrections, 10))]
    for batch in batches:
        inbox.deliver(
            {
                line_id: text
                for index in batch
                for line_id, text in line_groups[index].items()
            }
        )
    features_df = LiveFeatures(spark, output).catch_up(inbox.source).read()
    actual = sorted(
        to_tuples(
            features_df.select("sk_id_curr", "loan_duration", "pay_mean_amt_payment")
        )
    )
    assert actual == [(1, 0.0, 1000000000000050.0), (2, 0.0, 100.0), (3, 10.0, 0.0)]


def test_small_batch_updates_only_affected_state_keys(spark, inbox, output):
    lines = [
        make_feed_line("application", sk_id_curr=4096 * index) for index in range(500)
    ]
    job = DashboardCounts(spark, output).catch_up(inbox.deliver(dict(enumerate(lines))))
    query = job.start(inbox.deliver(dict(enumerate(lines[:2], 500))), batch_seconds=0.1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    *_, last_progress = (
        progress for progress in query.recentProgress if progress.numInputRows
    )
    assert (
        max(operator.numRowsUpdated for operator in last_progress.stateOperators) == 2
    )


def test_live_table_plans_contain_no_python_operators(spark, inbox, output, capsys):
    jobs = [
        job_class(spark, output)
        for job_class in (DashboardCounts, PaymentMeans, LiveFeatures)
    ]
    jobs.append(
        OrphanTracker(
            spark,
            output,
            spark.range(1).toDF("sk_id_curr"),
            spark.range(1).toDF("sk_id_prev"),
        )
    )
    for job in jobs:
        job.transform(inbox.source.stream(spark)).explain()
        plan = capsys.readouterr().out
        assert "StateStoreSave" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_loan_history_is_retained_until_application_arrives(spark, inbox, output):
    job = LiveFeatures(spark, output)
    loan_line = make_feed_line(
        "prev_application", sk_id_prev=9, sk_id_curr=1, amt_credit=60, amt_annuity=20
    )
    assert_rows(job.catch_up(inbox.deliver({1: loan_line})).read(), [])
    job.catch_up(
        inbox.deliver(
            {
                2: make_feed_line(
                    "application", sk_id_curr=1, target=1, amt_credit=5, amt_annuity=0
                )
            }
        )
    )
    assert_rows(
        job.read().select("label", "loan_duration", "prev_mean_loan_duration"),
        [(1, 0.0, 3.0)],
    )


def test_orphan_is_resolved_by_late_arriving_parent_or_correction(spark, inbox, output):
    job = OrphanTracker(
        spark,
        output,
        spark.range(1, 2).toDF("sk_id_curr"),
        spark.range(10, 11).toDF("sk_id_prev"),
    )
    steps = [
        (
            {1: make_payment_line(10, 1), 2: make_payment_line(20, 1)},
            [("installment", "20-1-1", 2, 20)],
        ),
        (
            {5: make_feed_line("prev_application", sk_id_prev=20, sk_id_curr=2)},
            [("prev_application", "20", 5, 2)],
        ),
        (
            {
                4: make_feed_line("prev_application", sk_id_prev=20),
                6: make_feed_line("application", sk_id_curr=2),
            },
            [],
        ),
        (
            {7: make_feed_line("prev_application", sk_id_prev=20)},
            [("prev_application", "20", 7, None)],
        ),
        ({8: make_feed_line("prev_application", sk_id_prev=20, sk_id_curr=1)}, []),
    ]
    for lines, expected_orphans in steps:
        assert_rows(job.catch_up(inbox.deliver(lines)).read(), expected_orphans)


def test_parent_lookup_avoids_broadcast_for_large_batch(spark, output, monkeypatch):
    job = OrphanTracker(
        spark,
        output,
        spark.range(1).toDF("sk_id_curr"),
        spark.range(1, 15_000).toDF("sk_id_prev"),
    )
    text_col = F.replace(
        F.lit(make_payment_line(777, 1)), F.lit("777"), F.col("id").cast("string")
    )
    lines_df = spark.range(15_000).select(
        F.col("id").alias("line_id"), text_col.alias("line_text")
    )
    upserted_dfs = []
    monkeypatch.setattr(
        job.table, "upsert", lambda df, batch_id: upserted_dfs.append(df)
    )
    job.process(job.transform(lines_df), 0)
    assert_rows(
        upserted_dfs[0].select(*job.table.columns),
        [("installment", "0-1-1", 0, 0, False)],
    )
    assert "Broadcast" not in get_executed_plan(upserted_dfs[0])
