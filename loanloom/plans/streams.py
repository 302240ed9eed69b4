"""Streaming jobs that replay the stored feed until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.scoring import train_scorer
from loanloom.models.classifiers import get_daily_models
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.schemas import APPLICATION, PREVIOUS
from loanloom.sources.feed import FEED_TABLE
from loanloom.sources.tables import read_loan_tables, read_table, get_table_path
from loanloom.streaming.arrivals import OverwriteAudit
from loanloom.streaming.ingest import Ingest, Quarantine
from loanloom.streaming.live_tables import DashboardCounts, LiveFeatures, PaymentMeans
from loanloom.streaming.monitors import MinuteCounts, NullProfile
from loanloom.streaming.orphans import OrphanTracker
from loanloom.streaming.scoring import LiveScores
from loanloom.streaming.source import FeedSource, create_replay_source


def _replay_feed(spark: SparkSession, data_dir: str) -> FeedSource:
    return create_replay_source(spark, get_table_path(data_dir, FEED_TABLE))


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the three collections and return their documents."""
    return (
        Ingest(spark, create_scratch_dir(spark, "ingest"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the stored fields that are not in the known schema."""
    return (
        Ingest(spark, create_scratch_dir(spark, "ingest"))
        .catch_up(_replay_feed(spark, data_dir))
        .database.extra_fields()
    )


def stream_batch_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingest micro-batch's start time, line counts, and per-collection and total duration in seconds."""
    return (
        Ingest(spark, create_scratch_dir(spark, "ingest"))
        .catch_up(_replay_feed(spark, data_dir))
        .batch_log.read()
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined feed lines with their rejection reasons."""
    return (
        Quarantine(spark, create_scratch_dir(spark, "quarantine"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines received and routed to each collection per minute."""
    return (
        MinuteCounts(spark, create_scratch_dir(spark, "minute-counts"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null ratio of every feed column, flagging those that training would prune."""
    return (
        NullProfile(spark, create_scratch_dir(spark, "null-profile"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of applications and defaults by gender and contract type."""
    return (
        DashboardCounts(spark, create_scratch_dir(spark, "dashboard"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_payment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live payment means per borrower."""
    return (
        PaymentMeans(spark, create_scratch_dir(spark, "payment-means"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain model features for the feed's applications, handling out-of-order records."""
    return (
        LiveFeatures(spark, create_scratch_dir(spark, "live-features"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and amount changes for each key received more than once."""
    return (
        OverwriteAudit(spark, create_scratch_dir(spark, "arrivals"))
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_orphan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans and payments with no parent record in either the feed or the batch tables."""
    parent_dfs = [
        read_table(spark, data_dir, record.table) for record in (APPLICATION, PREVIOUS)
    ]
    return (
        OrphanTracker(spark, create_scratch_dir(spark, "orphans"), *parent_dfs)
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )


def stream_score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save logistic regression in batch, then score applications with it as they arrive."""
    tables = read_loan_tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "live-scores")
    train_scorer(tables, get_daily_models("lr")).save(spark, f"{scratch_dir}/model")
    return (
        LiveScores(spark, scratch_dir, f"{scratch_dir}/model", tables)
        .catch_up(_replay_feed(spark, data_dir))
        .read()
    )
