"""Commands that read the JSON feed in batch or streaming mode."""

from pyspark.sql import SparkSession

from loanloom.cli.options import (
    DATABASE_OPTION,
    FEED_OPTIONS,
    OUTPUT_OPTION,
    RESULT_OPTIONS,
    TABLE_OPTIONS,
    Args,
    CommandGroup,
    deliver,
    feed_lines,
    load_tables_from_args,
    option,
)
from loanloom.errors import LoanloomError
from loanloom.jobs import feed_batches, feed_export
from loanloom.jobs.feature_table import FeatureStore
from loanloom.jobs.merging import publish_merged
from loanloom.sources.feed_schema import infer_fields, infer_fields_from_sample
from loanloom.streaming.arrivals import OverwriteAudit
from loanloom.streaming.ingest import Ingest, LineNumbering, Quarantine
from loanloom.streaming.live_tables import DashboardCounts, LiveFeatures, PaymentMeans
from loanloom.streaming.monitors import MinuteCounts, NullProfile
from loanloom.streaming.orphans import OrphanTracker
from loanloom.streaming.runner import BATCH_SECONDS, FeedJob
from loanloom.streaming.scoring import LiveScores
from loanloom.streaming.source import MAX_FILE_AGE_DAYS, FeedSource

commands = CommandGroup()

LIVE_TABLES = {
    "numbered-lines": LineNumbering,
    "quarantine": Quarantine,
    "minute-counts": MinuteCounts,
    "null-profile": NullProfile,
    "overwrite-audit": OverwriteAudit,
    "dashboard-counts": DashboardCounts,
    "payment-means": PaymentMeans,
    "features": LiveFeatures,
}

STREAM_OPTIONS = (
    *FEED_OPTIONS,
    OUTPUT_OPTION,
    option(
        "--batch-seconds",
        type=float,
        default=BATCH_SECONDS,
        help="time between batches (default: %(default)s)",
    ),
    option("--files-per-batch", type=int),
    option(
        "--remembered-days",
        type=int,
        default=MAX_FILE_AGE_DAYS,
        help="forget and skip files older than this",
    ),
    option("--once", action="store_true", help="process what has arrived, then stop"),
)


def _run_stream(job: FeedJob, args: Args) -> None:
    source = FeedSource(
        args.feed,
        args.feed_format,
        args.files_per_batch,
        remembered_days=args.remembered_days,
    )
    if args.once:
        job.catch_up(source)
    else:
        job.start(source, args.batch_seconds).awaitTermination()


@commands.command(
    *FEED_OPTIONS,
    option("--sample", action="store_true", help="look at a random sample only"),
    *RESULT_OPTIONS,
)
def feed_schema(spark: SparkSession, args: Args) -> None:
    """Infer the field names and types of each record type."""
    infer_fn = infer_fields_from_sample if args.sample else infer_fields
    deliver(infer_fn(feed_lines(spark, args)), args)


@commands.command(
    *FEED_OPTIONS,
    OUTPUT_OPTION,
    option("--batches", type=int, default=feed_batches.N_BATCHES),
    option("--seed", type=int, default=feed_batches.SEED),
)
def split_feed(spark: SparkSession, args: Args) -> None:
    """Split a large feed into random batches that can be ingested directly."""
    feed_batches.split_feed(
        feed_lines(spark, args), args.output, args.batches, args.seed
    )


@commands.command(*TABLE_OPTIONS, OUTPUT_OPTION)
def export_feed(spark: SparkSession, args: Args) -> None:
    """Export the three batch tables as a single JSON Lines feed."""
    feed_export.export_feed(load_tables_from_args(spark, args), args.output)


@commands.command(*TABLE_OPTIONS, *FEED_OPTIONS, OUTPUT_OPTION)
def merge(spark: SparkSession, args: Args) -> None:
    """Merge the feed's documents into the three batch tables."""
    lines_df = feed_lines(spark, args)
    for record_type, table_df in load_tables_from_args(spark, args).by_record().items():
        publish_merged(
            table_df, lines_df, record_type, f"{args.output}/{record_type.table}"
        )


@commands.command(*TABLE_OPTIONS, OUTPUT_OPTION)
def store_features(spark: SparkSession, args: Args) -> None:
    """Store the batch tables' features in a table that refresh-features can update."""
    FeatureStore(spark, args.output).build(load_tables_from_args(spark, args))


@commands.command(*TABLE_OPTIONS, *FEED_OPTIONS, OUTPUT_OPTION)
def refresh_features(spark: SparkSession, args: Args) -> None:
    """Update the stored features of borrowers affected by the feed."""
    FeatureStore(spark, args.output).refresh(
        load_tables_from_args(spark, args), feed_lines(spark, args)
    )


@commands.command(
    *STREAM_OPTIONS,
    DATABASE_OPTION,
    option("--track-arrivals", action="store_true", help="record every valid line"),
)
def ingest(spark: SparkSession, args: Args) -> None:
    """Stream the feed into the three collections."""
    _run_stream(Ingest(spark, args.output, args.database, args.track_arrivals), args)


@commands.command(option("table", choices=list(LIVE_TABLES)), *STREAM_OPTIONS)
def maintain(spark: SparkSession, args: Args) -> None:
    """Incrementally update a live table from the feed."""
    _run_stream(LIVE_TABLES[args.table](spark, args.output), args)


@commands.command(
    option("table", choices=list(LIVE_TABLES)),
    option("--live", required=True, help="output of the maintain command"),
    *RESULT_OPTIONS,
)
def show(spark: SparkSession, args: Args) -> None:
    """Show or export the current snapshot of a live table."""
    job = LIVE_TABLES[args.table](spark, args.live)
    if not job.has_run():
        raise LoanloomError(f"{args.table} has not been maintained in {args.live}")
    deliver(job.read(), args)


@commands.command(*TABLE_OPTIONS, *STREAM_OPTIONS)
def track_orphans(spark: SparkSession, args: Args) -> None:
    """Track loans and payments that have no parent record as the feed arrives."""
    tables = load_tables_from_args(spark, args)
    _run_stream(
        OrphanTracker(spark, args.output, tables.applications, tables.previous), args
    )


@commands.command(
    option("--model", required=True, help="output of the train command"),
    *TABLE_OPTIONS,
    *STREAM_OPTIONS,
)
def score_feed(spark: SparkSession, args: Args) -> None:
    """Score applications as they arrive on the feed."""
    _run_stream(
        LiveScores(spark, args.output, args.model, load_tables_from_args(spark, args)),
        args,
    )
