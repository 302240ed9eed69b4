"""Commands that populate and inspect the document store."""

from pyspark.sql import SparkSession

from loanloom.cli.options import (
    DATABASE_OPTION,
    RESULT_OPTIONS,
    TABLE_OPTIONS,
    Args,
    CommandGroup,
    deliver,
    load_tables_from_args,
    name_and_value,
    option,
)
from loanloom.jobs import collections
from loanloom.schemas import RECORD_TYPES
from loanloom.sinks.store import Collection, Database, list_databases
from loanloom.sinks.versions import list_superseded_versions

commands = CommandGroup()

STORE_OPTION = option(
    "--store",
    required=True,
    help="root folder of the store: the output of the ingest command",
)
COLLECTION_OPTIONS = (
    option(
        "collection", choices=[record_type.collection for record_type in RECORD_TYPES]
    ),
    STORE_OPTION,
    DATABASE_OPTION,
)
WHERE = option(
    "--where", type=name_and_value, action="append", default=[], metavar="FIELD=VALUE"
)


def _open_collection(spark: SparkSession, args: Args) -> Collection:
    return Database(spark, args.store, args.database).existing(args.collection)


@commands.command(*TABLE_OPTIONS, STORE_OPTION, DATABASE_OPTION)
def backfill(spark: SparkSession, args: Args) -> None:
    """Backfill the three collections from the batch tables."""
    collections.backfill(
        load_tables_from_args(spark, args), Database(spark, args.store, args.database)
    )


@commands.command(STORE_OPTION)
def list_collections(spark: SparkSession, args: Args) -> None:
    """List the store's databases and their collections."""
    for database in list_databases(spark, args.store):
        for collection in Database(spark, args.store, database).collection_names():
            print(f"{database}.{collection}")


@commands.command(*COLLECTION_OPTIONS, WHERE)
def count(spark: SparkSession, args: Args) -> None:
    """Count the matching documents in a collection."""
    print(_open_collection(spark, args).count(dict(args.where)))


@commands.command(*COLLECTION_OPTIONS, WHERE, *RESULT_OPTIONS)
def find(spark: SparkSession, args: Args) -> None:
    """Show or export the matching documents in a collection."""
    deliver(_open_collection(spark, args).find(dict(args.where)), args)


@commands.command(*COLLECTION_OPTIONS, option("field"), *RESULT_OPTIONS)
def distinct(spark: SparkSession, args: Args) -> None:
    """List the distinct values of a field."""
    deliver(_open_collection(spark, args).distinct(args.field), args)


@commands.command(*COLLECTION_OPTIONS)
def compact(spark: SparkSession, args: Args) -> None:
    """Compact a collection by rewriting it without superseded documents. Stop ingestion first."""
    _open_collection(spark, args).compact()


@commands.command(
    option("table", help="folder of a published output, a collection or a live table")
)
def list_superseded(spark: SparkSession, args: Args) -> None:
    """List a table's directories that predate its current and previous versions and are safe to delete."""
    for version_dir in list_superseded_versions(spark, args.table):
        print(version_dir)
