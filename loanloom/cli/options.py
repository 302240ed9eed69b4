"""Command registration helpers and shared CLI options."""

import argparse
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import LoanTables
from loanloom.sinks.store import DEFAULT_DATABASE
from loanloom.sinks.versions import publish
from loanloom.sources.feed import FORMATS, read_feed
from loanloom.sources.tables import read_loan_csvs, read_loan_tables

Args = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]
Handler = Callable[[SparkSession, Args], None]


def option(*names: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


class CommandGroup:
    """A group of subcommands. Each takes its name from its handler and its help text from the handler's docstring."""

    def __init__(self) -> None:
        self._options: dict[Handler, tuple[Option, ...]] = {}

    def command(self, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._options[handler] = options
            return handler

        return register

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        for handler, options in self._options.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(command=name, run=handler)
            for add_option in options:
                add_option(parser)


def name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def null_limit(default: float) -> Option:
    return option(
        "--null-limit",
        type=float,
        default=default,
        help="drop columns with a larger share of nulls",
    )


OUTPUT_OPTION = option("--output", required=True, help="folder for the results")
DATABASE_OPTION = option("--database", default=DEFAULT_DATABASE)
CSV_OPTIONS = option(
    "--csv-option",
    type=name_and_value,
    action="append",
    default=[],
    metavar="NAME=VALUE",
    help="for the CSV reader",
)
TABLE_OPTIONS = (
    option(
        "--tables",
        required=True,
        help="folder of application_train, previous_application, installments_payments",
    ),
    option("--table-format", choices=("csv", "parquet"), default="csv"),
    CSV_OPTIONS,
)
FEED_OPTIONS = (
    option("--feed", required=True, help="folder of feed files"),
    option(
        "--feed-format",
        choices=FORMATS,
        default="text",
        help="raw lines, or rows with line_id and sent_at",
    ),
)
RESULT_OPTIONS = (
    option(
        "--output",
        help="publish the whole result here instead of showing its first rows",
    ),
    option("--show", type=int, default=20, metavar="ROWS"),
)


def load_tables_from_args(spark: SparkSession, args: Args) -> LoanTables:
    if args.table_format == "parquet":
        return read_loan_tables(spark, args.tables)
    return read_loan_csvs(spark, args.tables, dict(args.csv_option))


def feed_lines(spark: SparkSession, args: Args) -> DataFrame:
    return read_feed(spark, args.feed, args.feed_format)


def deliver(result_df: DataFrame, args: Args) -> None:
    if args.output:
        publish(result_df, args.output)
    else:
        result_df.show(args.show, truncate=False)
