"""Run a corpus operator or a built-in report; ``python -m loanloom.llm --help`` lists them."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from loanloom.cli.options import RESULT_OPTIONS, Args, deliver
from loanloom.errors import LoanloomError
from loanloom.llm import queries
from loanloom.llm.commands import commands
from loanloom.runtime.session import build_session

REPORTS = (
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.document_languages,
    queries.language_model_scores,
    queries.common_line_removal,
    queries.repeated_substring_removal,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.archived_pages,
)


def _run_report(spark: SparkSession, args: Args) -> None:
    deliver(args.report(spark, args.tables), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanloom.llm", description="Operators and reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands.add_to(subparsers)
    for report in REPORTS:
        report_parser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        report_parser.set_defaults(
            command=report.__name__, run=_run_report, report=report
        )
        report_parser.add_argument(
            "--tables", required=True, help="folder of <table>.parquet"
        )
        for add_option in RESULT_OPTIONS:
            add_option(report_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(f"loanloom {args.command}"), args)
    except (LoanloomError, AnalysisException) as error:
        raise SystemExit(f"{args.command} failed: {error}") from error


if __name__ == "__main__":
    main()
