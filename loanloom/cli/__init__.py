"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero status."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException

from loanloom.cli import batch, feed, store
from loanloom.errors import LoanloomError
from loanloom.runtime.session import build_session

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanloom",
        description="Loan-risk features, models and feed ingestion on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (batch, feed, store):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    try:
        args.run(build_session(f"loanloom {args.command}"), args)
    except (LoanloomError, PySparkException) as error:
        log.error("%s", error)
        return 1
    return 0
