"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` reference tables. All stages except the last preserve their input columns. Each stage is materialized
to shared storage, so losing an executor never recomputes an earlier stage. With a work directory, stage outputs
also persist after the application exits, and an interrupted run resumes after the last completed stage.

Null texts fail the quality rules; null ids and nulls in other columns pass through. Duplicate rows with the same
id are deduplicated. Empty input produces empty output. See the operator docstrings for details.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.line_dedup import without_common_lines
from loanloom.llm.near_duplicates import drop_near_duplicates
from loanloom.llm.packing import assemble_sequences, pack_documents
from loanloom.llm.quality import drop_low_quality
from loanloom.llm.queries import END_OF_DOCUMENT, default_tokenizer_path, read_documents
from loanloom.llm.tables import settled
from loanloom.runtime.filesystem import StoragePath, write_table
from loanloom.runtime.session import build_session
from loanloom.sinks.versions import (
    find_current_version,
    new_version,
    publish,
    read_published,
)
from loanloom.sources.tables import read_table, get_table_path

# Stored alongside the sequences; the leading underscore makes Parquet readers skip it.
ROW_COUNTS_FILE = "_row_counts.json"

_INPUT_TABLES = ("documents", "labels", "benchmark")
_INPUTS_FILE = "inputs.json"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the per-language thresholds validated against ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from each text and recompute ``n_chars`` if present. No documents are dropped."""
    cleaned_df = without_common_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences: one row per chunk, with its token ``ids`` and their checksum."""
    return pack_documents(docs, default_tokenizer_path(), END_OF_DOCUMENT).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def _validate_work_dir(spark: SparkSession, work: str, sf_dir: str) -> None:
    """Write a manifest of input URIs and sizes to ``work``, or raise if an existing manifest does not match."""
    table_paths = (
        StoragePath(spark, get_table_path(sf_dir, name)) for name in _INPUT_TABLES
    )
    input_sizes = {path.uri(): path.size() for path in table_paths}
    manifest_path = StoragePath(spark, f"{work}/{_INPUTS_FILE}")
    if not manifest_path.exists():
        manifest_path.replace_text(json.dumps(input_sizes, indent=2))
    elif json.loads(manifest_path.read_text()) != input_sizes:
        raise LoanloomError(
            f"{work} holds the stages of other input tables; choose a new work folder"
        )


def run_stages(
    spark: SparkSession, sf_dir: str, work: str | None = None
) -> dict[str, DataFrame]:
    """Return the ``documents`` table in ``sf_dir`` followed by each stage's materialized output, keyed by name.

    Outputs last for the lifetime of the application unless ``work`` specifies a directory to persist them in.
    Stages already completed in that directory are not rerun.
    """
    docs = read_documents(spark, sf_dir)
    results = {"documents": docs}
    if work:
        _validate_work_dir(spark, work, sf_dir)
    for name, stage in STAGES:
        if not work:
            docs = settled(stage(spark, docs, sf_dir), name)
        elif find_current_version(spark, f"{work}/{name}"):
            docs = read_published(spark, f"{work}/{name}")
        else:
            docs = publish(stage(spark, docs, sf_dir), f"{work}/{name}")
        results[name] = docs
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    return run_stages(spark, sf_dir)["packing"]


def publish_sequences(
    spark: SparkSession, sf_dir: str, output: str, work: str | None = None
) -> None:
    """Publish the padded sequences and per-stage row counts under ``output``."""
    results = run_stages(spark, sf_dir, work)
    with new_version(spark, output) as version_dir:
        results["sequences"] = write_table(
            assemble_sequences(results["packing"], pad_id=END_OF_DOCUMENT), version_dir
        )
        row_counts = {name: df.count() for name, df in results.items()}
        StoragePath(spark, f"{version_dir}/{ROW_COUNTS_FILE}").write_text(
            json.dumps(row_counts, indent=2)
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder of documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument("--output", required=True, help="folder for the sequences")
    parser.add_argument(
        "--work", help="folder that keeps each stage, so that a stopped run can go on"
    )
    args = parser.parse_args(argv)
    try:
        publish_sequences(
            build_session("corpus pipeline"), args.tables, args.output, args.work
        )
    except LoanloomError as error:
        raise SystemExit(f"the corpus pipeline failed: {error}") from error


if __name__ == "__main__":
    main()
