"""Predefined reports for the corpus operators. Each takes a SparkSession and a directory of Parquet tables.

The inputs are ``documents`` (``doc_id``, ``text``, ``lang``), ``pages`` (``page_id``, ``url``, ``html``),
``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``). Long texts are returned as digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.language_id import LanguageIdentifier
from loanloom.llm.line_dedup import deduplicate_lines
from loanloom.llm.near_duplicates import group_near_duplicates
from loanloom.llm.packing import pack_documents
from loanloom.llm.ppm import train_ppm
from loanloom.llm.quality import evaluate_quality
from loanloom.llm.substring_dedup import remove_repeats
from loanloom.llm.tables import ROW_KEY, join_on_row_key
from loanloom.llm.unigram import train_unigram
from loanloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from loanloom.llm.warc import read_warc, write_warc
from loanloom.runtime.scratch import create_scratch_dir
from loanloom.sources.tables import read_table, repartition_small_input, get_table_path

# End-of-document token id and tokenizer file used for sequence packing.
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# Site-specific rules as (verdict, host, path prefix).
SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Hostname patterns for gambling, pharmacy, adult, spam and advertising sites.
BLOCKED_HOST_PATTERNS = (
    "*casino**",
    "*-bets.**",
    "*pills**",
    "*.adult-**",
    "*.spam-**",
    "*.ads-**",
    "*.ads.**",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across cores if it is a single small file."""
    return repartition_small_input(
        read_table(spark, data_dir, "documents"), get_table_path(data_dir, "documents")
    )


def default_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the URI of ``TOKENIZER_FILE`` in a local directory, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise LoanloomError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return f"file:{Path(tokenizer_dir, TOKENIZER_FILE).absolute()}"


def _in_fold(fold: int) -> Column:
    """Return a predicate selecting one of five hash-based folds. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items match."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's longest matching site rule and verdict, falling back to hostname patterns."""
    rules = [
        *build_site_rules(SITE_RULES),
        *(UrlRule(BLOCK, pattern) for pattern in BLOCKED_HOST_PATTERNS),
    ]
    results = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return results.selectExpr("page_id", "host", "path", "site AS rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a neural network trained with 20% of the documents held out."""
    docs = read_documents(spark, data_dir)
    is_holdout = _in_fold(0)
    predictions = LanguageIdentifier.fit(docs.filter(~is_holdout)).predict(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under unigram and PPM models trained with 20% held out."""
    docs = read_documents(spark, data_dir)
    is_holdout = _in_fold(1)
    unigram_model = train_unigram(docs.filter(~is_holdout))
    ppm_scores = (
        train_ppm(docs.filter(~is_holdout))
        .score(docs)
        .groupBy(*ROW_KEY)
        .agg(F.max("log_prob").alias("score"))
    )
    return join_on_row_key(unigram_model.score(docs), ppm_scores).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("n_events").alias("n_tokens"),
        "n_known",
        F.lit(unigram_model.n_events).cast("bigint").alias("train_tokens"),
        F.col("log_prob").alias("base_score"),
        "score",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of common lines removed from each document and a digest of the remaining text."""
    cleaned = deduplicate_lines(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the 2,048-token training sequences."""
    chunks = pack_documents(
        read_documents(spark, data_dir), default_tokenizer_path(), END_OF_DOCUMENT
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the smallest id in each document's connected component at a 75% Jaccard similarity threshold."""
    return group_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read back each record's metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; report counts and a digest of each remaining text."""
    cleaned = remove_repeats(read_documents(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the base rules and its language's certified cutoffs."""
    results = evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
