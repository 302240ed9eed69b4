"""Remove boilerplate lines shared by many documents, such as menus and legal notices, using only DataFrame operations.

Counting shuffles only line hashes and positions. Counts use map-side aggregation, so even a
line that appears in every document causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arrays import bind_once
from loanloom.llm.tables import (
    RESULT_COLUMN,
    ROW_KEY,
    join_results,
    select_keyed_texts,
    join_lookup,
    settled,
    text_or_empty,
)
from loanloom.llm.words import WHITESPACE, lower_ascii

MIN_CHARS = 40
MIN_DOCUMENTS = 5

# 128 bits in total, so collisions are negligible even across trillions of lines.
_LINE_HASH = ("high_hash", "low_hash")


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        select_keyed_texts(docs)
        .select(*ROW_KEY, F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE.decode())))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", lower_ascii(F.col("line")))
        .withColumns({name: F.xxhash64(F.lit(name), "line") for name in _LINE_HASH})
        .drop("line")
    )


def _with_dropped_positions(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    line_hashes = settled(_hash_lines(docs, min_chars), "line-hashes")
    common_lines = (
        line_hashes.groupBy(*_LINE_HASH)
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
        .drop("n_documents")
    )
    dropped_positions = (
        join_lookup(line_hashes, settled(common_lines, "common-lines"), _LINE_HASH)
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("position").alias("positions"))
    )
    return join_results(docs, settled(dropped_positions, "dropped-lines"))


def _deduplicated_text() -> Column:
    dropped_positions = F.col(RESULT_COLUMN)["positions"]

    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        )

    return F.when(dropped_positions.isNull(), F.col("text")).otherwise(
        bind_once(_split_lines(), rebuild_text)
    )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove common lines and return ``doc_id``, the original ``n_lines``, ``n_dropped`` and the remaining ``text`` per row.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing ASCII letters. A line
    of at least ``min_chars`` code points is common if it appears under at least ``min_documents`` distinct ids.
    Only the document with the largest of those ids retains it, including any repeats within that document.

    Null or empty text counts as one empty line and is returned unchanged. All rows are preserved, including
    duplicates and rows that lose every line. Rows with a null id are not counted and retain no common lines. Other
    columns are ignored.
    """
    return _with_dropped_positions(docs, min_chars, min_documents).select(
        "doc_id",
        F.size(_split_lines()).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size(F.col(RESULT_COLUMN)["positions"]), F.lit(0))
        .cast("bigint")
        .alias("n_dropped"),
        _deduplicated_text().alias("text"),
    )


def without_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated as in ``deduplicate_lines``."""
    return (
        _with_dropped_positions(docs, min_chars, min_documents)
        .withColumn("text", _deduplicated_text())
        .drop(RESULT_COLUMN)
    )
