"""Synthetic test corpora, with helpers for building inputs and computing expected results."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.tables import RESULT_COLUMN
from loanloom.runtime.literals import create_local_df

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "\0",
    "ÄÖ İ ß 😀\u00a0\u2028 漢字",
    "a " * 300,
    "Word\r\n" * 3,
]
# Internal and output column names of the operators. Input columns with the same names must not affect results.
CONFLICTING_COLUMNS = [
    "text_hash",
    "position",
    "line",
    "start",
    "end",
    "spans",
    "count",
    "key",
    "row",
    "region",
    "side",
    "ids",
]
CONFLICTING_COLUMNS += [
    "n_words",
    "n_lines",
    "kept",
    "level",
    "stratum",
    "score",
    "host",
    "digest",
    "payload",
    "a.b",
    RESULT_COLUMN,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def generate_words(
    rng: random.Random, n_words: int, n_suffixes: int = 5000
) -> list[str]:
    return [f"{rng.choice('wWé')}{rng.randrange(n_suffixes)}" for _ in range(n_words)]


def assign_random_ids(rng: random.Random, texts: list[str | None]) -> list[Document]:
    """Pair each text with a unique random ID, always including the minimum and maximum bigint values."""
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 100_000), len(texts) - 2)]
    rng.shuffle(ids)
    return list(zip(ids, texts))


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence: list | bytes, size: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into half-open spans, in the format of the ``spans`` output column."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]
