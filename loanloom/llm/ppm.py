"""Byte-level prediction by partial matching (PPM) with escape estimation and full exclusion.

The model is a context trie: the root is the empty context, and each child extends it by one preceding byte.
The trie is stored as tables so it can scale with the corpus. A node is keyed by ``depth`` and its
integer-encoded ``context`` bytes, and a ``gram`` is a context followed by one symbol.

Each node splits its probability mass between its observed symbols, by ``weight``, and an escape to its parent,
weighted by the number of distinct symbols. After an escape, the parent excludes the symbols the child could
have encoded. Since a parent has observed all of its children's symbols, exclusion rescales the parent's
probabilities by one factor per node, which is included in that node's escape probability.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.arrays import sliding_uint64, concat_ranges
from loanloom.llm.batches import flatten_bytes
from loanloom.llm.scoring import CountModel, count_events
from loanloom.llm.tables import join_lookup, settled
from loanloom.llm.words import lower_bytes
from loanloom.runtime.filesystem import StoragePath, write_table
from loanloom.sinks.versions import new_version, get_published_path

ORDER = 5
MAX_ORDER = 6
# Sentinel byte that never occurs in UTF-8. Pads the initial context and marks the end of a text.
BOUNDARY = 0xFF
N_SYMBOLS = 256
# Symbol weights for escape methods C (Moffat, 1990) and D (Howard, 1993). D halves the relative escape weight.
ESCAPE_METHODS = {"C": "count", "D": "2 * count - 1"}

_LOG_UNIFORM = -math.log10(N_SYMBOLS)


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract an n-gram for each lowercased byte and end-of-text marker, with ``order`` bytes of left context."""
    data, bounds = flatten_bytes(texts)
    padded = np.insert(lower_bytes(data), np.repeat(bounds, order), BOUNDARY)
    ngrams = sliding_uint64(padded)[:-order] >> np.uint64(8 * (7 - order))
    ends = bounds[1:] + order * np.arange(len(texts))
    padding_indices = concat_ranges(ends + 1, np.full(len(texts), order - 1))
    return np.delete(ngrams, padding_indices).view(np.int64), bounds + np.arange(
        len(bounds)
    )


def _last_bytes(ngram_col: str, n_bytes: str) -> Column:
    return F.expr(f"{ngram_col} & (shiftleft(1L, 8 * ({n_bytes})) - 1)")


def _explode_by_depth(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each full-length ``key`` into one row per ``depth``, with the corresponding ``gram`` and ``context``."""
    return (
        ngrams.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .withColumn("gram", _last_bytes("key", "depth + 1"))
        .withColumn("context", F.shiftright("gram", 8))
    )


def _symbol_counts(ngrams: DataFrame, order: int, method: str) -> DataFrame:
    """Compute ``count`` and ``weight`` per node and symbol, and ``mass`` per node. Each node has at most 256 rows."""
    return (
        _explode_by_depth(ngrams, order)
        .groupBy("depth", "context", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("weight", F.expr(ESCAPE_METHODS[method]))
        .withColumn(
            "mass",
            F.sum(F.col("weight") + 1).over(Window.partitionBy("depth", "context")),
        )
    )


def _compute_escape_probs(symbols: DataFrame) -> DataFrame:
    """Compute ``log_escape`` per node: log10(escape probability / parent probability remaining after exclusion).

    The root backs off to a uniform distribution, equivalent to a count of one for every byte.
    """
    parent_symbols = symbols.selectExpr(
        "depth + 1 AS depth",
        "gram AS shorter",
        "weight AS excluded",
        "mass AS parent_mass",
    )
    escape_prob = F.count("*") / F.max("mass")
    remaining_prob = (F.max("parent_mass") - F.sum("excluded")) / F.max("parent_mass")
    return (
        symbols.withColumn("shorter", _last_bytes("gram", "depth"))
        .join(parent_symbols, ["depth", "shorter"], "left")
        .fillna({"excluded": 1, "parent_mass": N_SYMBOLS})
        .groupBy("depth", "context")
        .agg(F.log10(escape_prob / remaining_prob).alias("log_escape"))
    )


def _with_backoff_log_prob(
    symbols: DataFrame, escapes: DataFrame, order: int, rows: DataFrame
) -> DataFrame:
    """Add ``log_prob``: its value at the deepest node containing the symbol, plus ``log_escape`` of deeper nodes."""
    backoff_ngrams = _explode_by_depth(
        settled(rows.select("key").distinct(), "unknown-grams"), order
    )
    symbol_matches = join_lookup(
        backoff_ngrams, symbols.select("depth", "gram", "log_prob"), ["depth", "gram"]
    )
    context_matches = join_lookup(backoff_ngrams, escapes, ["depth", "context"])
    backoff_paths = (
        symbol_matches.unionByName(context_matches, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.expr("max(depth) FILTER (WHERE log_prob IS NOT NULL)").alias("found_at"),
            F.expr("max_by(log_prob, depth) FILTER (WHERE log_prob IS NOT NULL)").alias(
                "log_prob"
            ),
            F.expr(
                "collect_list(struct(depth, log_escape)) FILTER (WHERE log_escape IS NOT NULL)"
            ).alias("nodes"),
        )
        .fillna({"found_at": -1, "log_prob": _LOG_UNIFORM})
    )
    escaped_nodes_sql = "filter(sort_array(nodes), node -> node.depth > found_at)"
    log_prob_sql = f"aggregate({escaped_nodes_sql}, log_prob, (total, node) -> total + node.log_escape)"
    log_probs = settled(
        backoff_paths.select("key", F.expr(log_prob_sql).alias("log_prob")),
        "escape-prices",
    )
    return join_lookup(rows, log_probs, ["key"], "left").fillna(
        _LOG_UNIFORM, "log_prob"
    )


def _build_model(symbols: DataFrame, escapes: DataFrame, order: int) -> CountModel:
    symbols = symbols.withColumn("log_prob", F.log10(F.col("weight") / F.col("mass")))
    full_ngrams = symbols.filter(F.col("depth") == order).select(
        F.col("gram").alias("key"), "count", "log_prob"
    )
    return CountModel(
        partial(_extract_ngrams, order),
        full_ngrams,
        partial(_with_backoff_log_prob, symbols, escapes, order),
    )


def train_ppm(
    docs: DataFrame, order: int = ORDER, method: str = "D", save_to: str | None = None
) -> CountModel:
    """Train a PPM model on the ASCII-lowercased bytes of ``docs``, using contexts of up to ``order`` bytes.

    The model is static after training, so texts are scored independently. Dividing a text's ``log_prob`` by
    -log10(2) gives its code length in bits. Duplicate rows are counted each time and null text is treated as
    empty. With no training text, all bytes are equally likely.

    ``method`` must be a key of ``ESCAPE_METHODS``. The trie lasts for the lifetime of the application unless
    ``save_to`` specifies a directory in which to publish it for ``load_ppm``.
    """
    if not 1 <= order <= MAX_ORDER:
        raise LoanloomError(f"the order must be from 1 to {MAX_ORDER}")
    if method not in ESCAPE_METHODS:
        raise LoanloomError(
            f"the escape method must be one of {', '.join(ESCAPE_METHODS)}"
        )
    symbols = settled(
        _symbol_counts(
            count_events(docs, partial(_extract_ngrams, order)), order, method
        ),
        "trie-symbols",
    )
    escapes = settled(_compute_escape_probs(symbols), "trie-escapes")
    if save_to:
        with new_version(docs.sparkSession, save_to) as version_dir:
            symbols, escapes = write_table(
                symbols, f"{version_dir}/symbols"
            ), write_table(escapes, f"{version_dir}/escapes")
            StoragePath(docs.sparkSession, f"{version_dir}/order").write_text(
                str(order)
            )
    return _build_model(symbols, escapes, order)


def load_ppm(spark: SparkSession, path: str) -> CountModel:
    """Load the latest model saved to ``path`` by ``train_ppm``."""
    version_dir = get_published_path(spark, path)
    order = int(StoragePath(spark, f"{version_dir}/order").read_text())
    return _build_model(
        spark.read.parquet(f"{version_dir}/symbols"),
        spark.read.parquet(f"{version_dir}/escapes"),
        order,
    )
