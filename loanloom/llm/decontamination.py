"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

For both the corpus and the benchmark, the minimum of every ``w`` consecutive ``k``-gram hashes is selected
as a fingerprint. A shared span of ``w + k - 1`` words therefore yields the same fingerprint at the same
offset. After joining on fingerprints, each match is extended left and right and verified against the actual
words, so there are no false negatives and hash collisions cause no false positives.

Benchmark items often start with the same instruction, parts of which may appear in a third of all documents. To limit
join fan-out, matches are joined to distinct benchmark windows, and item ids are resolved only for windows that match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.arrays import hash_ngrams, lengths_to_segment_ids, concat_ranges
from loanloom.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    map_partitions,
    slice_batches,
)
from loanloom.llm.tables import (
    ROW_KEY,
    SPANS_TYPE,
    total_span_length,
    join_on_row_key,
    select_keyed_texts,
    join_lookup,
    merge_spans,
    settled,
    text_or_empty,
    anti_join_on_row_key,
)
from loanloom.llm.words import NON_ALPHANUMERIC, Words

WINDOW_WORDS = 10

# Maximum number of k-grams per winnowing window. A low value gives longer k-grams, which rarely match by chance.
_GRAMS_PER_WINDOW = 4
# Size of the benchmark fingerprint bitmap in 64-bit words (8 MB), independent of the benchmark size.
_BITMAP_WORDS = 1 << 20

_FINGERPRINT_SCHEMA = "window int, fingerprint bigint, position bigint, before array<binary>, onward array<binary>"


def _grams_per_window(window_size: int) -> int:
    return min(_GRAMS_PER_WINDOW, (window_size + 1) // 2)


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the rightmost minimum k-gram in each window. Windows never span texts."""
    n_grams = _grams_per_window(window_size)
    gram_hashes = hash_ngrams(hashes, window_size - n_grams + 1)
    starts = concat_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0)
    )
    min_hashes = gram_hashes[starts]
    min_offsets = np.zeros(len(starts), np.uint8)
    for offset in range(1, n_grams):
        candidate = gram_hashes[offset:][starts]
        np.maximum(
            min_offsets, (candidate <= min_hashes) * np.uint8(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidate, out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[starts + min_offsets] = True
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions].view(np.int64)


def _add_fingerprint_context(
    words: Words, window_size: int, positions: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Return each fingerprint's text index and ``_FINGERPRINT_SCHEMA`` columns, including all words in its windows."""
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    offsets = positions - words.bounds[text_indices]
    n_before = np.minimum(offsets, _grams_per_window(window_size) - 1)
    n_onward = np.minimum(words.bounds[text_indices + 1] - positions, window_size)
    before = to_list_array(
        words.values.take(-concat_ranges(1 - positions, n_before)), n_before
    )
    onward = to_list_array(
        words.values.take(concat_ranges(positions, n_onward)), n_onward
    )
    return text_indices, (
        np.full(len(text_indices), window_size, np.int32),
        fingerprints,
        offsets,
        before,
        onward,
    )


def _item_fingerprints(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], NON_ALPHANUMERIC)
            hashes = words.hashes()
            window_sizes = np.minimum(words.counts, window_words)[
                lengths_to_segment_ids(words.counts)
            ]
            for window_size in np.unique(window_sizes).tolist():
                positions, fingerprints = winnow(hashes, words.bounds, window_size)
                matches_size = window_sizes[positions] == window_size
                text_indices, columns = _add_fingerprint_context(
                    words,
                    window_size,
                    positions[matches_size],
                    fingerprints[matches_size],
                )
                yield batch["item_id"].take(text_indices), *columns

    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    return (
        map_partitions(
            items, extract_fingerprints, f"item_id string, {_FINGERPRINT_SCHEMA}"
        )
        .drop("position")
        .distinct()
    )


def _build_bitmap_filter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap with one bit set per benchmark fingerprint, to prefilter document fingerprints before the shuffle."""
    nonzero_words = (
        item_fingerprints.groupBy(
            F.pmod(F.shiftright("fingerprint", 6), F.lit(_BITMAP_WORDS)).alias("word")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _scan(docs: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    """Return one ``n_words`` row per document, plus one row per fingerprint that passes the benchmark bitmap filter."""
    window_sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints)
    )

    def extract_fingerprints(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], NON_ALPHANUMERIC)
            keys = batch.select(ROW_KEY)
            yield *keys.columns, words.counts, *[pa.nulls(len(batch))] * 5
            hashes = words.hashes()
            for window_size in window_sizes:
                positions, fingerprints = winnow(hashes, words.bounds, window_size)
                is_candidate = (
                    bitmap.value[(fingerprints >> 6) & (_BITMAP_WORDS - 1)]
                    >> (fingerprints & 63)
                ) & 1 == 1
                text_indices, columns = _add_fingerprint_context(
                    words,
                    window_size,
                    positions[is_candidate],
                    fingerprints[is_candidate],
                )
                yield *keys.take(text_indices).columns, pa.nulls(
                    len(text_indices)
                ), *columns

    schema = f"doc_id bigint, text_hash bigint, n_words bigint, {_FINGERPRINT_SCHEMA}"
    return map_partitions(select_keyed_texts(docs), extract_fingerprints, schema)


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per enclosing window, with its ``words`` and the offset ``n_before``."""
    n_before = F.expr("explode(sequence(window - size(onward), size(before)))")
    words = F.expr(
        "concat(reverse(slice(before, 1, n_before)), slice(onward, 1, window - n_before))"
    )
    exploded = fingerprints.withColumn("n_before", n_before)
    return exploded.withColumn(
        "words", F.array_join(words.cast("array<string>"), " ")
    ).drop("before", "onward")


def _item_windows(item_fingerprints: DataFrame) -> DataFrame:
    """Return distinct (``fingerprint``, ``words``) windows with their ``item_ids`` and a digest of those ids."""
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    windows = (
        _expand_to_windows(item_fingerprints)
        .groupBy("fingerprint", "words")
        .agg(item_ids)
    )
    return settled(
        windows.withColumn("item_set", F.sha2(F.to_json("item_ids"), 256)),
        "item-windows",
    )


def _match_windows(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the ``start``, ``end`` and ``item_set`` of each document window that matches a benchmark window."""
    join_keys = ["window", "fingerprint"]
    candidates = join_lookup(
        doc_fingerprints.filter("fingerprint IS NOT NULL"),
        item_fingerprints.select(*join_keys),
        join_keys,
        "left_semi",
    )
    matches = join_lookup(
        _expand_to_windows(candidates),
        item_windows.drop("item_ids"),
        ["fingerprint", "words"],
    )
    spans = matches.selectExpr(
        *ROW_KEY,
        "position - n_before AS start",
        "position - n_before + window AS end",
        "item_set",
    )
    return settled(spans, "extended-hits")


def _collect_matched_items(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the sorted ``item_ids`` matched by each document."""
    item_set_members = item_windows.dropDuplicates(["item_set"]).select(
        "item_set", F.explode("item_ids").alias("item_id")
    )
    matched_items = join_lookup(
        matches.select(*ROW_KEY, "item_set").distinct(),
        settled(item_set_members, "item-sets"),
        ["item_set"],
    )
    return matched_items.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the word spans in each row of ``docs`` that match a window of a benchmark item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Text is
    tokenized on non-alphanumeric ASCII characters, and matching ignores ASCII case.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (maximal half-open ranges of matched words,
    zero-based), ``n_hit`` and ``item_ids`` (sorted strings).

    Null or empty text in either input has no words. Items with a null id produce matches but are not
    listed, and duplicate item ids are listed once. Each row of ``docs`` gets the result for its own text, even
    if its id is null or duplicated. Other columns are ignored; an empty benchmark produces no matches.
    """
    if window_words < 1:
        raise LoanloomError("a window needs at least one word")
    item_fingerprints = settled(
        _item_fingerprints(benchmark, window_words), "item-fingerprints"
    )
    doc_fingerprints = settled(_scan(docs, item_fingerprints), "document-fingerprints")
    item_windows = _item_windows(item_fingerprints)
    matches = _match_windows(doc_fingerprints, item_fingerprints, item_windows)
    matches_by_doc = join_on_row_key(
        merge_spans(matches, ROW_KEY), _collect_matched_items(matches, item_windows)
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return join_on_row_key(
        doc_fingerprints.filter("n_words IS NOT NULL"), matches_by_doc
    ).select(
        *ROW_KEY,
        "n_words",
        spans.alias("spans"),
        total_span_length(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    return anti_join_on_row_key(
        docs, find_contamination(docs, benchmark, window_words).filter("n_hit > 0")
    )
