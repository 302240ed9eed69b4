"""Remove substrings duplicated from earlier documents by merging Burrows-Wheeler transforms (BWTs).

Identical windows fall in the same region (see ``passages``), and regions are hashed into buckets of bounded
size. One stage computes the BWT of each bucket's shards, and the next receives only those BWTs and merges
them. In the merged order, an interval of rows sharing a window-length prefix contains every occurrence of
that window. Occurrences outside the earliest document are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)
from loanloom.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_groups,
    map_slices,
)
from loanloom.llm.bwt import Shard, ShardSet, transform_shard
from loanloom.llm.copies import DistinctTexts
from loanloom.llm.passages import MIN_WINDOW_BYTES, find_candidate_passages
from loanloom.llm.tables import (
    RESULT_COLUMN,
    ROW_KEY,
    SPANS_TYPE,
    join_results,
    select_keyed_texts,
    join_lookup,
    merge_spans,
    settled,
)

WINDOW_BYTES = 50
SHARDS_PER_BUCKET = 4
BUCKET_BYTES = 256 << 10
MOST_REGION_BYTES = 1 << 20

# These columns identify a passage. A repeat is a run of ``n_windows`` windows starting at ``offset``.
_PASSAGE_KEY = ("region", "digest")
_REPEAT_SCHEMA = (
    "region bigint, digest bigint, doc_id bigint, offset bigint, n_windows bigint"
)
_SHARD_LIST_COLUMNS = ("length", "end_row", "region", "digest", "doc_id")


def _build_bwt_shards(shards: Batches) -> Iterator[Columns]:
    for passages in shards:
        bwt, *position_columns = transform_shard(*flatten_bytes(passages["passage"]))
        metadata_columns = (
            *position_columns,
            *passages.select(_SHARD_LIST_COLUMNS[2:]).columns,
        )
        list_columns = (
            to_list_array(values, [len(passages)]) for values in metadata_columns
        )
        yield [passages["shard"][0].as_py() // SHARDS_PER_BUCKET], [
            bwt.astype("<u2").tobytes()
        ], *list_columns


def _merge_bwt_shards(window: int, buckets: Batches) -> Iterator[Columns]:
    for bucket in buckets:
        shards = ShardSet(
            [
                Shard(
                    np.frombuffer(bwt.as_buffer(), "<u2"),
                    lengths.values.to_numpy(),
                    end_rows.values.to_numpy(),
                )
                for bwt, lengths, end_rows in zip(
                    bucket["transform"], bucket["length"], bucket["end_row"]
                )
            ]
        )
        interleave, common_prefix = shards.merge(window)
        row_to_interval = np.empty_like(interleave)
        row_to_interval[interleave] = np.cumsum(common_prefix < window) - 1

        n_windows = shards.lengths - window + 1
        positions, passage_indices = concat_ranges(
            lengths_to_bounds(shards.lengths)[:-1], n_windows
        ), lengths_to_segment_ids(n_windows)
        intervals = row_to_interval.take(shards.rows_of_bytes().take(positions))
        doc_ids = bucket["doc_id"].flatten().to_numpy().take(passage_indices)
        min_doc_ids = np.full(len(interleave), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, intervals, doc_ids)

        is_repeat = doc_ids > min_doc_ids.take(intervals)
        run_starts, lengths = find_runs(run_start_mask(passage_indices, is_repeat))
        run_starts, lengths = (
            run_starts[is_repeat[run_starts]],
            lengths[is_repeat[run_starts]],
        )
        keys = (
            bucket[name].flatten().take(passage_indices[run_starts])
            for name in (*_PASSAGE_KEY, "doc_id")
        )
        yield *keys, run_starts - lengths_to_bounds(n_windows)[
            passage_indices[run_starts]
        ], lengths


def _find_repeats_by_bwt_merge(
    passages: DataFrame, n_bytes: int, window: int
) -> DataFrame:
    bucket = F.pmod(F.xxhash64("region"), F.lit(n_bytes // BUCKET_BYTES + 1))
    shard = bucket * SHARDS_PER_BUCKET + F.pmod("digest", F.lit(SHARDS_PER_BUCKET))
    schema = "bucket bigint, transform binary, " + ", ".join(
        f"{name} array<bigint>" for name in _SHARD_LIST_COLUMNS
    )
    bwt_shards = map_groups(
        passages.withColumn("shard", shard), "shard", _build_bwt_shards, schema
    )
    return map_groups(
        bwt_shards, "bucket", partial(_merge_bwt_shards, window), _REPEAT_SCHEMA
    )


def _find_repeats_by_window(passages: DataFrame, window: int) -> DataFrame:
    """Find repeats in regions too large for one task by grouping on individual windows."""
    windows = passages.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("length") - window)).alias("offset")
    )
    windows = windows.selectExpr(
        *_PASSAGE_KEY,
        "doc_id",
        "offset",
        f"substring(passage, offset + 1, {window}) AS window",
    )
    earliest_docs = windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    earliest_docs = settled(
        earliest_docs.filter("earliest < latest").drop("latest"), "earliest-windows"
    )
    repeats = join_lookup(windows, earliest_docs, ["window"]).filter(
        "doc_id > earliest"
    )
    return repeats.selectExpr(*_PASSAGE_KEY, "doc_id", "offset", "1L AS n_windows")


def _find_repeated_spans(passages: DataFrame, window: int) -> DataFrame:
    """Return possibly overlapping spans (``doc_id``, ``start``, ``end``), searching only each passage's first copy."""
    distinct_passages = passages.groupBy(*_PASSAGE_KEY, "length", "passage").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("latest")
    )
    distinct_passages = settled(distinct_passages, "distinct-passages")
    region_sizes = distinct_passages.groupBy("region").agg(
        F.sum("length").alias("n_bytes")
    )
    oversized_regions = settled(
        region_sizes.filter(F.col("n_bytes") > MOST_REGION_BYTES).select("region"),
        "crowded-regions",
    )
    n_bytes = distinct_passages.agg(F.sum("length")).first()[0] or 0
    repeats = _find_repeats_by_bwt_merge(
        join_lookup(distinct_passages, oversized_regions, ["region"], "left_anti"),
        n_bytes,
        window,
    )
    if not oversized_regions.isEmpty():
        repeats = repeats.unionAll(
            _find_repeats_by_window(
                join_lookup(
                    distinct_passages, oversized_regions, ["region"], "left_semi"
                ),
                window,
            )
        )

    occurrences = passages.drop("passage")
    partial_matches = join_lookup(
        occurrences, settled(repeats, "repeats"), [*_PASSAGE_KEY, "doc_id"]
    ).selectExpr(
        "doc_id",
        "start + offset AS start",
        f"start + offset + n_windows + {window - 1} AS end",
    )
    duplicate_passages = distinct_passages.filter("doc_id < latest").selectExpr(
        *_PASSAGE_KEY, "doc_id AS earliest"
    )
    full_matches = join_lookup(occurrences, duplicate_passages, _PASSAGE_KEY).filter(
        "doc_id > earliest"
    )
    return partial_matches.unionAll(
        full_matches.selectExpr("doc_id", "start", "start + length")
    )


def find_repeats(docs: DataFrame, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for each document that ``remove_repeats`` would modify."""
    if window_bytes < MIN_WINDOW_BYTES:
        raise LoanloomError(f"a window needs at least {MIN_WINDOW_BYTES} bytes")
    corpus = DistinctTexts.of(docs)
    spans = merge_spans(
        _find_repeated_spans(
            find_candidate_passages(corpus, window_bytes), window_bytes
        ),
        ["doc_id"],
    )
    duplicate_docs = corpus.documents.filter(
        f"doc_id > first_id AND n_bytes >= {window_bytes}"
    )
    full_text_spans = duplicate_docs.select(
        *ROW_KEY, F.array(F.struct(F.lit(0), "n_bytes")).cast(SPANS_TYPE)
    )
    return settled(
        corpus.documents.join(spans, "doc_id")
        .select(*ROW_KEY, "spans")
        .unionAll(full_text_spans),
        "repeated-spans",
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, bounds = flatten_bytes(batch["text"])
    starts, ends = (values.to_numpy() for values in batch["spans"].flatten().flatten())
    n_spans = batch["spans"].value_lengths().to_numpy()
    remaining_bytes = np.delete(
        data,
        concat_ranges(bounds[lengths_to_segment_ids(n_spans)] + starts, ends - starts),
    )
    n_removed = segment_sums(ends - starts, lengths_to_bounds(n_spans))
    deduplicated_texts = to_binary_array(
        remaining_bytes, bounds - lengths_to_bounds(n_removed)
    )
    return (
        batch["doc_id"],
        np.diff(bounds),
        n_removed,
        batch["spans"],
        deduplicated_texts,
    )


def remove_repeats(docs: DataFrame, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Remove every UTF-8 byte covered by a window that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (half-open) and the ``kept``
    bytes for each row. ``kept`` is binary because a span may end inside a character. Windows are matched on the
    original input and never cross documents. Substrings repeated only within one document are retained.

    Null texts are treated as empty. Rows with a null id are excluded from matching and left intact. If different
    texts share an id, only the one with the largest hash is matched and the others are left intact. Exact
    duplicate rows each get the same result. Other columns are ignored.
    """
    docs_with_spans = join_results(docs, find_repeats(docs, window_bytes))
    texts = select_keyed_texts(
        docs_with_spans,
        F.coalesce(F.col(RESULT_COLUMN)["spans"], F.array().cast(SPANS_TYPE)).alias(
            "spans"
        ),
    )
    schema = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
    return map_slices(texts.drop("text_hash"), _remove_spans, schema)
