"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over the
partition totals converts these to global offsets, and the second pass splits at multiples of the sequence
length. Neither pass shuffles tokens, and only the final sequence can be incomplete.
"""

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.functions.arrays import bind_once
from loanloom.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_partitions,
    slice_batches,
)
from loanloom.llm.tables import select_keyed_texts, settled
from loanloom.llm.tokenizing import encoder_for
from loanloom.operators.skew import broadcast_if_small
from loanloom.runtime.filesystem import StoragePath
from loanloom.runtime.literals import create_local_df

SEQUENCE_TOKENS = 2048
# Token ids are stored as little-endian uint32 values in binary columns.
ID_TYPE = np.dtype("<u4")


def _tokenize_documents(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        StoragePath(spark, tokenizer_path).read_text()
    )

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = encoder_for(tokenizer_broadcast.value)
        batch_offset = 0
        for batch in slice_batches(batches):
            ids, bounds = encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype(ID_TYPE)
            bounds = bounds + np.arange(len(bounds))
            partition_ids = np.full(
                len(batch), TaskContext.get().partitionId(), np.int32
            )
            token_bytes = to_binary_array(ids, bounds * ID_TYPE.itemsize)
            yield batch["doc_id"], partition_ids, batch_offset + bounds[:-1], np.diff(
                bounds
            ), token_bytes
            batch_offset += len(ids)

    schema = "doc_id bigint, part int, in_part bigint, doc_tokens bigint, ids binary"
    return map_partitions(
        select_keyed_texts(docs).select("doc_id", "text"), tokenize_partition, schema
    )


def _with_global_offsets(tokenized: DataFrame) -> DataFrame:
    totals = sorted(tokenized.groupBy("part").sum("doc_tokens").collect())
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    partition_offsets = create_local_df(
        tokenized.sparkSession, offsets, "part int, before_part bigint"
    )
    return tokenized.join(
        broadcast_if_small(partition_offsets, len(totals)), "part"
    ).select(
        "doc_id",
        (F.col("before_part") + F.col("in_part")).alias("first"),
        "doc_tokens",
        "ids",
    )


def _split_at_sequence_boundaries(ids: Column, sequence_tokens: int) -> Column:
    """Split a document starting at global offset ``first`` into one chunk per sequence it spans."""
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")

    def build_chunk(sequence_id: Column) -> Column:
        global_start = F.greatest(doc_start, sequence_id * sequence_tokens)
        start = global_start - doc_start
        length = F.least(doc_end, (sequence_id + 1) * sequence_tokens) - global_start
        token_bytes = F.substring(
            ids,
            (start * ID_TYPE.itemsize + 1).cast("int"),
            (length * ID_TYPE.itemsize).cast("int"),
        )
        fields = {
            "sequence_id": sequence_id,
            "offset": global_start % sequence_tokens,
            "start": start,
            "length": length,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            token_bytes.alias("ids"),
        )

    sequence_ids = F.expr(
        f"sequence(first DIV {sequence_tokens}, (first + doc_tokens - 1) DIV {sequence_tokens})"
    )
    return F.transform(sequence_ids, build_chunk)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into chunks at sequence boundaries.

    Returns one row per chunk with ``sequence_id``, ``offset`` (within the sequence), ``doc_id``, ``start``
    (within the document), ``length``, ``doc_tokens`` and the chunk's token ``ids``. Documents are packed in
    input order. Tokens are materialized between the passes, so executor loss cannot change the offsets.

    Null or empty text yields only ``eos_id``, and long documents span as many sequences as needed. Every row
    is packed, even if its id is null or duplicated. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise LoanloomError("a sequence needs at least one token")
    with_offsets = _with_global_offsets(
        settled(_tokenize_documents(docs, tokenizer_path, eos_id), "tokens")
    )
    chunks_expr = F.inline(
        bind_once(
            F.col("ids"),
            lambda ids: _split_at_sequence_boundaries(ids, sequence_tokens),
        )
    )
    chunks = with_offsets.select("doc_id", "doc_tokens", chunks_expr)
    return chunks.select(
        "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, padded ``ids``, ``n_tokens`` before padding and ``boundaries``.

    ``boundaries`` lists the ``offset``, ``doc_id``, ``start`` and ``length`` of each chunk in order, so a
    trainer can reset attention masks and position ids.
    """
    boundary = F.struct("offset", "doc_id", "start", "length").alias("boundary")
    concatenated = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        sequence_tokens * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            padded.alias("ids"),
            "n_tokens",
            F.col("pieces.boundary").alias("boundaries"),
        )
    )
