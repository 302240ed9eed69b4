"""Exact deduplication, so that each distinct text is searched once no matter how many documents share it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.tables import (
    is_broadcastable,
    select_keyed_texts,
    join_lookup,
    settled,
)


@dataclass(frozen=True)
class DistinctTexts:
    """The distinct texts of a corpus.

    ``documents`` has one row per id: ``doc_id``, its ``n_rows``, ``text_hash``, ``n_bytes``, the smallest id with the
    same text (``first_id``) and the number of ids sharing that text (``n_copies``). ``texts`` has the ``doc_id`` and
    ``text`` of each ``first_id``, and ``n_bytes`` is the total size of those texts.

    Rows with a null id are dropped. If an id has several different texts, the one with the largest hash is kept.
    Fully identical input rows remain duplicated in ``texts``.
    """

    documents: DataFrame
    texts: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs_df: DataFrame) -> "DistinctTexts":
        keyed_df = select_keyed_texts(docs_df).filter("doc_id IS NOT NULL")
        fingerprint_expr = "struct(text_hash, octet_length(text) AS n_bytes, xxhash64(1, text) AS check) AS text"
        grouped_by_id = keyed_df.selectExpr("doc_id", fingerprint_expr).groupBy(
            "doc_id"
        )
        fingerprints_df = grouped_by_id.agg(
            F.max("text").alias("text"), F.count("*").alias("n_rows")
        )
        fingerprints_df = settled(
            fingerprints_df.select("doc_id", "text.*", "n_rows"), "text-hashes"
        )
        dedup_keys = ["text_hash", "check", "n_bytes"]
        text_counts_df = fingerprints_df.groupBy(*dedup_keys).agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
        )
        metadata_df = join_lookup(
            fingerprints_df,
            settled(text_counts_df.filter("n_copies > 1"), "copied-texts"),
            dedup_keys,
            "left",
        )
        metadata_df = metadata_df.withColumn(
            "first_id", F.coalesce("first_id", "doc_id")
        ).fillna(1, "n_copies")
        metadata_df = settled(metadata_df.drop("check"), "documents")

        is_canonical = F.col("doc_id") == F.col("first_id")
        # Anti-join only on ids that have rows to drop, so that shuffling the texts can usually be avoided.
        exclusions_df = metadata_df.filter(
            ~is_canonical | (F.col("n_rows") > 1)
        ).select(
            F.col("doc_id").alias("id"),
            F.when(is_canonical, F.col("text_hash")).alias("wanted"),
        )
        exclusions_df = (
            F.broadcast(exclusions_df)
            if is_broadcastable(exclusions_df)
            else exclusions_df
        )
        texts_df = keyed_df.join(
            exclusions_df,
            F.expr("doc_id = id AND NOT text_hash <=> wanted"),
            "left_anti",
        )
        n_bytes = metadata_df.filter(is_canonical).agg(F.sum("n_bytes")).first()[0] or 0
        return cls(metadata_df, texts_df.select("doc_id", "text"), n_bytes)
