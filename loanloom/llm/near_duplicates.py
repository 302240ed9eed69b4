"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.components import connected_components
from loanloom.llm.copies import DistinctTexts
from loanloom.llm.metric_join import similarity_self_join
from loanloom.llm.shingles import find_candidate_components, build_shingle_sets
from loanloom.llm.tables import (
    RESULT_COLUMN,
    ROW_KEY,
    join_results,
    join_lookup,
    settled,
    anti_join_on_row_key,
)

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75


def _summarize_links_by_text(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``first_id``, ``n_shingles``, component ``root`` and, if available, ``n_links`` per distinct text."""
    roots = connected_components(links.select("doc_id", "linked_to")).toDF(
        "doc_id", "root"
    )
    summary = shingle_sets.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
    if "n_links" in links.columns:
        summary = summary.join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
    return summary.withColumnRenamed("doc_id", "first_id")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``text_hash``, ``n_rows`` (its row count in ``docs``),
    ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Each document is represented by its distinct shingles of ``shingle_words`` words; a shorter document forms
    a single shingle. Text is split on ASCII whitespace and only A-Z are lowercased. Two documents are linked if
    their Jaccard similarity is at least ``similarity_percent``. There are no false negatives; shingles are
    compared by 63-bit hash.

    ``count_links`` adds ``n_links``, the number of documents linked to each one. In a large cluster of loosely
    similar documents this requires an all-pairs comparison, which computing only the components avoids.

    Null texts and texts without words are never linked. Rows with a null id are excluded. Rows sharing an id
    count as one document, using the text with the highest hash if they differ. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < similarity_percent <= 100:
        raise LoanloomError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    corpus = DistinctTexts.of(docs)
    shingle_sets = build_shingle_sets(corpus, shingle_words, similarity_percent)
    candidates = find_candidate_components(shingle_sets).join(
        corpus.documents.select("doc_id", "n_copies"), "doc_id"
    )
    links = settled(
        similarity_self_join(
            shingle_sets.filter("n_rarest > 0").join(candidates, "doc_id"),
            similarity_percent,
            count_links,
        ),
        "links",
    )
    columns = [
        *ROW_KEY,
        "n_rows",
        "n_shingles",
        "if(n_shingles > 0, coalesce(root, first_id), doc_id) AS component_id",
    ]
    if count_links:
        columns.append(
            "if(n_shingles > 0, coalesce(n_links, 0) + n_copies - 1, 0) AS n_links"
        )
    return join_lookup(
        corpus.documents,
        settled(_summarize_links_by_text(shingle_sets, links), "text-groups"),
        ["first_id"],
    ).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one unchanged row with the smallest id per cluster, plus any rows excluded from clustering."""
    clusters = group_near_duplicates(docs, shingle_words, similarity_percent)
    unique_docs = anti_join_on_row_key(
        docs, clusters.filter("component_id != doc_id OR n_rows > 1")
    )
    duplicate_keys = clusters.filter("component_id = doc_id AND n_rows > 1").select(
        *ROW_KEY
    )
    if duplicate_keys.count() == 0:
        return unique_docs
    return unique_docs.unionAll(
        join_results(docs, duplicate_keys, "inner")
        .dropDuplicates([RESULT_COLUMN])
        .drop(RESULT_COLUMN)
    )
