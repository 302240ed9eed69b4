"""Track document changes using only native Spark streaming aggregations, without Python UDFs.

Aggregations cannot retract rows, so ``build_document_changelog`` emits weight 1 for each new document
version and -1 for the version it replaces, and downstream counts and sums are weighted. All operators
keep their state in the state store: a batch looks up only its own keys, regardless of the size of the
history or the distribution of IDs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.exact_means import WEIGHT_COL
from loanloom.schemas import COLLECTION_COL, DOC_ID_COL, LINE_ID_COL
from loanloom.sources import feed

KEY = (COLLECTION_COL, DOC_ID_COL)


def extract_document_versions(
    parsed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return valid lines as ``collection``, ``doc_id`` and a ``version`` struct of ``line_id`` and ``columns``."""
    fields_sql = ", ".join(f"{feed.field(name)} AS {name}" for name in columns)
    return feed.filter_valid_lines(parsed_df).selectExpr(
        *KEY, f"struct({LINE_ID_COL}, {fields_sql}) AS version"
    )


def track_key_updates(versions_df: DataFrame) -> DataFrame:
    """In update mode, emit each key in a batch with its ``before`` and ``after`` versions and batch count ``n_batches``.

    A null version emits its key without changing the document. The first aggregation combines hot keys map-side and
    emits one row per key and batch, but not the previous version. The second therefore counts those rows, and the
    third keeps the latest odd- and even-numbered versions, which are the last two. All three share one shuffle.
    """
    latest_version = F.max("version").alias("version")
    numbered_df = (
        versions_df.groupBy(*KEY)
        .agg(latest_version)
        .groupBy(*KEY)
        .agg(latest_version, F.count("*").alias("n_batches"))
    )
    last_two_versions_df = numbered_df.groupBy(*KEY).agg(
        F.expr("max(if(n_batches % 2 = 1, version, NULL)) AS odd"),
        F.expr("max(if(n_batches % 2 = 0, version, NULL)) AS even"),
        F.max("n_batches").alias("n_batches"),
    )
    return last_two_versions_df.selectExpr(
        *KEY,
        "if(n_batches % 2 = 1, even, odd) AS before",
        "if(n_batches % 2 = 1, odd, even) AS after",
        "n_batches",
    )


def to_changelog(updates_df: DataFrame) -> DataFrame:
    """Flatten the output of ``track_key_updates`` into added (``weight`` 1) and retracted (``weight`` -1) versions."""
    return (
        updates_df.filter(f"NOT before.{LINE_ID_COL} <=> after.{LINE_ID_COL}")
        .selectExpr(*KEY, f"stack(2, 1, after, -1, before) AS ({WEIGHT_COL}, version)")
        .filter("version IS NOT NULL")
        .select(*KEY, WEIGHT_COL, "version.*")
    )


def build_document_changelog(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a changelog stream of ``collection``, ``doc_id``, ``weight``, ``line_id`` and the typed ``columns``.

    A line that is not newer than its key's current document is ignored, so out-of-order and duplicate
    lines are safe.
    """
    return to_changelog(
        track_key_updates(extract_document_versions(parsed_df, columns))
    )
