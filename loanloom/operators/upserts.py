"""Deduplicate rows by key and upsert documents into batch tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.sql_text import quoted
from loanloom.operators.reshape import get_string_columns, union_all
from loanloom.operators.skew import SkewedRows, broadcast_if_small, can_broadcast
from loanloom.schemas import DOC_ID_COL, LINE_ID_COL, RecordType


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_sql: str
) -> DataFrame:
    """Return the full row with the highest value of the SQL expression ``version_sql`` for each key.

    Numeric rows use hash aggregation. String columns would force a sort-based aggregation, so they use
    Spark's window group limit instead, which is twice as fast. Both run before and after the shuffle,
    so a hot key shuffles only one row per task, and both allow column pruning.
    """
    if get_string_columns(df.drop(*key_cols)):
        window = Window.partitionBy(*key_cols).orderBy(F.expr(version_sql).desc())
        return (
            df.withColumn("_place", F.row_number().over(window))
            .filter("_place = 1")
            .drop("_place")
        )
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        *[F.expr(f"max_by({name}, {version_sql}) AS {name}") for name in value_cols]
    )
    return latest_df.selectExpr(*map(quoted, df.columns))


def get_latest_matching(
    df: DataFrame, key_cols: Sequence[str], version_sql: str, condition: Column
) -> DataFrame:
    """Return the rows of ``get_latest_per_key`` that satisfy ``condition``.

    The condition is pushed down to the scan, so only the key and version of non-matching rows are shuffled.
    """
    matching_df = get_latest_per_key(df.filter(condition), key_cols, version_sql)
    max_versions_df = df.groupBy(
        *[F.col(name).alias(f"_{name}") for name in key_cols]
    ).agg(F.expr(f"max({version_sql}) AS _version"))
    key_conditions = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_cols]
    return matching_df.join(
        max_versions_df,
        [*key_conditions, F.expr(f"{version_sql} >= _version")],
        "left_semi",
    )


def build_document_id(record_type: RecordType) -> Column:
    """Build ``doc_id`` from the key columns as decimal strings separated by ``-``; null if any key column is null."""
    return F.expr(
        " || '-' || ".join(f"string({name})" for name in record_type.key)
    ).alias(DOC_ID_COL)


def table_to_documents(table: DataFrame, record_type: RecordType) -> DataFrame:
    """Deduplicate a batch table to one full row per key, adding ``doc_id`` and the key's ``n_source_rows``."""
    valid_df = table.dropna(subset=list(record_type.key)).select(*record_type.columns)
    if record_type.unique:
        return valid_df.select(
            build_document_id(record_type), "*", F.expr("1L AS n_source_rows")
        )
    # Select by row hash so that deduplication is deterministic across runs.
    value_cols = [name for name in record_type.columns if name not in record_type.key]
    row_hash = F.xxhash64(*value_cols, *[F.isnull(name) for name in value_cols])
    return (
        valid_df.withColumn("choice", row_hash)
        .groupBy(*record_type.key)
        .agg(
            *[F.max_by(name, "choice").alias(name) for name in value_cols],
            F.count("*").alias("n_source_rows"),
        )
        .select(build_document_id(record_type), "*")
    )


def find_duplicate_keys(table: DataFrame, record_type: RecordType) -> DataFrame:
    """Return ``doc_id``, ``n_rows``, ``n_distinct_rows`` and the ``total`` amount for each duplicate key."""
    row_counts_df = (
        table.dropna(subset=list(record_type.key))
        .groupBy(*table.columns)
        .agg(F.count("*").alias("n_copies"))
    )
    return (
        row_counts_df.groupBy(*record_type.key)
        .agg(
            F.expr("sum(n_copies) AS n_rows"),
            F.expr("count(*) AS n_distinct_rows"),
            F.expr(f"sum(nanvl({record_type.amount}, NULL) * n_copies) AS total"),
        )
        .filter("n_rows > 1")
        .select(build_document_id(record_type), "n_rows", "n_distinct_rows", "total")
    )


class TableUpsert:
    """Upsert documents into a batch table: each replaces all rows with its key, or is inserted if none match.

    Rows with a null key column never match and are retained. ``documents`` must be unique by key
    and should be materialized because it is read several times.
    """

    def __init__(self, table: DataFrame, documents: DataFrame, record_type: RecordType):
        self._key = list(record_type.key)
        self._columns = table.columns
        self.documents = documents
        n_documents = documents.count()
        self._n_documents = n_documents
        needs_skew_detection = not record_type.unique and not can_broadcast(n_documents)
        self._table = (
            SkewedRows.detect(table, self._key)
            if needs_skew_detection
            else SkewedRows(table, self._key)
        )

    def _matched(self, how: str) -> DataFrame:
        keys_df = broadcast_if_small(
            self.documents.select(self._key), self._n_documents
        )
        return self._table.join(keys_df, how).selectExpr(*map(quoted, self._columns))

    def replaced_rows(self) -> DataFrame:
        """Return the existing rows that the documents replace."""
        return self._matched("left_semi")

    def rows(self) -> DataFrame:
        """Return the merged table with its original columns."""
        return union_all([self._matched("left_anti"), self.documents]).selectExpr(
            *map(quoted, self._columns)
        )

    def audited_rows(self) -> DataFrame:
        """Return the merged table with each document's ``line_id`` and ``n_replaced`` (null and 0 for retained rows).

        A single left join tags each row with the document that replaces it. The retained rows and the replacement
        counts both read all columns from that join, so Spark reuses the exchange and shuffles the table only once.
        """
        columns = list(map(quoted, self._columns))
        line_ids_df = broadcast_if_small(
            self.documents.select(*self._key, LINE_ID_COL), self._n_documents
        )
        joined_df = self._table.join(line_ids_df, "left")
        # A broadcast join has no shuffle to reuse, so it is cheaper for the counts to read only the key columns.
        first_non_null = F.coalesce(*(F.col(name).cast("string") for name in columns))
        count_input = F.lit(1) if can_broadcast(self._n_documents) else first_non_null
        counts_df = joined_df.groupBy(F.col(LINE_ID_COL).alias("_replacer")).agg(
            F.count(count_input).alias("n_replaced")
        )
        documents = self.documents.join(
            counts_df, F.col(LINE_ID_COL).eqNullSafe(F.col("_replacer")), "left"
        )
        merged_df = union_all(
            [joined_df.filter(F.col(LINE_ID_COL).isNull()), documents]
        )
        return merged_df.selectExpr(
            *columns, LINE_ID_COL, "coalesce(n_replaced, 0) AS n_replaced"
        )
