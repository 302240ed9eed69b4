"""Track orphaned loans and payments, whose parent record is missing from both the feed and the batch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql_text import literal
from loanloom.operators.exact_means import WEIGHT_COL
from loanloom.operators.lookups import LookupTable, WantedIds
from loanloom.operators.reshape import union_all, union_with_source
from loanloom.operators.skew import SkewedRows, can_broadcast
from loanloom.runtime.scratch import checkpoint_df
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    COLLECTION_COL,
    DOC_ID_COL,
    INSTALLMENT,
    LINE_ID_COL,
    LOAN_ID_COL,
    PREVIOUS,
)
from loanloom.sinks.keyed_table import KeyedTable
from loanloom.sources import feed
from loanloom.streaming.incremental import (
    to_changelog,
    extract_document_versions,
    track_key_updates,
)
from loanloom.streaming.runner import StatefulJob

PARENT_ID = "parent_id"

_PARENT_TYPES = {PREVIOUS: APPLICATION, INSTALLMENT: PREVIOUS}
# The join key for a parent is the child collection plus the child's foreign key.
_PARENT_KEY = [COLLECTION_COL, PARENT_ID]
_CHILD_COLUMNS = {
    COLLECTION_COL: "string",
    DOC_ID_COL: "string",
    LINE_ID_COL: "bigint",
    PARENT_ID: "bigint",
}
# Every batch rebuilds the broadcast through the driver, so only small broadcasts pay off.
_MAX_BROADCAST_PARENTS = 50_000


def _build_parent_id_sql(prefix: str = "") -> str:
    return feed.build_collection_case_sql(
        {child: prefix + parent.key[0] for child, parent in _PARENT_TYPES.items()}
    )


def _select_parent_keys(updates_df: DataFrame) -> DataFrame:
    """Return the parent join keys of updates that have a document and belong to a parent collection."""
    child_collection_sql = feed.build_collection_case_sql(
        {parent: literal(child.collection) for child, parent in _PARENT_TYPES.items()}
    )
    parent_id_sql = feed.build_collection_case_sql(
        {parent: f"after.{parent.key[0]}" for parent in _PARENT_TYPES.values()}
    )
    return updates_df.selectExpr(
        f"{child_collection_sql} AS {COLLECTION_COL}", f"{parent_id_sql} AS {PARENT_ID}"
    ).dropna()


def _join_parents(
    children_df: DataFrame, parents_df: DataFrame, max_parents: int, how: str
) -> DataFrame:
    if max_parents <= _MAX_BROADCAST_PARENTS and can_broadcast(max_parents):
        return children_df.join(F.broadcast(parents_df), _PARENT_KEY, how)
    # Spark underestimates the size of a batch and would broadcast it without the merge hint.
    return SkewedRows.detect(children_df, _PARENT_KEY).join(
        parents_df.hint("merge"), how
    )


class OrphanTracker(StatefulJob):
    """Records each loan and payment document that arrives without its parent.

    An entry is cleared when the parent arrives or a newer line supersedes the document. Parents are never
    deleted, so a cleared line never becomes an orphan again.

    Feed parents are looked up in the state store, and batch-table parents in a bucketed table written when the
    job is created. The orphan table itself is read only for new parents that earlier children referenced.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        applications: DataFrame,
        previous: DataFrame,
    ):
        columns = {**_CHILD_COLUMNS, "cleared": "boolean"}
        key_cols = [COLLECTION_COL, DOC_ID_COL, LINE_ID_COL]
        table = KeyedTable(
            spark,
            f"{output}/orphans",
            columns,
            key_cols,
            "cleared",
            deleted="cleared",
            sorted_by=PARENT_ID,
        )
        super().__init__(spark, output, table)
        parent_ids = {
            PREVIOUS.collection: applications.selectExpr(
                f"bigint({BORROWER_ID_COL}) AS {PARENT_ID}"
            ),
            INSTALLMENT.collection: previous.selectExpr(
                f"bigint({LOAN_ID_COL}) AS {PARENT_ID}"
            ),
        }
        self._batch_parents = LookupTable(
            union_with_source(parent_ids, COLLECTION_COL), PARENT_ID
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        """Track key updates, adding a null version for each line's parent key to probe the state store for that parent."""
        parent_collection_sql = feed.build_collection_case_sql(
            {
                child: literal(parent.collection)
                for child, parent in _PARENT_TYPES.items()
            }
        )
        stack_sql = f"stack(2, {COLLECTION_COL}, {DOC_ID_COL}, version, {parent_collection_sql}, string({_build_parent_id_sql('version.')}), NULL)"
        versions_df = extract_document_versions(
            feed.parse_lines(lines_df), [BORROWER_ID_COL, LOAN_ID_COL]
        )
        return track_key_updates(
            versions_df.selectExpr(
                f"{stack_sql} AS ({COLLECTION_COL}, {DOC_ID_COL}, version)"
            ).dropna(subset=DOC_ID_COL)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint to truncate the lineage. Caching would keep the stateful operators in the plan: self-joins
        # would rerun them, and every task would report all their metrics to the driver.
        updates_df = checkpoint_df(batch_df)
        # Each key can match up to two parents: one from the feed and one from the batch tables.
        entries = [self._changed_without_parent(updates_df, 2 * updates_df.count())]
        late_parents_df = _select_parent_keys(
            updates_df.filter("before IS NULL AND n_batches > 1")
        )
        late_parent_ids = WantedIds.of(late_parents_df, PARENT_ID)
        if late_parent_ids.count:
            orphans_df = (
                self.table.history().filter("NOT cleared").select(*_CHILD_COLUMNS)
            )
            orphans_df = (
                late_parent_ids.rows_in(orphans_df)
                if late_parent_ids.listed
                else orphans_df
            )
            resolved_df = _join_parents(
                orphans_df,
                late_parents_df,
                len(_PARENT_TYPES) * late_parent_ids.count,
                "left_semi",
            )
            entries.append(resolved_df.withColumn("cleared", F.lit(True)))
        self.table.upsert(union_all(entries), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("cleared")

    def _changed_without_parent(
        self, updates_df: DataFrame, max_parents: int
    ) -> DataFrame:
        """Return the orphaned versions added or retracted in this batch, marking retractions as ``cleared``."""
        changelog_df = to_changelog(updates_df).filter(
            F.col(COLLECTION_COL) != APPLICATION.collection
        )
        children_df = changelog_df.withColumn(
            PARENT_ID, F.expr(_build_parent_id_sql())
        ).selectExpr(*_CHILD_COLUMNS, f"{WEIGHT_COL} < 0 AS cleared")
        parents_df = union_all(
            [_select_parent_keys(updates_df), self._batch_parents.rows_for(children_df)]
        )
        return _join_parents(children_df, parents_df, max_parents, "left_anti")
