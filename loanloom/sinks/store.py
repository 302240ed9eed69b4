"""Document store with one keyed Parquet table per collection, at ``<root>/<database>/<collection>``."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError, require_columns
from loanloom.functions.json_members import json_type, decode_json_string
from loanloom.operators.reshape import union_with_source
from loanloom.runtime.filesystem import StoragePath
from loanloom.schemas import (
    BORROWER_ID_COL,
    COLLECTION_COL,
    DOC_ID_COL,
    EXTRA_FIELDS_COL,
    LINE_ID_COL,
    RECORD_TYPES,
    RecordType,
)
from loanloom.sinks.keyed_table import BATCH_ID_COL, KeyedTable

DEFAULT_DATABASE = "credit"

Conditions = Mapping[str, object]

# Feed documents have a line ID; backfilled documents have a source row count.
_LINEAGE_COLUMNS = {LINE_ID_COL: "bigint", "n_source_rows": "bigint"}
# Fields a sender added outside the record type's schema, as a map of field name to raw JSON.
_EXTRA_COLUMN = {EXTRA_FIELDS_COL: "map<string, string>"}
# Any feed line supersedes a backfilled document, and a later backfill supersedes an earlier one.
_VERSION_EXPR = f"coalesce({LINE_ID_COL}, {BATCH_ID_COL} - {2**63 - 1})"


def _build_equality_filter(conditions: Conditions) -> Column | None:
    predicates = [
        F.col(name).eqNullSafe(F.lit(value)) for name, value in conditions.items()
    ]
    return reduce(operator.and_, predicates) if predicates else None


class Collection(KeyedTable):
    """The documents of one record type, keyed by ``doc_id``."""

    def __init__(self, spark: SparkSession, path: str, record_type: RecordType):
        columns = {
            DOC_ID_COL: "string",
            **_LINEAGE_COLUMNS,
            **record_type.columns,
            **_EXTRA_COLUMN,
        }
        super().__init__(spark, path, columns, [DOC_ID_COL], _VERSION_EXPR)
        self.record = record_type

    def _as_stored(self, rows: DataFrame, batch_id: int) -> DataFrame:
        missing_cols = {
            name: F.lit(None)
            for name in (*_LINEAGE_COLUMNS, EXTRA_FIELDS_COL)
            if name not in rows.columns
        }
        return super()._as_stored(rows.withColumns(missing_cols), batch_id)

    def find(self, conditions: Conditions | None = None) -> DataFrame:
        """Return the current documents whose fields equal the given values. Field names are case-insensitive."""
        filters = {name.lower(): value for name, value in (conditions or {}).items()}
        require_columns(self.columns, filters, self.record.collection)
        key_filters = {
            name: filters.pop(name)
            for name in (DOC_ID_COL, *self.record.key)
            if name in filters
        }
        return self.read(
            _build_equality_filter(filters), _build_equality_filter(key_filters)
        )

    def find_one(self, conditions: Conditions | None = None) -> Row | None:
        """Return the matching document with the lowest key, or ``None`` if nothing matches."""
        return self.find(conditions).orderBy(*self.record.key).first()

    def count(self, conditions: Conditions | None = None) -> int:
        return self.find(conditions).count()

    def distinct(self, field: str) -> DataFrame:
        """Return the distinct non-null values of a field across the current documents."""
        require_columns(self.columns, [field.lower()], self.record.collection)
        return (
            self.read()
            .select(field.lower())
            .filter(F.col(field.lower()).isNotNull())
            .distinct()
        )


def list_databases(spark: SparkSession, root: str) -> list[str]:
    """List the store's databases: the subdirectories of ``root`` that contain a collection."""
    return [
        name
        for name in StoragePath(spark, root).subfolders()
        if Database(spark, root, name).collection_names()
    ]


class Database:
    """A named group of up to three collections, one per record type."""

    def __init__(self, spark: SparkSession, root: str, name: str = DEFAULT_DATABASE):
        self.spark = spark
        self.path = f"{root}/{name}"
        self._collections = {
            record_type.collection: Collection(
                spark, f"{self.path}/{record_type.collection}", record_type
            )
            for record_type in RECORD_TYPES
        }

    def __getitem__(self, name: str) -> Collection:
        if name not in self._collections:
            raise LoanloomError(
                f"unknown collection {name!r}; expected one of {sorted(self._collections)}"
            )
        return self._collections[name]

    def collection_names(self) -> list[str]:
        """List the collections that exist in storage."""
        return [
            name
            for name in StoragePath(self.spark, self.path).subfolders()
            if name in self._collections
        ]

    def existing(self, name: str) -> Collection:
        """Return a stored collection. Raise if it is missing, so a mistyped path is not read as empty."""
        if name not in self.collection_names():
            raise LoanloomError(f"there is no collection {name!r} in {self.path}")
        return self[name]

    def summary(self) -> DataFrame:
        """Return one row per document across all collections, with its lineage, borrower ID and ``amount``."""
        summary_cols = (DOC_ID_COL, *_LINEAGE_COLUMNS, BORROWER_ID_COL)
        collection_dfs = {
            name: collection.read().selectExpr(
                *summary_cols, f"{collection.record.amount} AS amount"
            )
            for name, collection in self._collections.items()
        }
        return union_with_source(collection_dfs, COLLECTION_COL)

    def extra_fields(self) -> DataFrame:
        """Return one row per document and non-schema field, with ``json_type``, ``value_text`` and ``value_json``."""
        fields = F.explode(EXTRA_FIELDS_COL).alias("field_name", "value_json")
        collection_dfs = {
            name: self[name].read().select(DOC_ID_COL, LINE_ID_COL, fields)
            for name in self._collections
        }
        value_json = F.col("value_json")
        value_type = json_type(value_json)
        value_text = F.when(
            value_type == "string", decode_json_string(value_json)
        ).when(value_type == "boolean", value_json)
        return union_with_source(collection_dfs, COLLECTION_COL).select(
            COLLECTION_COL,
            DOC_ID_COL,
            "field_name",
            LINE_ID_COL,
            value_type.alias("json_type"),
            value_text.alias("value_text"),
            value_json,
        )

    def overview(self, column: str, value: object) -> DataFrame:
        """Return ``n_documents``, ``n_matching`` (``column == value``) and ``example_doc_id`` per stored collection."""

        def summarize_collection(collection: Collection) -> DataFrame:
            is_match = (
                F.col(column) == value if column in collection.columns else F.lit(False)
            )
            return collection.read().agg(
                F.count("*").alias("n_documents"),
                F.count_if(is_match).alias("n_matching"),
                F.min(DOC_ID_COL).alias("example_doc_id"),
            )

        names = self.collection_names()
        if not names:
            raise LoanloomError(f"there are no collections in {self.path}")
        return union_with_source(
            {name: summarize_collection(self[name]) for name in names}, COLLECTION_COL
        )
