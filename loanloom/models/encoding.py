"""Encode an application's mixed-type columns as a fixed-length vector using feature hashing.

A numeric column adds its value to the slot of the term ``name``; a text column adds 1 to the slot
of ``name=value``. Hashing needs no vocabulary, so it requires no pass over the data, and values
unseen during training need no special handling.
"""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import require_columns
from loanloom.functions.numbers import finite_or_default
from loanloom.functions.sql_text import literal, quoted
from loanloom.operators.reshape import get_numeric_columns
from loanloom.operators.skew import broadcast_if_small
from loanloom.runtime.scratch import checkpoint_df
from loanloom.schemas import BORROWER_ID_COL, LABEL_COL

FEATURES_COL = "features"


@dataclass(frozen=True)
class Encoding:
    """The input columns of a model and the number of slots they are hashed into."""

    numeric: list[str]
    text: list[str]
    n_slots: int

    @classmethod
    def of(
        cls, df: DataFrame, use_id: bool = True, n_slots: int | None = None
    ) -> "Encoding":
        """Create an encoding for all columns except the label. The slot count defaults to the column count.

        Args:
            use_id: Whether to use the application ID as a feature. Disable this for models that will
                score new borrowers.
            n_slots: Number of hash slots. More slots mean fewer collisions.
        """
        input_df = df.drop(LABEL_COL) if use_id else df.drop(LABEL_COL, BORROWER_ID_COL)
        numeric = get_numeric_columns(input_df)
        return cls(
            numeric,
            [name for name in input_df.columns if name not in numeric],
            n_slots or len(input_df.columns),
        )

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.text]

    def encode(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and the ``features`` vector. Null, NaN and infinite numbers are encoded as 0."""
        require_columns(df.columns, self.columns, "the table to encode")
        input_df = df.selectExpr(
            f"struct({', '.join(map(quoted, passthrough_cols))}) AS _carried",
            *[
                f"{finite_or_default(f'double({quoted(name)})', '0')} AS {quoted(name)}"
                for name in self.numeric
            ],
            *[f"string({quoted(name)}) AS {quoted(name)}" for name in self.text],
        )
        # Sort the columns so each slot's floating-point sum is bit-identical regardless of column order.
        hasher = FeatureHasher(
            inputCols=sorted(self.columns),
            outputCol=FEATURES_COL,
            numFeatures=self.n_slots,
        )
        return hasher.transform(input_df).select("_carried.*", FEATURES_COL)

    def terms(self, df: DataFrame) -> DataFrame:
        """Return each distinct ``term`` in ``df`` with its ``column_name``, ``slot`` and ``n_rows``."""
        # Numeric terms occur in every row, so one placeholder with a null column name represents them all.
        entries = [
            f"struct({literal(name)} AS column_name, string({quoted(name)}) AS value)"
            for name in self.text
        ]
        entries.append("struct(string(NULL) AS column_name, '' AS value)")
        names_sql = f"if(column_name IS NULL, array({', '.join(map(literal, self.numeric))}), array(column_name))"
        terms_df = (
            df.selectExpr(f"inline(array({', '.join(entries)}))")
            .filter("value IS NOT NULL")
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("n_rows"))
            .selectExpr(
                f"explode({names_sql}) AS name",
                "column_name || '=' || value AS text_term",
                "n_rows",
            )
            .selectExpr(
                "array(coalesce(text_term, name)) AS terms",
                "name AS column_name",
                "n_rows",
            )
        )
        # HashingTF uses the same hash function as FeatureHasher; SQL's hash() differs for most string lengths.
        hashed_df = HashingTF(
            inputCol="terms", outputCol=FEATURES_COL, numFeatures=self.n_slots
        ).transform(terms_df)
        slot = F.unwrap_udt(FEATURES_COL)["indices"][0]
        return hashed_df.select(
            F.col("terms")[0].alias("term"), "column_name", slot.alias("slot"), "n_rows"
        )

    def slot_map(self, df: DataFrame) -> DataFrame:
        """Return ``terms`` with ``n_terms_in_slot``, the number of terms that hash to the same slot."""
        terms_df = checkpoint_df(self.terms(df))
        counts_df = terms_df.groupBy("slot").agg(F.count("*").alias("n_terms_in_slot"))
        return terms_df.join(
            broadcast_if_small(counts_df, self.n_slots), "slot"
        ).select(*terms_df.columns, "n_terms_in_slot")

    def slot_sources(self, df: DataFrame) -> list[list[str]]:
        """Return the sorted source column names for each slot."""
        cols_by_slot = dict(
            self.terms(df)
            .groupBy("slot")
            .agg(F.sort_array(F.collect_set("column_name")))
            .collect()
        )
        return [cols_by_slot.get(slot, []) for slot in range(self.n_slots)]
