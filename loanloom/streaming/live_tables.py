"""Dashboard counts, payment means and model features that follow the feed's current documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.breakdowns import with_share
from loanloom.operators.exact_means import BAND_COL, WEIGHT_COL, ExactMeans
from loanloom.operators.features import REQUIRED_COLUMNS, PAYMENT_MEANS
from loanloom.operators.running_features import (
    FEATURE_MEANS,
    compute_feature_sums,
    build_features_from_means,
)
from loanloom.schemas import APPLICATION, BORROWER_ID_COL, INSTALLMENT, TARGET_COL
from loanloom.sinks.keyed_table import KeyedTable
from loanloom.sources import feed
from loanloom.streaming.incremental import build_document_changelog
from loanloom.streaming.runner import StatefulJob


class DashboardCounts(StatefulJob):
    """Counts applications and defaults by gender and contract type; an updated application moves to its new group."""

    _GROUP = {"code_gender": "string", "name_contract_type": "string"}

    def __init__(self, spark: SparkSession, output: str):
        columns = {**self._GROUP, "n_applications": "bigint", "n_defaults": "bigint"}
        table = KeyedTable(
            spark,
            f"{output}/dashboard_counts",
            columns,
            [*self._GROUP],
            deleted="n_applications = 0",
        )
        super().__init__(spark, output, table)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        columns = [*self._GROUP, TARGET_COL]
        changelog_df = build_document_changelog(
            feed.parse_lines_by_type(APPLICATION, lines_df, columns), columns
        )
        return changelog_df.groupBy(*self._GROUP).agg(
            F.sum(WEIGHT_COL).alias("n_applications"),
            F.expr(f"sum(if({TARGET_COL} = 1, {WEIGHT_COL}, 0))").alias("n_defaults"),
        )

    def read(self) -> DataFrame:
        return with_share(self.table.read(), "n_applications")


class PaymentMeans(StatefulJob):
    """Each borrower's four payment means over their current instalment documents.

    They are stored by band of magnitude, which is one row for a borrower without absurd amounts.
    """

    _MEANS = ExactMeans(BORROWER_ID_COL, "n_installments", tuple(PAYMENT_MEANS))

    def __init__(self, spark: SparkSession, output: str):
        table = KeyedTable(
            spark,
            f"{output}/payment_means",
            self._MEANS.band_columns,
            [BORROWER_ID_COL, BAND_COL],
        )
        super().__init__(spark, output, table)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        columns = REQUIRED_COLUMNS[INSTALLMENT]
        changelog_df = build_document_changelog(
            feed.parse_lines_by_type(INSTALLMENT, lines_df, columns), columns
        ).dropna(subset=BORROWER_ID_COL)
        measure_exprs = [
            f"{column} AS {name}" for name, column in PAYMENT_MEANS.items()
        ]
        weighted_df = changelog_df.selectExpr(
            BORROWER_ID_COL,
            WEIGHT_COL,
            f"true AS {self._MEANS.counted}",
            *measure_exprs,
        )
        return self._MEANS.band_means(self._MEANS.sums(weighted_df))

    def read(self) -> DataFrame:
        return self._MEANS.means(self.table.read())


class LiveFeatures(StatefulJob):
    """Maintains the label, loan duration and history means of every application, using only feed data."""

    def __init__(self, spark: SparkSession, output: str):
        table = KeyedTable(
            spark,
            f"{output}/live_features",
            FEATURE_MEANS.band_columns,
            [BORROWER_ID_COL, BAND_COL],
        )
        super().__init__(spark, output, table)

    def transform(self, lines_df: DataFrame) -> DataFrame:
        columns = sorted(
            {name for names in REQUIRED_COLUMNS.values() for name in names}
        )
        sums_df = compute_feature_sums(
            build_document_changelog(feed.parse_lines(lines_df, columns), columns)
        )
        # An application always updates band 0, so that row can stay in the state store until the application arrives.
        return FEATURE_MEANS.band_means(
            sums_df.filter(f"{BAND_COL} != 0 OR {FEATURE_MEANS.counted} > 0")
        )

    def read(self) -> DataFrame:
        return build_features_from_means(self.table.read())
