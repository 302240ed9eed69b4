"""Score applications as they arrive on the feed, using a batch-trained model."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import require_columns
from loanloom.models.scorer import PROBABILITY_COL, Scorer, prediction
from loanloom.operators.features import compute_history_means, with_loan_duration
from loanloom.operators.lookups import LookupTable
from loanloom.runtime.scratch import cached
from loanloom.schemas import (
    APPLICATION,
    BORROWER_ID_COL,
    DOC_ID_COL,
    LINE_ID_COL,
    LoanTables,
)
from loanloom.sinks.keyed_table import KeyedTable
from loanloom.sources import feed
from loanloom.streaming.runner import FeedJob


class LiveScores(FeedJob):
    """Predicts the probability of default for each application document.

    History means are computed from the batch tables and written to a bucketed lookup table when the job is created.
    A small batch reads only the pages for its borrowers; for a large batch, only the batch side of the join is shuffled.
    """

    def __init__(
        self, spark: SparkSession, output: str, model_path: str, history: LoanTables
    ):
        super().__init__(spark, output)
        self._scorer = Scorer.load(spark, model_path)
        require_columns(
            APPLICATION.columns,
            self._scorer.application_columns,
            "the feed's application record",
        )
        self._means = LookupTable(compute_history_means(history), BORROWER_ID_COL)
        columns = {
            DOC_ID_COL: "string",
            BORROWER_ID_COL: "bigint",
            LINE_ID_COL: "bigint",
            PROBABILITY_COL: "double",
            "prediction": "int",
        }
        self._table = KeyedTable(
            spark, f"{output}/scores", columns, [DOC_ID_COL], LINE_ID_COL
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            feed.documents(batch_df, APPLICATION, self._scorer.application_columns)
        ) as applications_df:
            features_df = with_loan_duration(applications_df).join(
                self._means.rows_for(applications_df), BORROWER_ID_COL, "left"
            )
            scores_df = self._scorer.score(
                features_df, DOC_ID_COL, BORROWER_ID_COL, LINE_ID_COL
            )
            self._table.upsert(scores_df.select("*", prediction()), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop(DOC_ID_COL)
