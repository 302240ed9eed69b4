"""Evaluation and ensembling of the three external agency risk scores supplied with each application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numbers import round_half_up, nan_to_null
from loanloom.operators import roc, voting
from loanloom.operators.features import rename_target_to_label
from loanloom.schemas import APPLICATION, BORROWER_ID_COL, LABEL_COL
from loanloom.sources.tables import read_table

AGENCY_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
SEGMENT_COLUMNS = ("code_gender", "name_contract_type")


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_target_to_label(read_table(spark, data_dir, APPLICATION.table))


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact area under the ROC curve of each score."""
    return roc.auc_per_column(_read_applications(spark, data_dir), AGENCY_SCORES)


def score_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each score's AUC from a ROC curve downsampled to about 1,000 points."""
    return roc.binned_auc(_read_applications(spark, data_dir), AGENCY_SCORES)


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and AUC, classifying scores above 0.5 as defaults."""
    return roc.compute_auc_at_threshold(
        _read_applications(spark, data_dir), AGENCY_SCORES
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of each score for threshold selection."""
    return roc.compute_roc_points(
        roc.unpivot_scores(_read_applications(spark, data_dir), AGENCY_SCORES),
        [roc.SCORE_NAME_COL],
    )


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's AUC for every combination of gender and contract type."""
    scored_df = roc.unpivot_scores(
        _read_applications(spark, data_dir), AGENCY_SCORES, SEGMENT_COLUMNS
    )
    return roc.compute_exact_auc(scored_df, [roc.SCORE_NAME_COL, *SEGMENT_COLUMNS])


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gains table with the default rate and cumulative capture rate per decile of the mean score."""
    mean_score = round_half_up(
        sum(map(F.col, AGENCY_SCORES)) / len(AGENCY_SCORES), voting.VOTE_DECIMALS
    )
    scored_df = _read_applications(spark, data_dir).withColumn(
        roc.SCORE_COL, mean_score
    )
    return roc.build_gains_table(
        scored_df, BORROWER_ID_COL, n_bands=10
    ).withColumnRenamed("band", "decile")


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's ensemble score for each of the four standard weightings."""
    votes_df = voting.with_votes(_read_applications(spark, data_dir), AGENCY_SCORES)
    unpivoted_df = votes_df.unpivot(
        [BORROWER_ID_COL, LABEL_COL],
        list(voting.WEIGHTINGS),
        "weighting",
        "probability",
    )
    return unpivoted_df.select(BORROWER_ID_COL, "weighting", LABEL_COL, "probability")


def ensemble_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ensemble AUC for each of the four standard weightings."""
    auc_df = voting.compute_vote_auc(
        _read_applications(spark, data_dir),
        AGENCY_SCORES,
        list(voting.WEIGHTINGS.values()),
    )
    weighting_name = F.lit(list(voting.WEIGHTINGS))[F.col("candidate")]
    return auc_df.select(weighting_name.alias("weighting"), "n_pos", "n_neg", "auc")


def ensemble_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC for all 66 weight combinations in steps of 0.1, and flag the best."""
    weight_exprs = [
        f"parts[{position}] AS tenths_{position + 1}"
        for position in range(len(AGENCY_SCORES))
    ]
    auc_df = voting.search_weights(
        _read_applications(spark, data_dir), AGENCY_SCORES, steps=10
    )
    return auc_df.selectExpr(*weight_exprs, "auc", "is_best")


def positional_score_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the three scores into separate DataFrames and join them by row position, ordered by borrower ID."""
    applications = _read_applications(spark, data_dir)
    scores = [
        nan_to_null(name).alias(f"score_{index}")
        for index, name in enumerate(AGENCY_SCORES, 1)
    ]
    score_dfs = [applications.select(BORROWER_ID_COL, score) for score in scores[:-1]]
    return voting.join_by_position(
        [*score_dfs, applications.select(BORROWER_ID_COL, scores[-1], LABEL_COL)],
        BORROWER_ID_COL,
    )
