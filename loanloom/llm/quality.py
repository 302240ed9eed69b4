"""Quality filtering with a bounded false rejection rate, using only DataFrame operations.

The rules share a sequence of strictness levels defined before any labels are read. For each stratum, a level
is certified if the exact binomial (Clopper-Pearson) upper bound on its rejection rate for documents labelled
good is within the limit. This follows "Learn then Test" (Angelopoulos et al., 2021): the error probability is
split across strata with a Bonferroni correction, and each stratum's levels are tested in fixed sequence, from
lenient to strict. The guarantee then holds for all certified levels simultaneously, and the one with the
highest accuracy on the labelled documents is selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.tables import (
    select_keyed_texts,
    join_lookup,
    settled,
    anti_join_on_row_key,
)
from loanloom.llm.text_signals import count_signals

N_LEVELS = 24
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document when the ratio of two ``count_signals`` counts exceeds the active level's cutoff."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return the cutoff for each level, decreasing geometrically from ``lenient`` to ``strict``."""
        return [
            self.lenient * (self.strict / self.lenient) ** (level / (N_LEVELS - 1))
            for level in range(N_LEVELS)
        ]

    def levels_passed(self) -> Column:
        ratio = F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))
        return F.size(F.filter(F.lit(self.cutoffs()), lambda cutoff: ratio <= cutoff))


QUALITY_RULES = (
    QualityRule("symbols_per_word", "n_symbols", "n_words", lenient=1.0, strict=0.02),
    QualityRule("capital_share", "n_capitals", "word_chars", lenient=0.8, strict=0.1),
    QualityRule(
        "duplicate_line_share", "n_dup_lines", "n_lines", lenient=0.8, strict=0.25
    ),
    QualityRule(
        "characters_per_word", "word_chars", "n_words", lenient=60.0, strict=12.0
    ),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """Upper bound on the false rejection rate of every stratum, which holds with probability ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise LoanloomError(
                "the false rejection rate and the confidence must lie between 0 and 1"
            )


def tolerated_rejections(groups: DataFrame, rate: float, error: float) -> DataFrame:
    """For each ``n_good``, return the largest ``tolerated`` such that P(Binomial(n_good, rate) <= tolerated) <= error.

    With at most that many rejections, the exact upper confidence bound does not exceed ``rate``. No row is
    returned if even zero rejections would exceed it. Terms beyond 12 standard deviations are omitted because
    they are negligible at double precision.
    """
    n, k = F.col("n_good"), F.col("k")
    half_width = 12 * F.sqrt(n * rate * (1 - rate)) + 60
    k_values = F.sequence(
        F.greatest(F.floor(n * rate - half_width), F.lit(0)),
        F.least(F.ceil(n * rate + half_width), n),
    )
    log_pmf_ratio = F.when(
        k > 0, F.log((n - k + 1) / k * (rate / (1 - rate)))
    ).otherwise(0.0)
    partition_window = Window.partitionBy("n_good")
    cumulative_window = partition_window.orderBy("k")
    return (
        groups.select("n_good")
        .distinct()
        .withColumn("k", F.explode(k_values))
        .withColumn("log_mass", F.sum(log_pmf_ratio).over(cumulative_window))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(partition_window))
        )
        .withColumn(
            "p_value",
            F.sum("mass").over(cumulative_window)
            / F.sum("mass").over(partition_window),
        )
        .filter(F.col("p_value") <= error)
        .groupBy("n_good")
        .agg(F.max("k").alias("tolerated"))
    )


def compute_quality_metrics(
    docs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return each row's key, ``stratum``, counts, ``base_failed`` and ``rejected_from`` (first failing level)."""
    counts = count_signals(
        select_keyed_texts(
            docs,
            F.coalesce(docs[stratum_col].cast("string"), F.lit("")).alias("stratum"),
        )
    )
    n_words = F.col("n_words")
    return counts.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            "rejected_from": F.array_min(
                F.array(F.lit(N_LEVELS), *(rule.levels_passed() for rule in rules))
            ),
        }
    )


def _holdout_counts(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count good and bad labelled documents that pass the base rules, by ``stratum`` and ``rejected_from``."""
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.bool_or(F.col("quality").cast("int") > 0).alias("is_good"))
    )
    return (
        metrics.filter("NOT base_failed")
        .groupBy("doc_id")
        .agg(
            F.min("stratum").alias("stratum"),
            F.min("rejected_from").alias("rejected_from"),
        )
        .join(doc_labels, "doc_id")
        .groupBy("stratum", "rejected_from")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return the selected ``level``, rule cutoffs and supporting counts for each labelled ``stratum``.

    ``labels`` (``doc_id``, ``quality`` 1 or 0) must be a random holdout of the documents in ``metrics``. Null
    labels are ignored. Each document counts once, as good if any of its labels is positive. Strata with too few
    good labels to certify a level are ``pooled``, and the bound applies to the pool as a whole. Strata with no
    certified level are omitted. Accuracy ties are broken in favour of the most lenient level.
    """
    holdout = settled(_holdout_counts(metrics, labels), "holdout")
    error = (1 - bound.confidence) / max(
        holdout.select("stratum").distinct().count(), 1
    )
    min_good_labels = math.log(error) / math.log(1 - bound.false_rejection)
    is_pooled = F.sum("good").over(Window.partitionBy("stratum")) < min_good_labels
    holdout = holdout.withColumn("pooled", is_pooled).withColumn(
        "group", F.expr("if(pooled, '', stratum)")
    )
    group_cols = ["pooled", "group"]
    level_counts = (
        holdout.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(N_LEVELS - 1)))
        )
        .groupBy(*group_cols, "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.expr("sum(if(rejected_from <= level, good, 0))").alias("good_rejected"),
            F.expr("sum(if(rejected_from <= level, bad, 0))").alias("bad_rejected"),
        )
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.col("good_rejected") - F.col("bad_rejected"), "level"
    )
    # Rejections increase monotonically with level, so the certified levels are those before the first failed test.
    best_levels = (
        level_counts.join(
            tolerated_rejections(level_counts, bound.false_rejection, error), "n_good"
        )
        .filter("good_rejected <= tolerated")
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .withColumns(
            {rule.name: F.lit(rule.cutoffs())[F.col("level")] for rule in rules}
        )
    )
    return (
        holdout.select("stratum", *group_cols)
        .distinct()
        .join(best_levels, group_cols)
        .drop("group", "place")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Return the ``compute_quality_metrics`` columns, the stratum's ``level`` and a ``kept`` flag for each row.

    Two base rules always apply: a document needs at least 10 words, with at most 20% of them in repeated
    n-grams. The false rejection bound covers only documents that pass these rules. Strata with no certified
    level (for example, when ``labels`` is empty) use only the base rules.

    Null text is treated as empty and fails the base rules. A null stratum is treated as an empty string. Each
    row is evaluated on its own text, even if its id is null or duplicated. Other columns are ignored.
    """
    metrics = settled(compute_quality_metrics(docs, stratum_col, rules), "text-signals")
    levels = settled(
        calibrate_cutoffs(metrics, labels, bound, rules).select("stratum", "level"),
        "quality-levels",
    )
    passes_cutoffs = F.col("level").isNull() | (F.col("level") < F.col("rejected_from"))
    with_levels = join_lookup(metrics, levels, ["stratum"], "left")
    return with_levels.select(
        *metrics.columns,
        "level",
        (~F.col("base_failed") & passes_cutoffs).alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Drop rows whose id and text match a row rejected by ``evaluate_quality``, leaving the rest unchanged."""
    return anti_join_on_row_key(
        docs,
        evaluate_quality(docs, labels, stratum_col, bound, rules).filter("NOT kept"),
    )
