"""Reports that combine applications, previous loans and payments.

Payments are always pre-aggregated to one row per borrower or loan to avoid hot keys in joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.reshape import union_all
from loanloom.schemas import BORROWER_ID_COL, LOAN_ID_COL, TARGET_COL, LoanTables

_DAYS_LATE = "bigint(days_entry_payment) - days_instalment"


def _build_sum_exprs(*columns: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def compute_history_coverage(tables: LoanTables) -> DataFrame:
    """Count borrowers, history rows and defaults, grouped by which of the three tables contain the borrower."""
    occurrences_df = union_all(
        [
            tables.applications.selectExpr(
                BORROWER_ID_COL,
                "1 AS n_applications",
                f"int({TARGET_COL} = 1) AS n_defaults",
            ),
            tables.previous.selectExpr(BORROWER_ID_COL, "1 AS n_previous_rows"),
            tables.payments.selectExpr(BORROWER_ID_COL, "1 AS n_payment_rows"),
        ]
    )
    count_cols = ("n_previous_rows", "n_payment_rows", "n_defaults")
    return (
        occurrences_df.groupBy(BORROWER_ID_COL)
        .agg(*_build_sum_exprs("n_applications", *count_cols))
        .groupBy(
            F.expr("n_applications > 0 AS has_application"),
            F.expr("n_previous_rows > 0 AS has_previous"),
            F.expr("n_payment_rows > 0 AS has_payments"),
        )
        .agg(F.expr("count(*) AS n_borrowers"), *_build_sum_exprs(*count_cols))
    )


def aggregate_repayments(
    previous_df: DataFrame, payments_df: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate lateness and amounts paid by a loan column. ``loan_known`` is false for unmatched payments."""
    loan_totals_df = payments_df.groupBy(LOAN_ID_COL).agg(
        F.expr("count(*) AS n_payments"),
        F.expr("count_if(days_entry_payment IS NULL) AS n_unpaid"),
        F.expr(f"count_if({_DAYS_LATE} > 0) AS n_late"),
        F.expr(f"sum(greatest({_DAYS_LATE}, 0)) AS days_late"),
        F.expr("sum(nanvl(amt_payment, NULL)) AS total_paid"),
    )
    loans_df = previous_df.select(LOAN_ID_COL, group_col, F.lit(True).alias("matched"))
    return (
        loan_totals_df.join(loans_df, LOAN_ID_COL, "left")
        .groupBy(F.expr("matched IS NOT NULL AS loan_known"), group_col)
        .agg(
            F.expr("count(*) AS n_loans"),
            *_build_sum_exprs("n_payments", "n_unpaid", "n_late"),
            F.expr("try_divide(sum(days_late), sum(n_late)) AS mean_days_late"),
            *_build_sum_exprs("total_paid"),
        )
    )


def compute_lateness_default_rates(
    applications_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Compute default rates by the share of dated payments made late, in tenths rounded up (-1 if none are dated)."""
    lateness_df = (
        payments_df.selectExpr(BORROWER_ID_COL, f"{_DAYS_LATE} AS days_late")
        .filter("days_late IS NOT NULL")
        .groupBy(BORROWER_ID_COL)
        .agg(
            F.expr(
                "int((10 * count_if(days_late > 0) + count(*) - 1) DIV count(*)) AS late_tenths"
            )
        )
    )
    return (
        applications_df.join(lateness_df, BORROWER_ID_COL, "left")
        .groupBy(F.expr("coalesce(late_tenths, -1) AS late_tenths"))
        .agg(
            F.expr("count(*) AS n_applications"),
            F.expr(f"count_if({TARGET_COL} = 1) AS n_defaults"),
        )
        .withColumn("default_rate", F.expr("n_defaults / n_applications"))
    )
