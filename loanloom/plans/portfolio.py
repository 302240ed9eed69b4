"""Portfolio reports on credit, defaults and repayment by category."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.breakdowns import (
    compute_category_default_rates,
    pivot_amounts,
    aggregate_pie_slices,
)
from loanloom.operators.features import rename_target_to_label
from loanloom.operators.history import (
    compute_lateness_default_rates,
    aggregate_repayments,
)
from loanloom.operators.reshape import get_string_columns
from loanloom.schemas import APPLICATION, INSTALLMENT, PREVIOUS
from loanloom.sources.tables import read_table

MIN_SLICE_AMOUNT = 2_000_000
CONTRACT_COLUMNS = {"Cash loans": "cash_loans", "Revolving loans": "revolving_loans"}


def credit_share_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate homeowners' cash loans by organization type for a pie chart, grouping small slices as "Other"."""
    applications = read_table(spark, data_dir, APPLICATION.table)
    segment = applications.filter(
        "name_contract_type = 'Cash loans' AND flag_own_realty = 'Y'"
    )
    slices = aggregate_pie_slices(
        segment, "organization_type", "amt_credit", MIN_SLICE_AMOUNT
    )
    return slices.withColumnsRenamed(
        {"n_rows": "n_applications", "total": "total_credit"}
    )


def credit_pivot_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total credit per occupation by contract type for a grouped bar chart."""
    applications = read_table(spark, data_dir, APPLICATION.table)
    return pivot_amounts(
        applications,
        "occupation_type",
        "name_contract_type",
        "amt_credit",
        CONTRACT_COLUMNS,
        rest="other_loans",
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share, frequency rank and default rate for each value of every string column."""
    applications = rename_target_to_label(
        read_table(spark, data_dir, APPLICATION.table)
    )
    return compute_category_default_rates(
        applications, get_string_columns(applications)
    )


def default_rate_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates, binned by each applicant's historical late payment ratio."""
    return compute_lateness_default_rates(
        read_table(spark, data_dir, APPLICATION.table),
        read_table(spark, data_dir, INSTALLMENT.table),
    )


def repayment_by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment lateness and amounts paid by the loan's contract type."""
    previous = read_table(spark, data_dir, PREVIOUS.table)
    return aggregate_repayments(
        previous, read_table(spark, data_dir, INSTALLMENT.table), "name_contract_type"
    )
