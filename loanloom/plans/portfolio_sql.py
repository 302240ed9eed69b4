"""DuckDB SQL for the portfolio reports."""

from loanloom.schemas import APPLICATION

CATEGORY_LIST = ", ".join(
    f"{{column_name: '{name}', category: {name}}}"
    for name, sql_type in APPLICATION.columns.items()
    if sql_type == "string"
)

CREDIT_SHARE_BY_ORGANIZATION = """
WITH named AS (
    SELECT amt_credit,
        if(organization_type IS NULL OR round(sum(amt_credit) OVER (PARTITION BY organization_type), 2) < 2000000,
            'Other', organization_type) AS slice
    FROM application_train
    WHERE name_contract_type = 'Cash loans' AND flag_own_realty = 'Y' AND NOT isnan(amt_credit)
)
SELECT slice, count(*) AS n_applications, sum(amt_credit) AS total_credit,
    sum(amt_credit) / nullif(sum(sum(amt_credit)) OVER (), 0) AS share
FROM named
GROUP BY slice
"""

CREDIT_PIVOT_BY_CONTRACT = """
SELECT occupation_type,
    sum(credit) FILTER (name_contract_type = 'Cash loans') AS cash_loans,
    sum(credit) FILTER (name_contract_type = 'Revolving loans') AS revolving_loans,
    sum(credit) FILTER (coalesce(name_contract_type, '') NOT IN ('Cash loans', 'Revolving loans')) AS other_loans
FROM (SELECT *, if(isnan(amt_credit), NULL, amt_credit) AS credit FROM application_train)
GROUP BY occupation_type
"""

DEFAULT_RATE_BY_CATEGORY = f"""
SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_defaults,
    avg(target) AS default_rate, count(*) / (SELECT count(*) FROM application_train) AS share,
    if(category IS NULL, NULL,
        row_number() OVER (PARTITION BY column_name, category IS NULL ORDER BY count(*) DESC, category) - 1
    ) AS frequency_index
FROM (SELECT target, unnest([{CATEGORY_LIST}], recursive := true) FROM application_train)
GROUP BY column_name, category
"""

DEFAULT_RATE_BY_LATENESS = """
WITH lateness AS (
    SELECT sk_id_curr, ceil(10 * count(*) FILTER (days_entry_payment > days_instalment) / count(*)) AS tenths
    FROM installments_payments
    WHERE days_instalment IS NOT NULL AND days_entry_payment IS NOT NULL
    GROUP BY sk_id_curr
)
SELECT coalesce(tenths, -1)::int AS late_tenths, count(*) AS n_applications,
    count(*) FILTER (target = 1) AS n_defaults, avg(target) AS default_rate
FROM application_train LEFT JOIN lateness USING (sk_id_curr)
GROUP BY late_tenths
"""

REPAYMENT_BY_CONTRACT_TYPE = """
SELECT loan.sk_id_prev IS NOT NULL AS loan_known, name_contract_type, count(DISTINCT payment.sk_id_prev) AS n_loans,
    count(*) AS n_payments, count(*) FILTER (days_entry_payment IS NULL) AS n_unpaid,
    count(*) FILTER (days_entry_payment > days_instalment) AS n_late,
    avg(days_entry_payment::bigint - days_instalment) FILTER (days_entry_payment > days_instalment) AS mean_days_late,
    coalesce(sum(amt_payment) FILTER (NOT isnan(amt_payment)), 0) AS total_paid
FROM installments_payments AS payment LEFT JOIN previous_application AS loan ON payment.sk_id_prev = loan.sk_id_prev
GROUP BY ALL
"""
