"""DuckDB SQL for the table profiles."""

from loanloom.schemas import RECORD_TYPES

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{record.table}' AS table_name, '{name}' AS column_name, {position} AS place, count(*) AS n_rows,
        count(*) - count({name}) AS n_null,
        count(*) FILTER ({f"isnan({name})" if sql_type == "double" else "false"}) AS n_nan FROM {record.table}"""
    for record in RECORD_TYPES
    for position, (name, sql_type) in enumerate(record.columns.items())
)

NULL_PROFILE = f"""
SELECT table_name, column_name, n_rows, n_null, n_nan, n_null / nullif(n_rows, 0) AS null_ratio
FROM ({_COLUMN_COUNTS})
"""

PRUNE_SPARSE_COLUMNS = f"""
WITH decided AS (
    SELECT limit_percent, table_name, if(column_name = 'target', 'label', column_name) AS column_name, place,
        n_null / greatest(n_rows, 1) AS null_ratio,
        100 * n_null <= limit_percent * n_rows OR column_name IN ('sk_id_curr', 'sk_id_prev', 'target') AS kept
    FROM (SELECT *, unnest([40, 50]) AS limit_percent FROM ({_COLUMN_COUNTS}))
    WHERE table_name <> 'installments_payments'
)
SELECT limit_percent, table_name, column_name, null_ratio, kept,
    if(kept, row_number() OVER (PARTITION BY limit_percent, table_name, kept ORDER BY place), NULL)::int AS ordinal
FROM decided
"""

LABEL_BALANCE_INDEX = """
SELECT table_name, target AS label, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share,
    (row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, target) - 1)::int AS label_index
FROM (
    SELECT 'application_train' AS table_name, target FROM application_train
    UNION ALL SELECT 'application_test', target FROM application_test
)
GROUP BY table_name, target
"""

HISTORY_COVERAGE = """
SELECT target IS NOT NULL AS has_application, n_previous IS NOT NULL AS has_previous,
    n_payments IS NOT NULL AS has_payments, count(*) AS n_borrowers,
    coalesce(sum(n_previous), 0)::bigint AS n_previous_rows, coalesce(sum(n_payments), 0)::bigint AS n_payment_rows,
    count(*) FILTER (target = 1) AS n_defaults
FROM application_train
FULL JOIN (SELECT sk_id_curr, count(*) AS n_previous FROM previous_application GROUP BY ALL) USING (sk_id_curr)
FULL JOIN (SELECT sk_id_curr, count(*) AS n_payments FROM installments_payments GROUP BY ALL) USING (sk_id_curr)
GROUP BY ALL
"""

INSTALLMENT_KEY_COLLISIONS = """
SELECT sk_id_prev || '-' || num_instalment_version || '-' || num_instalment_number AS doc_id, count(*) AS n_rows,
    count(DISTINCT payment) AS n_distinct_rows, sum(amt_payment) FILTER (NOT isnan(amt_payment)) AS total_paid
FROM installments_payments AS payment
WHERE doc_id IS NOT NULL
GROUP BY doc_id
HAVING count(*) > 1
"""
