"""DuckDB SQL for the feature table and its components."""

from loanloom.operators.features import DERIVED_COLUMNS
from loanloom.schemas import APPLICATION, BORROWER_ID_COL, TARGET_COL

_DURATION = "amt_credit / nullif(amt_annuity, 0)"

_PREVIOUS_MEANS = f"""avg({_DURATION}) AS prev_mean_loan_duration, avg(amt_annuity) AS prev_mean_amt_annuity,
    avg(amt_application) AS prev_mean_amt_application, avg(amt_credit) AS prev_mean_amt_credit,
    avg(amt_goods_price) AS prev_mean_amt_goods_price, avg(days_decision) AS prev_mean_days_decision,
    avg(cnt_payment) AS prev_mean_cnt_payment"""

PAYMENT_MEANS = """avg(days_instalment) AS pay_mean_days_instalment,
    avg(days_entry_payment) AS pay_mean_days_entry_payment, avg(amt_instalment) AS pay_mean_amt_instalment,
    avg(amt_payment) AS pay_mean_amt_payment"""


def _zero_fill_sql(name: str) -> str:
    return f"if({name} IS NULL OR isnan({name}), 0, {name})"


FILLED_DERIVED_COLUMNS = ", ".join(
    f"{_zero_fill_sql(name)} AS {name}" for name in DERIVED_COLUMNS
)


def join_history_sql(applications: str, previous: str, payments: str) -> str:
    """Build a subquery adding loan duration and history means to ``applications``, without pruning or imputation."""
    return f"""(
        SELECT *, {_DURATION} AS loan_duration
        FROM {applications}
        LEFT JOIN (SELECT sk_id_curr, {_PREVIOUS_MEANS} FROM {previous} GROUP BY ALL) USING (sk_id_curr)
        LEFT JOIN (SELECT sk_id_curr, {PAYMENT_MEANS} FROM {payments} GROUP BY ALL) USING (sk_id_curr)
    )"""


_TRAIN_WITH_HISTORY = join_history_sql(
    "application_train", "previous_application", "installments_payments"
)

_INPUT_TYPES = {
    name: sql_type
    for name, sql_type in APPLICATION.columns.items()
    if name not in (BORROWER_ID_COL, TARGET_COL)
}

_CELL_LIST = ", ".join(
    f"""{{column_name: '{name}', is_numeric: {sql_type != "string"}, prunable: {name in _INPUT_TYPES},
        is_null: {name} IS NULL, number: {"NULL" if sql_type == "string" else name}::double}}"""
    for name, sql_type in {
        **_INPUT_TYPES,
        **dict.fromkeys(DERIVED_COLUMNS, "double"),
    }.items()
)


def _retained_cells_sql(max_null_percent: int) -> str:
    """Build a subquery that unpivots features to one row per application and retained column.

    Each column also gets a placeholder row with a null target, so it appears even if the table is empty.
    """
    return f"""(
        SELECT * FROM (
            SELECT target, unnest([{_CELL_LIST}], recursive := true)
            FROM (FROM {_TRAIN_WITH_HISTORY} UNION ALL BY NAME SELECT NULL AS target)
        )
        WINDOW cells AS (PARTITION BY column_name)
        QUALIFY 100 * count(target) FILTER (prunable AND is_null) OVER cells
            <= {max_null_percent} * count(target) OVER cells
    )"""


_N_RETAINED_COLUMNS = " + ".join(
    f"(10 * count({name}) >= 6 * count(*))::int" for name in _INPUT_TYPES
)

FEATURE_TABLE_JOB = f"""
SELECT sk_id_curr, target AS label, {_zero_fill_sql("amt_credit")} AS amt_credit, {_zero_fill_sql("amt_annuity")} AS amt_annuity,
    {FILLED_DERIVED_COLUMNS}, (SELECT {2 + len(DERIVED_COLUMNS)} + {_N_RETAINED_COLUMNS} FROM application_train) AS n_columns
FROM {_TRAIN_WITH_HISTORY}
"""

FEATURE_TABLE_PROFILE = f"""
SELECT column_name, is_numeric, count(target) FILTER (is_numeric AND (is_null OR isnan(number))) AS n_filled,
    count(target) FILTER (is_null AND NOT is_numeric) AS n_null,
    avg({_zero_fill_sql("number")}) FILTER (is_numeric AND target = 0) AS mean_repaid,
    avg({_zero_fill_sql("number")}) FILTER (is_numeric AND target = 1) AS mean_defaulted
FROM {_retained_cells_sql(50)}
GROUP BY ALL
"""

FEATURE_AUC_RANKING = f"""
WITH ranked AS (
    SELECT column_name, target, round({_zero_fill_sql("number")}, 6) AS score,
        rank() OVER (PARTITION BY column_name, target IS NULL ORDER BY score)
            + (count(target) OVER (PARTITION BY column_name, score) - 1) / 2 AS mid_rank
    FROM {_retained_cells_sql(40)}
    WHERE is_numeric
)
SELECT column_name,
    (sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0) AS auc,
    greatest(auc, 1 - auc) AS strength
FROM ranked
GROUP BY column_name
"""

_TEST_WITH_HISTORY = join_history_sql(
    "application_test", "previous_application", "installments_payments"
)

_DRIFT_CELL_LIST = ", ".join(
    f"""{{column_name: '{name}', number: {"NULL" if sql_type == "string" else f"round({_zero_fill_sql(name)}, 6)"}::double,
        word: {name if sql_type == "string" else "NULL"}::varchar}}"""
    for name, sql_type in {
        **_INPUT_TYPES,
        **dict.fromkeys(DERIVED_COLUMNS, "double"),
    }.items()
)

FEATURE_DRIFT_REPORT = f"""
WITH cells AS MATERIALIZED (
    SELECT is_new, unnest([{_DRIFT_CELL_LIST}], recursive := true)
    FROM (SELECT false AS is_new, * FROM {_TRAIN_WITH_HISTORY} UNION ALL SELECT true, * FROM {_TEST_WITH_HISTORY})
),
training AS (SELECT column_name, list(number ORDER BY number) AS numbers FROM cells WHERE NOT is_new GROUP BY ALL),
cuts AS (SELECT column_name, [numbers[ceil(k * len(numbers) / 10)::int] FOR k IN range(1, 10)] AS cuts FROM training),
binned AS (
    SELECT *, len([cut FOR cut IN cuts IF cut < number]) AS bin,
        bool_and(is_new) OVER (PARTITION BY column_name, word) AS unseen
    FROM cells LEFT JOIN cuts USING (column_name)
),
bins AS (
    SELECT column_name, count(*) FILTER (NOT is_new) + 0.5 AS n_old, count(*) FILTER (is_new) + 0.5 AS n_new
    FROM binned GROUP BY column_name, bin, unseen, if(unseen, NULL, word)
),
shares AS (
    SELECT column_name, n_old / sum(n_old) OVER own AS p, n_new / sum(n_new) OVER own AS q
    FROM bins WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, count(p) AS n_bins, coalesce(sum((p - q) * ln(p / q)), 0) AS psi
FROM (SELECT DISTINCT column_name FROM {_retained_cells_sql(40)}) LEFT JOIN shares USING (column_name)
GROUP BY column_name
"""

LOAN_DURATIONS = f"""
SELECT 'application_train' AS table_name, sk_id_curr AS loan_id, sk_id_curr, {_DURATION} AS loan_duration
FROM application_train
UNION ALL SELECT 'previous_application', sk_id_prev, sk_id_curr, {_DURATION} FROM previous_application
"""

PREVIOUS_APPLICATION_MEANS = f"""
SELECT sk_id_curr, count(*) AS n_previous, {_PREVIOUS_MEANS} FROM previous_application GROUP BY ALL
"""

INSTALLMENT_MEANS = f"""
SELECT sk_id_curr, count(*) AS n_payments, {PAYMENT_MEANS} FROM installments_payments GROUP BY ALL
"""

FIRST_APPLICATIONS = """
SELECT sk_id_curr, (row_number() OVER (ORDER BY sk_id_curr))::int AS row_no, target AS label, name_contract_type,
    code_gender, amt_credit, amt_annuity
FROM application_train
QUALIFY row_no <= 10000
"""
