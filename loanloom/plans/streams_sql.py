"""DuckDB SQL for the expected output of the streaming jobs after the entire feed is processed."""

from loanloom.plans.features_sql import (
    FILLED_DERIVED_COLUMNS,
    PAYMENT_MEANS,
    join_history_sql,
)
from loanloom.plans.feed_sql import WITH_FEED
from loanloom.schemas import RECORD_TYPES

STREAM_INGEST_JOB = f"{WITH_FEED} SELECT * FROM all_documents"

STREAM_QUARANTINE = f"""{WITH_FEED}
SELECT line_id,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (doc ->> '$.type') IN ('application', 'prev_application', 'installment') THEN 'missing_key'
        ELSE 'unknown_type'
    END AS reason,
    line_text
FROM parsed ANTI JOIN valid_lines USING (line_id)
"""

STREAM_MINUTE_COUNTS = f"""{WITH_FEED}
SELECT date_trunc('minute', make_timestamp(epoch_us(sent_at))) AS minute_start, count(*) AS n_received,
    count(*) FILTER (collection = 'application') AS n_application,
    count(*) FILTER (collection = 'prev_application') AS n_prev_application,
    count(*) FILTER (collection = 'installment') AS n_installment,
    count(*) FILTER (collection IS NULL) AS n_invalid
FROM feed_lines LEFT JOIN valid_lines USING (line_id)
WHERE sent_at IS NOT NULL
GROUP BY minute_start
"""

_NON_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT * FROM (
        SELECT collection, count(*) AS n_lines, {", ".join(f"count({name}) AS {name}" for name in record.columns)}
        FROM {record.collection}_lines GROUP BY collection
    ) UNPIVOT (n_filled FOR column_name IN ({", ".join(record.columns)}))"""
    for record in RECORD_TYPES
)

STREAM_NULL_PROFILE = f"""{WITH_FEED}
SELECT collection, column_name, n_lines, n_lines - n_filled AS n_null, n_null / n_lines AS null_ratio,
    10 * n_null > 4 * n_lines AS too_sparse
FROM ({_NON_NULL_COUNTS})
"""

STREAM_DASHBOARD_COUNTS = f"""{WITH_FEED}
SELECT code_gender, name_contract_type, count(*) AS n_applications, count(*) FILTER (target = 1) AS n_defaults,
    count(*) / sum(count(*)) OVER () AS share
FROM application_documents
GROUP BY code_gender, name_contract_type
"""

STREAM_PAYMENT_MEANS = f"""{WITH_FEED}
SELECT sk_id_curr, count(*) AS n_installments, {PAYMENT_MEANS}
FROM installment_documents
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
"""

STREAM_FEATURE_TABLE = f"""{WITH_FEED}
SELECT sk_id_curr, coalesce(target, 0) AS label, {FILLED_DERIVED_COLUMNS}
FROM {join_history_sql("application_documents", "prev_application_documents", "installment_documents")}
"""

STREAM_OVERWRITE_AUDIT = f"""{WITH_FEED}
SELECT collection, doc_id, len(amounts) AS n_lines,
    len([place FOR place IN range(1, len(amounts)) IF amounts[place] IS DISTINCT FROM amounts[place + 1]]) AS n_changes,
    amounts[1] AS first_amount, amounts[-1] AS last_amount
FROM (SELECT collection, doc_id, list(amount ORDER BY line_id) AS amounts FROM valid_lines GROUP BY ALL)
WHERE len(amounts) > 1
"""

STREAM_ORPHAN_DOCUMENTS = f"""{WITH_FEED}
SELECT collection, doc_id, line_id, sk_id_curr AS parent_id
FROM prev_application_documents
ANTI JOIN (SELECT sk_id_curr FROM application_documents UNION SELECT sk_id_curr FROM application_train)
    USING (sk_id_curr)
UNION ALL
SELECT collection, doc_id, line_id, sk_id_prev
FROM installment_documents
ANTI JOIN (SELECT sk_id_prev FROM prev_application_documents UNION SELECT sk_id_prev FROM previous_application)
    USING (sk_id_prev)
"""
