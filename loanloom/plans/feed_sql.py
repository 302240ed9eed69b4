"""DuckDB SQL for inferring the feed schema and merging the feed into the batch tables."""

from loanloom.plans.features_sql import FILLED_DERIVED_COLUMNS, join_history_sql
from loanloom.schemas import RECORD_TYPES, RecordType

_JSON_TYPES = {
    "int": "('BIGINT', 'UBIGINT')",
    "bigint": "('BIGINT', 'UBIGINT')",
    "hugeint": "('BIGINT', 'UBIGINT')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "string": "('VARCHAR')",
}


def _extract_field_sql(name: str, sql_type: str) -> str:
    path = f"'$.data.{name.upper()}'"
    return f"if(json_type(doc, {path}) IN {_JSON_TYPES[sql_type]}, try_cast(doc ->> {path} AS {sql_type}), NULL)"


def _build_record_ctes(record: RecordType) -> str:
    return f"""
    {record.collection}_lines AS (
        SELECT line_id, '{record.collection}' AS collection,
            {" || '-' || ".join(f"{_extract_field_sql(name, 'hugeint')}::varchar" for name in record.key)} AS doc_id,
            {", ".join(f"{_extract_field_sql(name, sql_type)} AS {name}" for name, sql_type in record.columns.items())}
        FROM parsed
        WHERE (doc ->> '$.type') = '{record.collection}' AND doc_id IS NOT NULL
    ),
    {record.collection}_documents AS (
        SELECT * FROM {record.collection}_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY doc_id)
    )"""


_VALID_LINES = " UNION ALL ".join(
    f"SELECT collection, doc_id, line_id, sk_id_curr, {record.amount} AS amount FROM {record.collection}_lines"
    for record in RECORD_TYPES
)

# Defines ``parsed``, ``<collection>_lines``, ``<collection>_documents``, ``valid_lines`` and ``all_documents``.
WITH_FEED = f"""
WITH parsed AS (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS doc FROM feed_lines),
{",".join(map(_build_record_ctes, RECORD_TYPES))},
valid_lines AS ({_VALID_LINES}),
all_documents AS (SELECT * FROM valid_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY collection, doc_id))
"""

FEED_INFER_SCHEMA = f"""{WITH_FEED},
fields AS (
    SELECT collection, line_id, unnest(json_keys(doc, '$.data')) AS field_name,
        nullif(unnest(json_type(doc, '$.data.*')), 'NULL') AS kind
    FROM valid_lines JOIN parsed USING (line_id)
)
SELECT collection, field_name,
    CASE
        WHEN bool_and(kind IN {_JSON_TYPES["bigint"]}) THEN 'bigint'
        WHEN bool_and(kind IN {_JSON_TYPES["double"]}) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        ELSE 'string'
    END AS inferred_type,
    count(*) AS n_present, count(kind) AS n_values, min(line_id) AS first_line_id
FROM fields
GROUP BY collection, field_name
"""

_OUTPUT_COLUMNS = "target, name_contract_type, code_gender, amt_credit, amt_annuity, organization_type"

MERGE_APPLICATION_UPDATES = f"""{WITH_FEED}
SELECT sk_id_curr, if(sk_id_curr IN (SELECT sk_id_curr FROM application_train), 'replaced', 'inserted') AS origin,
    line_id, {_OUTPUT_COLUMNS}
FROM application_documents
UNION ALL
SELECT sk_id_curr, 'kept', NULL, {_OUTPUT_COLUMNS} FROM application_train ANTI JOIN application_documents USING (sk_id_curr)
"""

_PAYMENT_KEY = "sk_id_prev, num_instalment_version, num_instalment_number"

MERGE_INSTALLMENT_UPDATES = f"""{WITH_FEED}
SELECT *, NULL::bigint AS line_id, 0::bigint AS n_replaced
FROM installments_payments ANTI JOIN installment_documents USING ({_PAYMENT_KEY})
UNION ALL BY NAME
SELECT * EXCLUDE (collection, doc_id, n_rows), coalesce(n_rows, 0) AS n_replaced
FROM installment_documents
LEFT JOIN (SELECT {_PAYMENT_KEY}, count(*) AS n_rows FROM installments_payments GROUP BY ALL) USING ({_PAYMENT_KEY})
"""


def _build_merge_cte(record: RecordType) -> str:
    columns = ", ".join(record.columns)
    documents_cte = f"{record.collection}_documents"
    return f"""merged_{record.collection} AS (
        SELECT {columns} FROM {record.table} ANTI JOIN {documents_cte} USING ({", ".join(record.key)})
        UNION ALL SELECT {columns} FROM {documents_cte}
    )"""


_REPLACED_BORROWERS = " UNION ".join(
    f"SELECT sk_id_curr FROM {record.table} SEMI JOIN {record.collection}_documents USING ({', '.join(record.key)})"
    for record in RECORD_TYPES
)

REFRESH_FEATURE_TABLE = f"""{WITH_FEED}, {", ".join(map(_build_merge_cte, RECORD_TYPES))}
SELECT sk_id_curr,
    coalesce(sk_id_curr IN (SELECT sk_id_curr FROM all_documents UNION {_REPLACED_BORROWERS}), false) AS touched,
    coalesce(target, 0) AS label, {FILLED_DERIVED_COLUMNS}
FROM {join_history_sql("merged_application", "merged_prev_application", "merged_installment")}
"""
