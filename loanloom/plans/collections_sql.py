"""DuckDB reference SQL for the document collection queries."""

from loanloom.plans.feed_sql import WITH_FEED
from loanloom.plans.portfolio_sql import CATEGORY_LIST

_FIELDS = "* EXCLUDE (collection, doc_id, line_id)"

COLLECTION_OVERVIEW = f"""{WITH_FEED}
SELECT 'application' AS collection, count(*) AS n_documents,
    count(*) FILTER (name_contract_type = 'Revolving loans') AS n_revolving, min(doc_id) AS example_doc_id
FROM application_documents
UNION ALL
SELECT 'prev_application', count(*), count(*) FILTER (name_contract_type = 'Revolving loans'), min(doc_id)
FROM prev_application_documents
UNION ALL
SELECT 'installment', count(*), 0, min(doc_id) FROM installment_documents
"""

DASHBOARD_GENDER_SHARE = f"""{WITH_FEED}
SELECT gender, count(doc_id) AS n_applications, count(doc_id) / nullif(sum(count(doc_id)) OVER (), 0) AS share
FROM (VALUES ('M', 'Male'), ('F', 'Female')) AS captions(code_gender, gender)
LEFT JOIN application_documents USING (code_gender)
GROUP BY gender
"""

COLLECTION_DISTINCT_VALUES = f"""{WITH_FEED}
SELECT DISTINCT column_name, category
FROM (SELECT unnest([{CATEGORY_LIST}], recursive := true) FROM application_documents)
WHERE category IS NOT NULL
"""

FIND_REVOLVING_LOANS = f"""{WITH_FEED}
SELECT {_FIELDS}, line_id FROM application_documents WHERE name_contract_type = 'Revolving loans'
"""

SCAN_INSTALLMENT_COLLECTION = (
    f"{WITH_FEED} SELECT doc_id, line_id, {_FIELDS} FROM installment_documents"
)

SCAN_PREVIOUS_COLLECTION = (
    f"{WITH_FEED} SELECT doc_id, line_id, {_FIELDS} FROM prev_application_documents"
)
