"""SQL reference implementations of the `document_reads` jobs."""

from docvec.plans.common_sql import HEX_ID, id_bytes, format_iso_time

_COLUMNS = "['id', 'text', 'created', 'embedding', 'flux_task_id']"

FETCHED_DOCUMENTS = f"""
WITH gets AS (
    SELECT DISTINCT request_id, {id_bytes("doc_id")} AS wanted,
        if(list_has_any(field_names, {_COLUMNS}), field_names, {_COLUMNS}) AS shown
    FROM document_requests WHERE op = 'get'
)
SELECT request_id,
    CASE WHEN wanted IS NULL THEN 'invalid' WHEN id IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome,
    if(list_contains(shown, 'id'), {HEX_ID}, NULL) AS id,
    if(list_contains(shown, 'text'), text, NULL) AS text,
    if(list_contains(shown, 'created'), created, NULL) AS created,
    if(list_contains(shown, 'embedding'), embedding, NULL) AS embedding,
    if(list_contains(shown, 'flux_task_id'), flux_task_id, NULL) AS flux_task_id
FROM gets LEFT JOIN raw_inputs ON id = wanted
"""

LATEST_DOCUMENTS_IN_PERIOD = f"""
SELECT row_number() OVER (ORDER BY created DESC, id) - 20 AS position, {HEX_ID} AS id, text
FROM raw_inputs
WHERE created >= '2025-03-10' AND created < '2025-03-31' AND flux_task_id != ''
QUALIFY position BETWEEN 1 AND 100
"""

PAGED_STORE = f"""
SELECT {HEX_ID} AS id, created,
    row_number() OVER (ORDER BY text, created DESC, id) AS position,
    (position - 1) // 10000 + 1 AS page
FROM raw_inputs
"""

DOCUMENTS_OF_FAILED_TASKS = f"""
SELECT {HEX_ID} AS id, text, created, flux_task_id FROM raw_inputs
WHERE flux_task_id IN (SELECT id FROM flux_tasks WHERE status = 'failed')
"""

EXPORTED_DOCUMENTS = f"""
SELECT {HEX_ID} AS id, text, {format_iso_time("created")} AS created, embedding, flux_task_id
FROM raw_inputs
"""
