"""SQL equivalents of the jobs in `document_writes`."""

from docvec.plans.common_sql import HEX_ID, id_bytes, parse_iso_time, is_valid_vector

_ACCEPTED = f"""
given AS (
    SELECT DISTINCT ON (request_id) request_id, requested_at, op, {id_bytes("doc_id")} AS id,
        text, {parse_iso_time("created")} AS created, embedding, flux_task_id,
        coalesce(list_contains(field_names, 'text'), false) AS has_text,
        coalesce(list_contains(field_names, 'created'), false) AS has_created,
        coalesce(list_contains(field_names, 'embedding'), false) AS has_embedding,
        coalesce(list_contains(field_names, 'flux_task_id'), false) AS has_link
    FROM document_requests
),
accepted AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS turn FROM given
    WHERE id IS NOT NULL AND NOT (has_text AND text IS NULL)
        AND NOT (has_created AND created IS NULL)
        AND NOT (has_embedding AND embedding IS NOT NULL AND NOT {is_valid_vector("embedding")})
)"""

INSERTED_DOCUMENTS = f"""
WITH {_ACCEPTED}
SELECT {HEX_ID} AS id, request_id,
    if(has_text, text, '') AS text,
    if(has_created, created, requested_at) AS created,
    if(has_embedding, embedding, NULL) AS embedding,
    if(has_link, flux_task_id, NULL) AS flux_task_id
FROM accepted
WHERE op = 'insert' AND id NOT IN (SELECT id FROM raw_inputs)
QUALIFY turn = min(turn) OVER (PARTITION BY id)
"""

PATCHED_STORE = f"""
WITH {_ACCEPTED},
patches AS (
    SELECT id, count(*) AS patches,
        arg_max(text, turn) FILTER (has_text) AS new_text,
        arg_max(created, turn) FILTER (has_created) AS new_created,
        arg_max([embedding], turn) FILTER (has_embedding) AS new_embedding,
        arg_max([flux_task_id], turn) FILTER (has_link) AS new_link
    FROM accepted
    WHERE op = 'update' AND (has_text OR has_created OR has_embedding OR has_link)
    GROUP BY id
)
SELECT {HEX_ID} AS id,
    coalesce(new_text, text) AS text,
    coalesce(new_created, created) AS created,
    coalesce(new_embedding, [embedding])[1] AS embedding,
    coalesce(new_link, [flux_task_id])[1] AS flux_task_id,
    coalesce(patches, 0) AS patches
FROM raw_inputs LEFT JOIN patches USING (id)
"""

STORE_AFTER_DELETES = f"""
SELECT {HEX_ID} AS id, text, created, embedding, flux_task_id FROM raw_inputs
ANTI JOIN (SELECT {id_bytes("doc_id")} AS id FROM document_requests WHERE op = 'delete') USING (id)
"""
