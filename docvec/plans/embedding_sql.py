"""SQL equivalents of the jobs in `embedding`."""

from docvec.plans.common_sql import (
    HEX_ID,
    IS_READY,
    MESSAGE_STATES,
    id_bytes,
    json_member,
    is_valid_vector,
)

_REPLIES = "(SELECT text, embedding AS reply FROM text_vectors)"

# The `worked` CTE adds an outcome to each row of `items`, which needs `payload_ref` and `turn`.
PROCESSED_ITEMS = f"""
named AS (
    SELECT *, {json_member("payload_ref", "repository")} AS repository,
        {json_member("payload_ref", "id")} AS ref_id
    FROM items
),
joined AS (
    SELECT named.*, id, embedding, reply FROM named
    LEFT JOIN raw_inputs ON id = if(repository = 'corpus_raw_inputs', {id_bytes("ref_id")}, NULL)
    LEFT JOIN {_REPLIES} USING (text)
),
worked AS (
    SELECT *,
        CASE WHEN coalesce(repository, '') = '' OR coalesce(ref_id, '') = '' THEN 'bad_payload'
            WHEN repository != 'corpus_raw_inputs' THEN 'unknown_repository'
            WHEN id IS NULL THEN 'not_found'
            WHEN embedding IS NOT NULL THEN 'already_present'
            WHEN NOT {is_valid_vector("reply")} THEN 'no_vector'
            WHEN turn > min(turn) OVER (PARTITION BY id) THEN 'already_present'
            ELSE 'embedded' END AS outcome,
        if(outcome IN ('embedded', 'already_present'), 'completed', 'failed') AS task_status
    FROM joined
)"""

DRAINED_MESSAGES = f"""
WITH {MESSAGE_STATES},
items AS (
    SELECT message_id, task_id, envelope['payload_ref'] AS payload_ref, place AS turn FROM states
    WHERE envelope['hook'] = 'raw_input_embedder' AND {IS_READY}
),
{PROCESSED_ITEMS}
SELECT message_id, task_id, outcome, task_status, if(outcome = 'embedded', reply, NULL) AS embedding
FROM worked
"""

FINISHED_OPEN_TASKS = f"""
WITH items AS (
    SELECT id AS task_id, payload_ref, attempts, row_number() OVER (ORDER BY created_at, id) AS turn
    FROM flux_tasks WHERE hook = 'raw_input_embedder' AND status NOT IN ('completed', 'failed')
),
{PROCESSED_ITEMS}
SELECT task_id, {HEX_ID} AS doc_id, outcome, task_status AS status, attempts + 1 AS attempts
FROM worked
"""

PENDING_DOCUMENTS = f"""
SELECT {HEX_ID} AS id, text, created, flux_task_id FROM raw_inputs WHERE embedding IS NULL
"""

BACKFILLED_VECTORS = f"""
SELECT {HEX_ID} AS id,
    CASE WHEN embedding IS NOT NULL THEN 'already_present' WHEN reply IS NULL THEN 'no_vector'
        WHEN {is_valid_vector("reply")} THEN 'embedded' ELSE 'discarded' END AS outcome,
    if(outcome = 'embedded', reply, embedding) AS embedding
FROM raw_inputs LEFT JOIN {_REPLIES} USING (text)
"""

REEMBEDDED_VECTORS = f"""
SELECT {HEX_ID} AS id, len(embedding)::INT AS old_size,
    CASE WHEN embedding IS NULL THEN 'pending' WHEN {is_valid_vector("embedding")} THEN 'kept'
        WHEN {is_valid_vector("reply")} THEN 'replaced' ELSE 'cleared' END AS action,
    CASE action WHEN 'kept' THEN embedding WHEN 'replaced' THEN reply END AS embedding
FROM raw_inputs LEFT JOIN {_REPLIES} USING (text)
"""

_VERDICT = f"""CASE WHEN embedding IS NULL THEN 'no_vector' WHEN len(embedding) != 64
    THEN 'wrong_size' WHEN {is_valid_vector("embedding")} THEN 'ok' ELSE 'null_element' END"""

VALIDATED_REPLIES = f"""
SELECT text, len(embedding)::INT AS size, {_VERDICT} AS verdict,
    if(verdict = 'ok', embedding, NULL) AS embedding
FROM text_vectors
"""

VECTOR_SHAPE_COUNTS = f"""
SELECT count(*) AS n_documents,
    count(*) FILTER (verdict = 'no_vector') AS n_null,
    count(*) FILTER (verdict = 'wrong_size') AS n_wrong_size,
    count(*) FILTER (verdict = 'null_element') AS n_null_element,
    count(*) FILTER (verdict = 'ok') AS n_ok,
    count(*) FILTER (verdict = 'ok' AND (
        list_bool_and([x = 0 FOR x IN embedding])
        OR list_bool_or([NOT isfinite(x) FOR x IN embedding])
    )) AS n_unscorable
FROM (SELECT embedding, {_VERDICT} AS verdict FROM raw_inputs)
"""
