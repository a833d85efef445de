"""SQL equivalents of the `tasks` jobs. Their streaming versions converge to the same results."""

from docvec.plans.common_sql import HEX_ID, json_member

_STATUSES = ("pending", "reserved", "completed", "failed", "retry_scheduled")

_STEPS = """
steps AS (
    SELECT *, row_number() OVER (ORDER BY occurred_at, transition_id) AS turn
    FROM (SELECT DISTINCT * FROM task_transitions)
    WHERE kind IN ('reserve', 'complete', 'fail', 'retry')
)"""

_CURRENT_TASKS = f"""
{_STEPS},
last_steps AS (
    SELECT *, max(occurred_at) FILTER (kind = 'reserve') OVER task AS reserved_at,
        count(*) FILTER (kind = 'reserve') OVER task AS reserves
    FROM steps WINDOW task AS (PARTITION BY task_id) QUALIFY turn = max(turn) OVER task
),
current_tasks AS (
    SELECT id, root_id,
        CASE kind WHEN 'reserve' THEN 'reserved' WHEN 'complete' THEN 'completed'
            WHEN 'fail' THEN 'failed' WHEN 'retry' THEN 'retry_scheduled' ELSE status END AS status,
        coalesce(reserved_at, started_at) AS started_at,
        CASE WHEN kind IS NULL THEN finished_at WHEN kind IN ('complete', 'fail') THEN occurred_at
            END AS finished_at,
        (attempts + coalesce(reserves, 0))::INT AS attempts,
        CASE WHEN kind IS NULL THEN t.worker_id WHEN kind = 'reserve' THEN s.worker_id
            END AS worker_id,
        CASE WHEN kind IS NULL THEN t.reservation_ref WHEN kind = 'reserve' THEN s.reservation_ref
            END AS reservation_ref,
        CASE WHEN kind IS NULL THEN last_error WHEN kind IN ('fail', 'retry') THEN error_msg
            END AS last_error
    FROM flux_tasks t LEFT JOIN last_steps s ON task_id = id
)"""

TASK_STATES = f"WITH {_CURRENT_TASKS} SELECT * EXCLUDE (root_id) FROM current_tasks"

TREE_PROGRESS = f"""
WITH {_CURRENT_TASKS}
SELECT root_id, count(*) AS tasks,
    {", ".join(f"count(*) FILTER (status = '{status}') AS {status}" for status in _STATUSES)},
    bool_and(status = 'completed') AS tree_completed
FROM current_tasks WHERE root_id IS NOT NULL GROUP BY root_id
"""

ATTEMPTS = f"""
WITH {_STEPS},
followed AS (
    SELECT *, lead(kind) OVER task AS next_kind, lead(occurred_at) OVER task AS next_at,
        lead(error_msg) OVER task AS next_error,
        count(*) FILTER (kind = 'reserve') OVER task AS number
    FROM steps WINDOW task AS (PARTITION BY task_id ORDER BY turn)
)
SELECT task_id, (attempts + number)::INT AS attempt, followed.worker_id, occurred_at AS started_at,
    CASE next_kind WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed'
        WHEN 'retry' THEN 'retried' WHEN 'reserve' THEN 'abandoned' ELSE 'running' END AS outcome,
    if(next_kind != 'reserve', epoch_us(next_at) - epoch_us(occurred_at), NULL) AS duration_us,
    if(next_kind IN ('fail', 'retry'), next_error, NULL) AS error_msg
FROM followed JOIN flux_tasks ON id = task_id WHERE kind = 'reserve'
"""

MENTIONED_TASKS = (
    "SELECT * FROM flux_tasks WHERE id IN (SELECT task_id FROM task_transitions)"
)

UNFINISHED_TASKS = """
SELECT id, row_number() OVER (ORDER BY created_at, id) AS position,
    plugin_id, hook, status, created_at, attempts, worker_id
FROM flux_tasks WHERE status NOT IN ('completed', 'failed')
"""

CHILDREN = """
SELECT id, parent_id,
    row_number() OVER (PARTITION BY parent_id ORDER BY created_at, id) AS position,
    count(*) OVER (PARTITION BY parent_id) AS children, hook, status, created_at
FROM flux_tasks WHERE parent_id != ''
"""

_WALKS = f"""
RECURSIVE siblings AS ({CHILDREN}),
walks AS (
    SELECT id AS task_id, id, status, []::BIGINT[] AS path FROM flux_tasks
    UNION ALL
    SELECT task_id, child.id, child.status, list_append(path, position)
    FROM walks JOIN siblings child ON child.parent_id = walks.id AND child.id != task_id
),
beneath AS (SELECT * FROM walks WHERE id != task_id)"""

DESCENDANTS = f"""
WITH {_WALKS}
SELECT task_id, id AS descendant_id, len(path)::INT AS depth,
    row_number() OVER (PARTITION BY task_id ORDER BY path) AS position, status
FROM beneath
"""

STATUS_REPORT = f"""
WITH {_WALKS},
wanted AS (
    SELECT id AS task_id FROM flux_tasks
    UNION SELECT flux_task_id FROM raw_inputs WHERE flux_task_id IS NOT NULL
),
counts AS (
    SELECT task_id, count(id) > 0 AS has_children, count(id) AS descendant_count,
        {", ".join(f"count(*) FILTER (status = '{s}') AS {s}_count" for s in _STATUSES)}
    FROM wanted LEFT JOIN beneath USING (task_id) GROUP BY task_id
)
SELECT task_id, id IS NOT NULL AS found, root_id, parent_id, plugin_id, hook,
    coalesce(status, 'missing') AS status, coalesce(attempts, 0) AS attempts, worker_id, last_error,
    counts.* EXCLUDE (task_id),
    coalesce(status, '') = 'completed' AND completed_count = descendant_count AS tree_completed
FROM counts LEFT JOIN flux_tasks ON id = task_id
"""

CHOSEN_TASK_STATUSES = f"""
WITH chosen AS (SELECT DISTINCT parent_id AS task_id FROM task_requests WHERE parent_id != ''),
listed AS (
    SELECT task_id, position, depth, id, parent_id, hook, flux_tasks.status, attempts, last_error
    FROM ({DESCENDANTS}) SEMI JOIN chosen USING (task_id) JOIN flux_tasks ON id = descendant_id
),
counts AS (
    SELECT task_id, count(id) AS descendant_count,
        {", ".join(f"count(*) FILTER (status = '{s}') AS {s}_count" for s in _STATUSES)}
    FROM chosen LEFT JOIN listed USING (task_id) GROUP BY task_id
)
SELECT task_id, 0::BIGINT AS position, 0 AS depth, task_id AS id, parent_id, hook,
    coalesce(status, 'missing') AS status, coalesce(attempts, 0) AS attempts, last_error,
    counts.* EXCLUDE (task_id),
    coalesce(status, '') = 'completed' AND completed_count = descendant_count AS tree_completed
FROM counts LEFT JOIN flux_tasks ON flux_tasks.id = task_id
UNION ALL BY NAME FROM listed
"""

RESOLVED_ROOTS = """
WITH RECURSIVE chains AS (
    SELECT id, if(coalesce(parent_id, '') = '', 'rooted', 'broken') AS chain,
        id AS top_id, 0 AS depth
    FROM flux_tasks
    WHERE coalesce(parent_id, '') = '' OR parent_id NOT IN (SELECT id FROM flux_tasks)
    UNION ALL
    SELECT child.id, chain, top_id, depth + 1
    FROM chains JOIN flux_tasks child ON nullif(child.parent_id, '') = chains.id
)
SELECT id, coalesce(chain, 'loop') AS chain, top_id, depth, root_id,
    coalesce(chain = 'rooted' AND root_id = top_id, false) AS root_ok
FROM flux_tasks LEFT JOIN chains USING (id)
"""

FAILURE_GROUPS = f"""
SELECT hook, {json_member("payload_ref", "repository")} AS repository, last_error,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'retry_scheduled') AS retrying,
    sum(attempts)::BIGINT AS attempts,
    min(created_at) AS first_created, max(created_at) AS last_created
FROM flux_tasks WHERE status IN ('failed', 'retry_scheduled') GROUP BY ALL
"""

DOCUMENT_LINKS = f"""
SELECT {HEX_ID} AS id, flux_task_id, embedding IS NOT NULL AS embedded,
    CASE WHEN flux_task_id IS NULL THEN 'none' ELSE coalesce(status, 'missing') END AS task_status,
    attempts, last_error, embedding IS NULL AND status IS NULL AS orphan
FROM raw_inputs
LEFT JOIN (SELECT id AS flux_task_id, status, attempts, last_error FROM flux_tasks)
    USING (flux_task_id)
"""

PARSED_PAYLOADS = f"""
SELECT id, hook,
    CASE WHEN coalesce(payload_ref, '') = '' THEN 'empty'
        WHEN NOT json_valid(payload_ref) THEN 'malformed'
        WHEN json_type(try_cast(payload_ref AS JSON)) = 'OBJECT' THEN 'object'
        ELSE 'not_object' END AS shape,
    {json_member("payload_ref", "repository")} AS repository,
    {json_member("payload_ref", "id")} AS ref_id,
    {json_member("payload_ref", "meta.track_id")} AS track_id
FROM flux_tasks
"""
