"""SQL equivalents of the `queue` jobs. The message state stream converges to `STATES`."""

from docvec.plans.common_sql import (
    IS_READY,
    MESSAGE_STATES,
    NOW,
    parse_iso_time,
    json_member,
)

DECODED_MESSAGES = f"""
WITH fields AS (
    SELECT *, nullif(envelope['payload_ref'], '') AS payload,
        nullif(envelope['available_at'], '') AS due
    FROM queue_messages
),
judged AS (
    SELECT *,
        CASE WHEN NOT list_has_all(map_keys(envelope), ['task_id', 'root_id', 'plugin_id', 'hook'])
                THEN 'missing_field'
            WHEN NOT json_valid(payload) THEN 'bad_payload'
            WHEN due IS NOT NULL AND {parse_iso_time("due")} IS NULL THEN 'bad_time' END AS problem
    FROM fields
),
readable AS (
    SELECT message_id, envelope['task_id'] AS task_id, envelope['root_id'] AS root_id,
        nullif(envelope['parent_id'], '') AS parent_id,
        envelope['plugin_id'] AS plugin_id, envelope['hook'] AS hook,
        {json_member("payload", "repository")} AS repository,
        {json_member("payload", "id")} AS ref_id,
        coalesce(nullif(envelope['queue_ref'], ''), message_id) AS queue_ref,
        {parse_iso_time("due")} AS available_at
    FROM judged WHERE problem IS NULL
)
SELECT * FROM (SELECT message_id, problem FROM judged) LEFT JOIN readable USING (message_id)
"""

STATES = f"""
WITH {MESSAGE_STATES}
SELECT message_id, task_id, state, coalesce(occurred_at, published_at) AS since,
    (SELECT count(*) FROM consumer_events e
        WHERE e.message_id = s.message_id AND e.kind = 'deliver') AS deliveries,
    if(state = 'in_flight', worker_id, NULL) AS worker_id
FROM states s
"""

READY_MESSAGES = f"""
WITH {MESSAGE_STATES}
SELECT message_id, row_number() OVER (ORDER BY place) AS position, task_id,
    nullif(envelope['hook'], '') AS hook, {parse_iso_time("envelope['available_at']")} AS available_at
FROM states WHERE {IS_READY}
"""

IN_FLIGHT_BY_WORKER = f"""
WITH {MESSAGE_STATES},
held AS (
    SELECT *, (epoch_us({NOW}) - epoch_us(occurred_at)) / 1e6 AS age
    FROM states WHERE state = 'in_flight'
)
SELECT worker_id, count(*) AS messages, max(age) AS max_age_seconds, avg(age) AS mean_age_seconds,
    first(message_id ORDER BY occurred_at, place) AS oldest_message_id
FROM held GROUP BY worker_id
"""

REDELIVERED_TASKS = f"""
WITH {MESSAGE_STATES}
SELECT task_id, count(DISTINCT message_id) AS messages,
    count(*) FILTER (e.kind = 'deliver') AS deliveries,
    count(*) FILTER (e.kind = 'release') AS releases,
    count(*) FILTER (e.kind = 'ack') AS acks,
    count(DISTINCT e.worker_id) FILTER (e.kind = 'deliver') AS workers,
    arg_min(message_id, place) AS first_message_id, arg_max(message_id, place) AS last_message_id
FROM states LEFT JOIN consumer_events e USING (message_id)
WHERE task_id IS NOT NULL GROUP BY task_id HAVING messages > 1 OR deliveries > 1
"""

HOURLY_DEPTH = f"""
WITH {MESSAGE_STATES},
moves AS (
    SELECT published_at AS moment, 1 AS change FROM states
    UNION ALL
    SELECT greatest(published_at, min(e.occurred_at)), -1
    FROM states JOIN consumer_events e USING (message_id) GROUP BY message_id, published_at
)
SELECT date_trunc('hour', moment) AS hour_start,
    count(*) FILTER (change = 1) AS entered, count(*) FILTER (change = -1) AS taken,
    sum(sum(change)) OVER (ORDER BY hour_start)::BIGINT AS waiting
FROM moves GROUP BY hour_start
"""

REPUBLISHED_RELEASES = f"""
WITH {MESSAGE_STATES},
newest AS (
    SELECT * FROM states WHERE task_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY task_id)
)
SELECT task_id, message_id AS released_id,
    row_number() OVER (ORDER BY occurred_at, event_id) AS position,
    coalesce(envelope['hook'], '') AS hook, coalesce(envelope['payload_ref'], '') AS payload_ref,
    coalesce(nullif(envelope['queue_ref'], ''), message_id) AS queue_ref,
    coalesce(retry_at, occurred_at) AS available_at
FROM newest WHERE state = 'released'
"""

STALE_DELIVERIES = f"""
WITH {MESSAGE_STATES}
SELECT message_id, task_id, states.worker_id, occurred_at AS delivered_at,
    coalesce(status, 'missing') AS task_status,
    if(status NOT IN ('completed', 'failed'), 'republish', 'ack') AS action
FROM states LEFT JOIN flux_tasks ON id = task_id
WHERE state = 'in_flight' AND occurred_at <= {NOW} - INTERVAL 1 HOUR
"""

LOST_TASKS = f"""
WITH {MESSAGE_STATES}
SELECT id AS task_id, row_number() OVER (ORDER BY created_at, id) AS position, hook, status,
    arg_max(message_id, place) AS last_message_id, arg_max(state, place) AS last_state
FROM flux_tasks LEFT JOIN states ON envelope['task_id'] = id
WHERE status NOT IN ('completed', 'failed')
GROUP BY id, created_at, hook, status
HAVING count(*) FILTER (state IN ('waiting', 'in_flight')) = 0
"""


def _trim_report_query(max_len: int) -> str:
    return f"""
    SELECT {max_len} AS max_len,
        count(*) FILTER (age <= {max_len}) AS kept, count(*) FILTER (age > {max_len}) AS dropped,
        count(*) FILTER (age > {max_len} AND state = 'waiting') AS dropped_waiting,
        arg_min(message_id, place) FILTER (age <= {max_len}) AS first_kept_id,
        arg_max(message_id, place) AS last_kept_id
    FROM aged"""


TRIM_REPORT = f"""
WITH {MESSAGE_STATES},
aged AS (SELECT *, row_number() OVER (ORDER BY place DESC) AS age FROM states)
{_trim_report_query(100_000)} UNION ALL {_trim_report_query(100)}
"""
