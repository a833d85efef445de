"""SQL fragments shared by the `*_sql` modules.

Those modules are DuckDB reference implementations of the jobs. They assume the example settings
and query views named after the input tables. Only the tests run them, to verify each job's output.
"""

NOW = "TIMESTAMP '2025-04-01'"

HEX_ID = "lower(hex(id))"


def is_valid_vector(vector: str) -> str:
    """Return SQL that checks whether a vector has exactly 64 elements and no nulls."""
    return f"coalesce(len({vector}) = 64 AND list_count({vector}) = 64, false)"


def cosine(left: str, right: str) -> str:
    """Return SQL for the rounded cosine similarity of two valid, equal-length vectors.

    The result is null if the similarity is undefined.
    """

    def dot(x: str, y: str) -> str:
        return f"list_sum([{x}[i]::DOUBLE * {y}[i] FOR i IN range(1, len({x}) + 1)])"

    similarity = f"{dot(left, right)} / sqrt({dot(left, left)} * {dot(right, right)})"
    return f"nullif(round({similarity}, 6), 'NaN'::DOUBLE)"


def id_bytes(text: str) -> str:
    """Return SQL that decodes a hex id to bytes, or null if it is malformed."""
    return f"unhex(CASE WHEN regexp_full_match({text}, '([0-9a-fA-F]{{2}})+') THEN {text} END)"


def parse_iso_time(text: str) -> str:
    """Return SQL that parses an ISO timestamp to UTC, or null if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
    )
    local_time = f"try_cast(regexp_extract({text}, '^.{{10}}[^Z+-]*') AS TIMESTAMP)"
    offset_minutes = (
        f"try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT)"
    )
    offset_sign = (
        f"CASE {text}[-6] || {text}[-3] WHEN '+:' THEN 1 WHEN '-:' THEN -1 END"
    )
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN {local_time} - to_minutes(coalesce(({offset_sign}) * ({offset_minutes}), 0)) END"""


def format_iso_time(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ISO text, omitting fractional seconds if zero."""
    return f"regexp_replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '[.]000000$', '')"


def json_member(text: str, path: str) -> str:
    """Return SQL that extracts a JSON string field, or null if there is no string at `path`."""
    parsed = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}, '$.{path}') = 'VARCHAR' THEN {parsed} ->> '$.{path}' END"


# CTEs defining `states`: each message with its queue position, envelope and latest consumer event.
MESSAGE_STATES = """
consumer_events AS (
    SELECT DISTINCT * FROM queue_events WHERE kind IN ('deliver', 'ack', 'release')
),
last_events AS (
    SELECT * FROM consumer_events
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY occurred_at DESC, event_id DESC) = 1
),
states AS (
    SELECT *,
        nullif(envelope['task_id'], '') AS task_id,
        epoch_ms(split_part(message_id, '-', 1)::BIGINT) AS published_at,
        row_number() OVER (
            ORDER BY split_part(message_id, '-', 1)::BIGINT, split_part(message_id, '-', 2)::BIGINT
        ) AS place,
        CASE kind WHEN 'deliver' THEN 'in_flight' WHEN 'ack' THEN 'acked'
            WHEN 'release' THEN 'released' ELSE 'waiting' END AS state
    FROM queue_messages LEFT JOIN last_events USING (message_id)
)"""

IS_READY = f"""state = 'waiting' AND (coalesce(envelope['available_at'], '') = ''
    OR {parse_iso_time("envelope['available_at']")} <= {NOW})"""
