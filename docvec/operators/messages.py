"""Queue message ids, string-valued envelopes and helpers for enqueuing messages."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.functions.payloads import with_payload_fields
from docvec.functions.times import (
    format_iso,
    from_epoch_millis,
    parse_iso,
    time_column,
    time_literal,
)
from docvec.operators.ordering import with_row_number
from docvec.sources.literals import create_local_dataframe
from docvec.sources.tables import LONG, TIME, columns

# All envelope keys, and the subset required to decode a message.
ENVELOPE_KEYS = (
    "task_id",
    "root_id",
    "parent_id",
    "plugin_id",
    "hook",
    "payload_ref",
    "queue_ref",
    "available_at",
)
REQUIRED_KEYS = ("task_id", "root_id", "plugin_id", "hook")

_MILLIS = "CAST(substring_index(message_id, '-', 1) AS BIGINT)"
_SEQUENCE = "CAST(substring_index(message_id, '-', -1) AS BIGINT)"


def message_sort_key() -> Column:
    """Return a struct that sorts `<milliseconds>-<sequence>` numerically and includes the id."""
    return F.expr(f"struct({_MILLIS} AS millis, {_SEQUENCE} AS sequence, message_id)")


def published_at() -> Column:
    """Return the enqueue time encoded in the message id."""
    return from_epoch_millis(F.expr(_MILLIS))


def field(name: str) -> Column:
    """Extract an envelope field as a column of the same name; null if missing or empty."""
    return F.expr(f"nullif(try_element_at(envelope, '{name}'), '') AS {name}")


def due_at() -> Column:
    """Return the envelope's `available_at` in UTC; null if missing, empty or unparseable."""
    return parse_iso(F.col("envelope.available_at"))


def is_due(now: datetime) -> Column:
    """Check whether `available_at` is unset or a valid timestamp at or before `now`."""
    return F.coalesce(due_at() <= time_literal(now), field("available_at").isNull())


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages to typed columns. Those with a `problem` keep only the id and `envelope`."""
    parsed_df = with_payload_fields(messages, F.col("envelope.payload_ref")).withColumn(
        "due_at", due_at()
    )
    has_required_keys = " AND ".join(
        f"envelope.{key} IS NOT NULL" for key in REQUIRED_KEYS
    )
    validation_error = (
        F.when(~F.expr(has_required_keys), "missing_field")
        .when(F.col("shape") == "malformed", "bad_payload")
        .when(field("available_at").isNotNull() & F.isnull("due_at"), "bad_time")
    )
    field_exprs = {
        "task_id": "envelope.task_id",
        "root_id": "envelope.root_id",
        "parent_id": "nullif(envelope.parent_id, '')",
        "plugin_id": "envelope.plugin_id",
        "hook": "envelope.hook",
        "repository": "repository",
        "ref_id": "ref_id",
        "queue_ref": "coalesce(nullif(envelope.queue_ref, ''), message_id)",
        "available_at": "due_at",
    }
    select_exprs = [
        f"if(problem IS NULL, {expr}, NULL) AS {name}"
        for name, expr in field_exprs.items()
    ]
    validated_df = parsed_df.withColumn("problem", validation_error)
    return validated_df.selectExpr("message_id", "problem", *select_exprs, "envelope")


def _format_envelope_time(timestamp: Column) -> Column:
    return F.concat(format_iso(timestamp), F.lit("+00:00"))


def build_envelope(
    task_id: str, available_at: Column, queue_ref: str = "NULL"
) -> Column:
    """Build an envelope from a row's task columns. `task_id` and `queue_ref` are column names."""
    source_columns = {"task_id": task_id, "queue_ref": queue_ref}
    entries = [
        f"'{key}', coalesce({source_columns.get(key, key)}, '')"
        for key in ENVELOPE_KEYS[:-1]
    ]
    available_at_map = F.create_map(
        F.lit("available_at"), _format_envelope_time(available_at)
    )
    return F.map_concat(F.expr(f"map({', '.join(entries)})"), available_at_map).alias(
        "envelope"
    )


def build_retry_envelope(available_at: Column, **extra: Column) -> Column:
    """Build a retry envelope with a new `available_at` and a reference to the original message."""
    overrides = {
        "queue_ref": F.coalesce(field("queue_ref"), "message_id"),
        "available_at": _format_envelope_time(available_at),
        **extra,
    }
    unchanged_map = F.map_filter("envelope", lambda key, _: ~key.isin(*overrides))
    override_map = F.map_from_arrays(
        F.lit(list(overrides)), F.array(*overrides.values())
    )
    return F.map_concat(unchanged_map, override_map).alias("envelope")


def assign_message_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    queue: DataFrame,
    now: datetime | Column,
) -> DataFrame:
    """Assign `message_id`s that increase in `order_by` order and follow all ids in `queue`.

    Sequence numbers may have gaps, so each range partition is numbered independently. The ids are
    stable only once the rows are written. If `now` is a column, it must have few distinct
    timestamps, and the rows are published in timestamp order.
    """
    if not isinstance(now, datetime):
        return _assign_message_ids_by_time(df.withColumn("_time", now), order_by, queue)
    millis = queue.selectExpr(
        f"greatest(max({_MILLIS}) + 1, {_epoch_millis(now)}L)"
    ).scalar()
    message_id = F.concat_ws("-", millis, F.monotonically_increasing_id())
    return df.orderBy(*order_by).withColumn("message_id", message_id)


def _epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _assign_message_ids_by_time(
    df: DataFrame, order_by: Sequence[Column | str], queue: DataFrame
) -> DataFrame:
    numbered_df = with_row_number(df.orderBy("_time", *order_by), "_place")
    (next_millis,), offsets = (
        queue.selectExpr(f"coalesce(max({_MILLIS}) + 1, 0)").first(),
        [],
    )
    for timestamp, first_row_number in sorted(
        numbered_df.groupBy("_time").min("_place").collect()
    ):
        millis = max(next_millis, _epoch_millis(timestamp))
        offsets.append((timestamp, first_row_number, millis))
        next_millis = millis + 1
    offsets = create_local_dataframe(
        df.sparkSession, offsets, columns(_time=TIME, _first=LONG, _millis=LONG)
    )
    return (
        numbered_df.join(F.broadcast(offsets), "_time")
        .withColumn("message_id", F.expr("concat_ws('-', _millis, _place - _first)"))
        .drop("_place", *offsets.columns)
    )


def build_consumer_events(
    items: DataFrame,
    kinds: Sequence[Column],
    event_log: DataFrame,
    worker_id: str,
    now: datetime | Column,
) -> DataFrame:
    """Build one consumer event per kind, in the given order, for each item's `message_id`.

    The `item` column is a 1-based row number. Event ids continue from the highest in `event_log`.
    Release events use the item's `retry_at`.
    """
    last_id = event_log.selectExpr("coalesce(max(event_id), 0)").scalar()
    retry_at = "retry_at" if "retry_at" in items.columns else "NULL"
    return items.select(
        "*", F.posexplode(F.array(*kinds)).alias("step", "kind")
    ).select(
        (last_id + (F.col("item") - 1) * len(kinds) + F.col("step") + 1).alias(
            "event_id"
        ),
        time_column(now).alias("occurred_at"),
        "message_id",
        "kind",
        F.when(F.col("kind") == "deliver", worker_id).alias("worker_id"),
        F.expr(
            f"CAST(if(kind = 'release', {retry_at}, NULL) AS TIMESTAMP_NTZ) AS retry_at"
        ),
    )
