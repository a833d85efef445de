"""Monitoring and recovery jobs for the task queue, stored as message and consumer event logs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.functions.payloads import serialize_payload
from docvec.functions.times import time_literal
from docvec.operators import deliveries
from docvec.operators.messages import (
    ENVELOPE_KEYS,
    assign_message_ids,
    decode_messages,
    build_envelope,
    build_consumer_events,
    message_sort_key,
    build_retry_envelope,
)
from docvec.operators.ordering import with_row_number
from docvec.plans.common import record_applied, get_unapplied_rows
from docvec.settings import EXAMPLE, Settings
from docvec.sources.scratch import materialize
from docvec.sources.tables import MESSAGES, QUEUE_EVENTS, TASK_REQUESTS, TASKS, Table
from docvec.sources.warehouse import open_tables

UNREADABLE_MESSAGES = Table("unreadable_messages")

DEFAULT_MAX_LEN = 100_000


def delivery_log_decode(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Decode the string fields of queue messages into typed columns.

    Malformed messages are quarantined in `unreadable_messages` with their original envelopes.
    """
    tables = open_tables(spark, source, target)
    messages = decode_messages(tables.read(MESSAGES))
    messages = materialize(
        messages.withColumn("envelope", F.expr("nvl2(problem, envelope, NULL)"))
    )
    malformed = messages.where("problem IS NOT NULL").select(
        "message_id", "problem", "envelope"
    )
    tables.commit(UNREADABLE_MESSAGES.replace(malformed))
    return messages.drop("envelope")


def delivery_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Publish one message per task request without validation, and return the envelope fields.

    Requests published by an earlier run are skipped.
    """
    tables = open_tables(spark, source, target)
    requests = get_unapplied_rows(tables, TASK_REQUESTS)
    envelope = build_envelope("task_id", F.coalesce("available_at", "created_at"))
    encoded = materialize(
        requests.dropDuplicates(["request_id"])
        .withColumn("payload_ref", serialize_payload(F.col("payload")))
        .select("request_id", "created_at", envelope)
    )
    sort_columns = ["created_at", "request_id"]
    messages = assign_message_ids(
        encoded, sort_columns, tables.read(MESSAGES), settings.clock()
    )
    tables.commit(MESSAGES.append(messages), record_applied(TASK_REQUESTS, encoded))
    return encoded.select("request_id", *[f"envelope.{key}" for key in ENVELOPE_KEYS])


def delivery_state_fold(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Derive the current state of every message from the consumer events."""
    tables = open_tables(spark, source, target)
    return deliveries.message_states(tables.read(MESSAGES), tables.read(QUEUE_EVENTS))


def ready_backlog(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Return the messages currently available to workers, in delivery order."""
    tables = open_tables(spark, source, target)
    messages = tables.read(MESSAGES)
    events = tables.read(QUEUE_EVENTS)
    return deliveries.backlog(messages, events, settings.clock())


def in_flight_age(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Report the count and age of delivered but unacknowledged messages per worker."""
    tables = open_tables(spark, source, target)
    messages = tables.read(MESSAGES)
    events = tables.read(QUEUE_EVENTS)
    return deliveries.in_flight_by_worker(messages, events, settings.clock())


def task_redeliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Find redelivered tasks, including those stuck in a retry loop."""
    tables = open_tables(spark, source, target)
    return deliveries.redeliveries(tables.read(MESSAGES), tables.read(QUEUE_EVENTS))


def queue_depth_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Report hourly queue depth to show when workers fell behind."""
    tables = open_tables(spark, source, target)
    return deliveries.hourly_queue_depth(
        tables.read(MESSAGES), tables.read(QUEUE_EVENTS)
    )


def delivery_release(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Requeue released messages that were never republished, at the tail of the queue."""
    tables = open_tables(spark, source, target)
    queue = tables.read(MESSAGES)
    to_requeue = deliveries.find_releases_not_requeued(queue, tables.read(QUEUE_EVENTS))
    released = with_row_number(to_requeue.orderBy("last.occurred_at", "last.event_id"))
    released = released.withColumn(
        "available_at", F.coalesce("last.retry_at", "last.occurred_at")
    )
    retries = released.withColumn(
        "envelope", build_retry_envelope(F.col("available_at"))
    )
    tables.commit(
        MESSAGES.append(
            assign_message_ids(retries, ["position"], queue, settings.clock())
        )
    )
    return retries.selectExpr(
        "task_id",
        "message_id AS released_id",
        "position",
        *[
            f"coalesce(envelope.{key}, '') AS {key}"
            for key in ("hook", "payload_ref", "queue_ref")
        ],
        "available_at",
    )


def reclaim_stale_deliveries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    stale_after_seconds: float = 3600,
) -> DataFrame:
    """Reclaim stale messages that stopped workers never acknowledged.

    Each is acknowledged so it is reclaimed only once, and republished if its task is unfinished.
    """
    tables = open_tables(spark, source, target)
    now = settings.clock()
    queue = tables.read(MESSAGES)
    events = tables.read(QUEUE_EVENTS)
    cutoff = now - timedelta(seconds=stale_after_seconds)
    stale = with_row_number(
        deliveries.find_stale_messages(queue, events, tables.read(TASKS), cutoff),
        "item",
    )
    retries = stale.where("action = 'republish'")
    retries = retries.select(
        message_sort_key().alias("turn"), build_retry_envelope(time_literal(now))
    )
    tables.commit(
        MESSAGES.append(assign_message_ids(retries, ["turn"], queue, now)),
        QUEUE_EVENTS.append(
            build_consumer_events(
                stale, [F.lit("ack")], events, settings.worker_id, now
            )
        ),
    )
    return stale.drop("envelope", "item")


def recover_lost_tasks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Republish unfinished tasks that have no active message, e.g. after a crash or queue trim."""
    tables = open_tables(spark, source, target)
    now = settings.clock()
    queue = tables.read(MESSAGES)
    orphans = deliveries.find_orphaned_tasks(
        tables.read(TASKS), queue, tables.read(QUEUE_EVENTS)
    )
    report_columns = ["hook", "status", "last_message_id", "last_state"]
    envelope = build_envelope("id", time_literal(now), queue_ref="queue_ref")
    orphans = with_row_number(
        orphans.orderBy("created_at", "id").select("id", *report_columns, envelope)
    )
    tables.commit(
        MESSAGES.append(assign_message_ids(orphans, ["position"], queue, now))
    )
    return orphans.selectExpr("id AS task_id", "position", *report_columns)


def delivery_trim(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    max_len: int = DEFAULT_MAX_LEN,
    compare_with: Sequence[int] = (100,),
) -> DataFrame:
    """Trim the queue to its latest `max_len` messages and report the work that is dropped.

    Each length in `compare_with` is also reported, and the messages it would retain are written
    to `queue_messages_last_<length>`, so a retention limit can be evaluated before it is applied.
    """
    tables = open_tables(spark, source, target)
    queue = tables.read(MESSAGES)
    lengths = list(dict.fromkeys([max_len, *compare_with]))
    retention_predicates = deliveries.build_retention_predicates(queue, lengths)
    writes = []
    for length, is_retained in retention_predicates.items():
        table = Table(f"{MESSAGES.name}_last_{length}", MESSAGES.schema)
        writes.append(
            (MESSAGES if length == max_len else table).replace(queue.where(is_retained))
        )
    tables.commit(*writes)
    return deliveries.trim_report(
        queue, tables.read(QUEUE_EVENTS), retention_predicates
    )
