"""Streaming state tables for tasks, task trees and queue messages.

Each batch is aggregated to one summary per key, so partial aggregation mitigates key skew. No
watermark is set, so late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.operators import deliveries
from docvec.operators import tasks as task_ops
from docvec.operators.joins import lookup_join
from docvec.plans.common import record_applied, get_unapplied_rows
from docvec.plans.tasks import transition_writes
from docvec.settings import EXAMPLE, Settings
from docvec.sources.scratch import materialize
from docvec.sources.tables import (
    DELETED,
    LONG,
    MESSAGES,
    QUEUE_EVENTS,
    STRING,
    TASKS,
    TIME,
    TRANSITIONS,
    Table,
    Write,
    columns,
)
from docvec.sources.warehouse import Snapshot, Warehouse
from docvec.streaming.runner import (
    UNTIL_CAUGHT_UP,
    FeedConfig,
    resolve_batch_rows,
    batch_writer,
    read_table_stream,
    read_log_stream,
    run_streams,
)

# Each task's tree and the status it is counted under. `new_status` is set only by the stream.
TREE_MEMBERS = Table(
    "tree_members",
    columns(id=STRING, root_id=STRING, status=STRING, new_status=STRING),
    key="id",
    starts_empty=True,
)
TREE_PROGRESS = Table("tree_progress", key="root_id")

MESSAGE_STATES = Table(
    "message_states",
    columns(
        message_id=STRING,
        task_id=STRING,
        state=STRING,
        since=TIME,
        deliveries=LONG,
        worker_id=STRING,
    ),
    key="message_id",
    starts_empty=True,
)
# Running event summary per message, including messages that have not arrived yet.
_EVENT_SCHEMA = columns(
    occurred_at=TIME, event_id=LONG, kind=STRING, worker_id=STRING, retry_at=TIME
)
MESSAGE_EVENT_SUMMARIES = Table(
    "message_event_summaries",
    columns(message_id=STRING, last=_EVENT_SCHEMA, state=STRING, deliveries=LONG),
    key="message_id",
    starts_empty=True,
)


def stream_task_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Apply the stream of transitions to the task table and return every task's state."""
    warehouse = Warehouse(spark, source, target)
    transitions = read_log_stream(warehouse, TRANSITIONS, feed)
    run_streams(
        spark,
        batch_writer(warehouse, "task_state", transitions, transition_writes, feed),
    )
    return warehouse.snapshot().read(TASKS).select("id", *task_ops.STATE_COLUMNS)


def stream_tree_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Update each task tree's status counts and completion flag as transitions arrive.

    Counts are recomputed from the stored trees on startup. Each batch then adjusts them
    incrementally for only the changed tasks, regardless of tree size.
    """
    warehouse = Warehouse(spark, source, target)
    tables = warehouse.snapshot()
    streamed_statuses = (
        tables.read(TREE_MEMBERS)
        .where("new_status IS NOT NULL")
        .select("id", "new_status")
    )
    members = task_ops.with_statuses(tables.read(TASKS), streamed_statuses, "full")
    progress = task_ops.tree_progress(members)
    tables.commit(TREE_MEMBERS.replace(members), TREE_PROGRESS.replace(progress))

    statuses = task_ops.get_latest_statuses(
        read_log_stream(warehouse, TRANSITIONS, feed)
    )
    writer = batch_writer(
        warehouse, "tree_progress", statuses, _update_tree_progress, feed, stateful=True
    )
    run_streams(spark, writer)
    return warehouse.snapshot().read(TREE_PROGRESS)


def _update_tree_progress(tables: Snapshot, statuses: DataFrame) -> list[Write]:
    status_changes = lookup_join(
        statuses, tables.read(TREE_MEMBERS).drop("new_status"), "id"
    )
    updated_members = status_changes.withColumn("status", F.col("new_status"))
    progress = task_ops.update_tree_progress(tables.read(TREE_PROGRESS), status_changes)
    return [TREE_MEMBERS.merge(updated_members), TREE_PROGRESS.update(progress)]


def stream_delivery_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Update the state of every queue message from the stream of consumer events.

    Reads the input log plus the events and messages committed by jobs. Retains each message's
    latest event and the IDs of delivery events, the only kind that could be double-counted.
    """
    warehouse = Warehouse(spark, source, target)
    tables = warehouse.snapshot()
    tables.commit(
        _states_after(tables, warehouse.scan([], MESSAGE_EVENT_SUMMARIES.schema))
    )

    message_commits = warehouse.appends(MESSAGES, feed.max_commits).toDF("published")
    events = read_table_stream(warehouse, QUEUE_EVENTS, feed)
    queue_updates = events.unionByName(message_commits, allowMissingColumns=True)
    run_streams(
        spark,
        batch_writer(
            warehouse,
            "delivery_state",
            queue_updates,
            _is_queue_fingerprint_current,
            feed,
        ),
    )
    return warehouse.snapshot().read(MESSAGE_STATES)


def _is_queue_fingerprint_current(tables: Snapshot, batch: DataFrame) -> list[Write]:
    """Return the writes that apply a micro-batch of queue events and published messages."""
    events = resolve_batch_rows(
        tables.warehouse, QUEUE_EVENTS, batch.where("published IS NULL")
    )
    if events is None:
        empty_summaries = tables.warehouse.scan([], MESSAGE_EVENT_SUMMARIES.schema)
        return (
            []
            if _build_message_states_write(tables)
            else [_states_after(tables, empty_summaries)]
        )
    new_deliveries = get_unapplied_rows(
        tables, QUEUE_EVENTS, events.where("kind = 'deliver'")
    )
    batch_summaries = deliveries.summarize_events(
        events.where("kind != 'deliver'").unionByName(new_deliveries)
    )
    summaries = materialize(
        deliveries.merge_event_summaries(
            batch_summaries, tables.read(MESSAGE_EVENT_SUMMARIES)
        )
    )
    return [
        _states_after(tables, summaries),
        MESSAGE_EVENT_SUMMARIES.merge(summaries),
        record_applied(QUEUE_EVENTS, new_deliveries),
    ]


def _build_message_states_write(tables: Snapshot) -> bool:
    """Return whether the queue fingerprint is unchanged since message states were last written."""
    mark = tables.marks.get(MESSAGE_STATES.name)
    return mark is not None and mark.value == tables.fingerprint(MESSAGES)


def _states_after(tables: Snapshot, summaries: DataFrame) -> Write:
    """Build a merge that upserts summarised and new messages' states and deletes removed ones."""
    queue = deliveries.message_task_ids(tables.read(MESSAGES))
    states = deliveries.to_state_rows(
        lookup_join(summaries, queue, "message_id", "inner")
    )
    if not _build_message_states_write(tables):
        existing_ids = tables.read(MESSAGE_STATES).select("message_id")
        added = queue.join(
            existing_ids.union(summaries.select("message_id")),
            "message_id",
            "left_anti",
        )
        added = added.join(tables.read(MESSAGE_EVENT_SUMMARIES), "message_id", "left")
        removed = existing_ids.join(queue, "message_id", "left_anti").withColumn(
            DELETED, F.lit(True)
        )
        states = states.union(deliveries.to_state_rows(added))
        states = states.unionByName(removed, allowMissingColumns=True)
    marks = {MESSAGE_STATES.name: tables.fingerprint(MESSAGES)}
    return MESSAGE_STATES.merge(states).marking(marks)
