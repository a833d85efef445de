"""The state of the queue, derived from its messages and the consumers' event log.

Events are always reduced per message, and messages per task, before they are joined. An
endlessly retried task or message therefore adds rows to a scan but not to any one task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.functions.times import (
    from_epoch_millis,
    micros_between,
    seconds_between,
    time_literal,
)
from docvec.operators.joins import lookup_join
from docvec.operators.messages import (
    due_at,
    field,
    is_due,
    published_at,
    message_sort_key,
)
from docvec.operators.ordering import (
    with_row_number,
    sum_before,
    with_running_aggregates,
)
from docvec.operators.tasks import FINAL_STATUSES, filter_unfinished

_MICROS_PER_HOUR = 3_600_000_000


def _consumer_events(events: DataFrame) -> DataFrame:
    return events.where(
        "kind IN ('deliver', 'ack', 'release') AND message_id IS NOT NULL"
    )


def _last_event_aggregates() -> list[Column]:
    last = "max(struct(occurred_at, event_id, kind, worker_id, retry_at))"
    state = "WHEN 'deliver' THEN 'in_flight' WHEN 'ack' THEN 'acked' ELSE 'released'"
    return [F.expr(f"{last} AS last"), F.expr(f"CASE {last}.kind {state} END AS state")]


def get_latest_events(events: DataFrame) -> DataFrame:
    """Per `message_id`: its `last` consumer event and the `state` that leaves."""
    return _consumer_events(events).groupBy("message_id").agg(*_last_event_aggregates())


def summarize_events(events: DataFrame) -> DataFrame:
    """Like `last_events`, with the number of `deliveries`."""
    distinct = _consumer_events(events).dropDuplicates(["event_id"])
    deliveries = F.expr("count_if(kind = 'deliver') AS deliveries")
    return distinct.groupBy("message_id").agg(*_last_event_aggregates(), deliveries)


def merge_event_summaries(summaries: DataFrame, earlier: DataFrame) -> DataFrame:
    """Combine results of `summarize_events` with those of earlier batches for the same messages."""
    old = earlier.selectExpr(
        "message_id", "struct(last, state) AS old", "deliveries AS before"
    )
    return (
        lookup_join(summaries, old, "message_id", costly=True)
        .withColumn("newest", F.expr("greatest(struct(last, state), old)"))
        .selectExpr(
            "message_id", "newest.*", "deliveries + coalesce(before, 0) AS deliveries"
        )
    )


def to_state_rows(summarized: DataFrame) -> DataFrame:
    """The state table's rows, from messages that have their event summary joined on."""
    return summarized.select(
        "message_id",
        "task_id",
        F.expr("coalesce(state, 'waiting') AS state"),
        F.coalesce("last.occurred_at", published_at()).alias("since"),
        F.expr("coalesce(deliveries, 0) AS deliveries"),
        F.expr("if(last.kind = 'deliver', last.worker_id, NULL) AS worker_id"),
    )


def message_task_ids(messages: DataFrame) -> DataFrame:
    """Each `message_id` with the `task_id` that it carries."""
    return messages.select("message_id", field("task_id"))


def message_states(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Every message's `state`: `waiting`, `in_flight`, `acked` or `released`."""
    return to_state_rows(
        message_task_ids(messages).join(summarize_events(events), "message_id", "left")
    )


def waiting_messages(messages: DataFrame, events: DataFrame) -> DataFrame:
    """The messages that no consumer has touched."""
    touched = _consumer_events(events).select("message_id").distinct()
    return lookup_join(messages, touched, "message_id", "left_anti")


def backlog(messages: DataFrame, events: DataFrame, now: datetime) -> DataFrame:
    """The messages that a worker could take now, each with its `position` in the queue.

    A delayed message blocks no other. Fields are taken out first, so no envelope is shuffled.
    """
    fields = [field("task_id"), field("hook"), due_at().alias("available_at")]
    ready = waiting_messages(
        messages.where(is_due(now)).select("message_id", *fields), events
    )
    listed = with_row_number(ready.orderBy(message_sort_key()))
    return listed.select("message_id", "position", "task_id", "hook", "available_at")


def _in_flight_messages(messages: DataFrame, events: DataFrame) -> DataFrame:
    held = get_latest_events(events).where("state = 'in_flight'")
    held = held.selectExpr(
        "message_id", "last.worker_id", "last.occurred_at AS delivered_at"
    )
    return held.join(messages, "message_id")


def in_flight_by_worker(
    messages: DataFrame, events: DataFrame, now: datetime
) -> DataFrame:
    """Per worker: how many unacknowledged messages it holds, and for how long."""
    age = seconds_between(F.col("delivered_at"), time_literal(now))
    oldest = F.min(F.struct("delivered_at", message_sort_key().alias("place")))[
        "place"
    ]["message_id"]
    return (
        _in_flight_messages(messages, events)
        .groupBy("worker_id")
        .agg(
            F.count("*").alias("messages"),
            F.max(age).alias("max_age_seconds"),
            F.avg(age).alias("mean_age_seconds"),
            oldest.alias("oldest_message_id"),
        )
    )


def find_stale_messages(
    messages: DataFrame, events: DataFrame, tasks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Messages in flight since `cutoff` or longer, and the `action` that their task calls for."""
    held = _in_flight_messages(messages, events).where(
        F.col("delivered_at") <= time_literal(cutoff)
    )
    statuses = tasks.selectExpr("id AS task_id", "status")
    is_open = ~F.col("status").isin(*FINAL_STATUSES)
    held = held.select("*", field("task_id"))
    return lookup_join(
        held, statuses, "task_id", row_id="message_id", costly=True
    ).select(
        "message_id",
        "task_id",
        "worker_id",
        "delivered_at",
        F.expr("coalesce(status, 'missing') AS task_status"),
        F.when(is_open, "republish").otherwise("ack").alias("action"),
        "envelope",
    )


def find_releases_not_requeued(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Released messages that are still the newest of their task, with their `last` event."""
    newest = (
        message_task_ids(messages)
        .where("task_id IS NOT NULL")
        .groupBy("task_id")
        .agg(F.max(message_sort_key())["message_id"].alias("message_id"))
    )
    released = newest.join(
        get_latest_events(events).where("state = 'released'"), "message_id"
    )
    return lookup_join(released, messages, "message_id", "inner", costly=True)


def find_orphaned_tasks(
    tasks: DataFrame, messages: DataFrame, events: DataFrame
) -> DataFrame:
    """Unfinished tasks that no waiting or in-flight message carries, with their last message."""
    carriers = (
        messages.select("message_id", "envelope.task_id")
        .join(get_latest_events(events), "message_id", "left")
        .fillna({"state": "waiting"})
        .groupBy(F.col("task_id").alias("id"))
        .agg(
            F.expr("bool_or(state IN ('waiting', 'in_flight')) AS live"),
            F.max(F.struct(message_sort_key().alias("place"), "state")).alias("newest"),
        )
    )
    return (
        filter_unfinished(tasks)
        .join(carriers, "id", "left")
        .where("live IS NOT TRUE")
        .selectExpr(
            *tasks.columns,
            "newest.place.message_id AS last_message_id",
            "newest.state AS last_state",
        )
    )


def redeliveries(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Tasks with more than one message or delivery, and counts of what happened to them."""
    counts = {"deliveries": "deliver", "releases": "release", "acks": "ack"}
    per_worker = (
        _consumer_events(events)
        .select("event_id", "message_id", "kind", "worker_id")
        .distinct()
        .groupBy(
            "message_id", F.expr("if(kind = 'deliver', worker_id, NULL) AS worker_id")
        )
        .agg(
            *[
                F.expr(f"count_if(kind = '{kind}') AS {name}")
                for name, kind in counts.items()
            ]
        )
    )
    owned = message_task_ids(messages).where("task_id IS NOT NULL")
    handled = lookup_join(
        per_worker, owned, "message_id", "inner", row_id="worker_id", costly=True
    )
    published = owned.withColumn("place", message_sort_key())
    return (
        published.unionByName(handled, allowMissingColumns=True)
        .groupBy("task_id")
        .agg(
            F.count("place").alias("messages"),
            *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts],
            F.count_distinct("worker_id").alias("workers"),
            F.min("place")["message_id"].alias("first_message_id"),
            F.max("place")["message_id"].alias("last_message_id"),
        )
        .where("messages > 1 OR deliveries > 1")
    )


def hourly_queue_depth(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Per UTC hour: the messages that `entered`, were `taken`, and were `waiting` at its end."""
    firsts = (
        _consumer_events(events)
        .groupBy("message_id")
        .agg(F.min("occurred_at").alias("at"))
    )
    taken_at = F.when(F.isnotnull("at"), F.greatest("at", published_at()))
    moves = messages.join(firsts, "message_id", "left").select(
        F.posexplode(F.array(published_at(), taken_at)).alias("leaves", "moment")
    )
    micros = micros_between(time_literal(datetime(1970, 1, 1)), F.col("moment"))
    hours = (
        moves.where("moment IS NOT NULL")
        .groupBy((micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))).alias("hour"))
        .agg(
            F.expr("count_if(leaves = 0) AS entered"),
            F.expr("count_if(leaves = 1) AS taken"),
        )
    )
    return with_running_aggregates(
        hours, [], ["hour"], backlog=sum_before(F.expr("entered - taken"))
    ).select(
        from_epoch_millis(F.expr("hour DIV 1000")).alias("hour_start"),
        "entered",
        "taken",
        F.expr("backlog + entered - taken AS waiting"),
    )


def build_retention_predicates(
    messages: DataFrame, lengths: Sequence[int]
) -> dict[int, Column]:
    """For each length, a test that the last so many messages pass.

    Counts per hour show where each cut falls, so only that hour's messages are ranked.
    """
    hour = F.floor(message_sort_key()["millis"] * 1000 / _MICROS_PER_HOUR)
    hours = sorted(messages.groupBy(hour).count().collect(), reverse=True)

    def is_kept(length: int) -> Column:
        for number, count in hours:
            if length < count:
                ranked = messages.where(hour == number).select(
                    message_sort_key().alias("place")
                )
                (edge,) = ranked.orderBy(F.desc("place")).offset(length).first()
                last_dropped = [
                    F.lit(value).alias(name) for name, value in edge.asDict().items()
                ]
                return message_sort_key() > F.struct(*last_dropped)
            length -= count
        return F.lit(True)

    return {length: is_kept(length) for length in lengths}


def trim_report(
    messages: DataFrame, events: DataFrame, kept: dict[int, Column]
) -> DataFrame:
    """Per maximum length: what a trim keeps, drops, and drops before anyone took it."""
    touched = (
        _consumer_events(events).selectExpr("message_id", "true AS touched").distinct()
    )
    summaries = [
        F.struct(
            F.lit(length).alias("max_len"),
            F.count_if(is_kept).alias("kept"),
            F.count_if(~is_kept).alias("dropped"),
            F.count_if(~is_kept & F.isnull("touched")).alias("dropped_waiting"),
            F.min(F.when(is_kept, message_sort_key()))["message_id"].alias(
                "first_kept_id"
            ),
            F.max(F.when(is_kept, message_sort_key()))["message_id"].alias(
                "last_kept_id"
            ),
        )
        for length, is_kept in kept.items()
    ]
    marked = messages.join(touched, "message_id", "left")
    return marked.agg(F.array(*summaries).alias("rows")).selectExpr("inline(rows)")
