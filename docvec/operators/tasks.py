"""Task store operators: create tasks, apply state transitions and build reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.functions.ids import deterministic_uuid, to_hex
from docvec.functions.payloads import (
    build_document_payload,
    serialize_payload,
    with_payload_fields,
)
from docvec.functions.times import (
    micros_between,
    seconds_between,
    time_column,
    time_literal,
)
from docvec.operators.joins import lookup_join
from docvec.operators.ordering import min_after, sum_before, with_running_aggregates
from docvec.operators.task_trees import STATUSES, resolve_roots
from docvec.settings import Settings
from docvec.sources.scratch import materialize

FINAL_STATUSES = ("completed", "failed")

# Maps each transition kind to the resulting task status.
STATUS_BY_TRANSITION = {
    "reserve": "reserved",
    "complete": "completed",
    "fail": "failed",
    "retry": "retry_scheduled",
}

# Columns updated by transitions.
STATE_COLUMNS = (
    "status",
    "started_at",
    "finished_at",
    "attempts",
    "worker_id",
    "reservation_ref",
    "last_error",
)

_TREE_COMPLETED = "completed = tasks AS tree_completed"


def filter_unfinished(tasks: DataFrame) -> DataFrame:
    """Return tasks that are not in a final status. Unknown statuses count as unfinished."""
    return tasks.where(~F.col("status").isin(*FINAL_STATUSES))


def with_new_task_id(documents: DataFrame, seed: str) -> DataFrame:
    """Assign each document a unique task id derived from `seed`, its id and its prior task id."""
    previous_id_cols = (
        [F.col("flux_task_id")] if "flux_task_id" in documents.columns else []
    )
    return documents.withColumn(
        "flux_task_id", deterministic_uuid(F.lit(seed), F.hex("id"), *previous_id_cols)
    )


def build_embedding_tasks(
    documents: DataFrame, settings: Settings, now: datetime
) -> DataFrame:
    """Build one embedding task per document, using its `flux_task_id` as the task id."""
    return documents.select(
        F.col("flux_task_id").alias("id"),
        F.col("flux_task_id").alias("root_id"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(settings.plugin_id).alias("plugin_id"),
        F.lit(settings.embed_hook).alias("hook"),
        build_document_payload(to_hex(documents["id"]), settings.repository).alias(
            "payload_ref"
        ),
        time_literal(now).alias("created_at"),
        time_literal(now).alias("available_at"),
        F.struct("created", documents["id"]).alias("turn"),
    )


def build_requested_tasks(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build new tasks from a request log, each with its `request_id` and resolved `root_id`.

    The earliest request for a new id creates the task. A task inherits its parent's root if the
    parent exists at that point, so roots propagate through chains of new tasks of any length.
    """
    sort_key = F.struct("created_at", "request_id").alias("turn")
    first_request = F.min_by(
        F.struct(sort_key, *[c for c in requests.columns if c != "task_id"]), sort_key
    )
    deduplicated = requests.groupBy(F.col("task_id").alias("id")).agg(
        first_request.alias("first")
    )
    new_requests = lookup_join(
        deduplicated, tasks.select("id"), "id", "left_anti"
    ).select("id", "first.*")
    derived_cols = {
        "payload_ref": serialize_payload(F.col("payload")),
        "available_at": F.coalesce("available_at", "created_at"),
    }
    new_tasks = materialize(new_requests.withColumns(derived_cols).drop("payload"))

    parents = tasks.selectExpr(
        "id AS parent_id", "struct(root_id) AS stored"
    ).unionByName(
        new_tasks.selectExpr("id AS parent_id", "turn AS parent_turn"),
        allowMissingColumns=True,
    )
    requested_links = new_tasks.select("id", "parent_id", "root_id", "turn")
    links = lookup_join(requested_links, parents, "parent_id", row_id="id").selectExpr(
        "id",
        "if(parent_id != '' AND parent_turn < turn, parent_id, NULL) AS above",
        """CASE WHEN parent_id IS NULL OR parent_id = '' THEN id
                WHEN stored IS NOT NULL THEN stored.root_id
                ELSE root_id END AS top""",
    )
    roots = resolve_roots(materialize(links)).selectExpr("id", "top AS root_id")
    return new_tasks.drop("root_id").join(roots, "id")


def get_enqueue_outcomes(requests: DataFrame, created_tasks: DataFrame) -> DataFrame:
    """Return each request's outcome: `created`, with the new task's `root_id`, or `exists`."""
    created_outcomes = created_tasks.selectExpr(
        "request_id", "'created' AS outcome", "root_id"
    )
    distinct_requests = requests.select("request_id", "task_id", "parent_id").distinct()
    return distinct_requests.join(created_outcomes, "request_id", "left").fillna(
        {"outcome": "exists"}
    )


def filter_known_transitions(transitions: DataFrame) -> DataFrame:
    """Return transitions of a known kind, deduplicated by `transition_id`."""
    return transitions.where(F.col("kind").isin(*STATUS_BY_TRANSITION)).dropDuplicates(
        ["transition_id"]
    )


def _status_after(kind_expr: str) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN '{status}'"
        for name, status in STATUS_BY_TRANSITION.items()
    )
    return f"CASE {kind_expr} {cases} END"


def summarize_transitions(transitions: DataFrame) -> DataFrame:
    """Aggregate the `last` transition, latest `reserved_at` and `reserves` count per task `id`.

    A task's state depends only on these aggregates, and they are independent of input order.
    """
    transition = F.struct(
        "occurred_at",
        "transition_id",
        "kind",
        "worker_id",
        "reservation_ref",
        "error_msg",
    )
    return (
        filter_known_transitions(transitions)
        .groupBy(F.col("task_id").alias("id"))
        .agg(
            F.max(transition).alias("last"),
            F.expr("max(if(kind = 'reserve', occurred_at, NULL)) AS reserved_at"),
            F.expr("count_if(kind = 'reserve') AS reserves"),
        )
    )


def drop_superseded_transitions(
    summaries: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Drop transition summary values that are superseded by previously processed batches.

    `high_water_marks` holds each task's current `last_turn` and `last_reserved_at`; the result
    includes their updated values.
    """
    sort_key = "struct(last.occurred_at, last.transition_id)"
    return (
        lookup_join(summaries, high_water_marks, "id", costly=True)
        .selectExpr(
            "id",
            "reserves",
            f"if({sort_key} <= last_turn, NULL, last) AS last",
            "if(reserved_at <= last_reserved_at, NULL, reserved_at) AS reserved_at",
            f"greatest({sort_key}, last_turn) AS last_turn",
            "greatest(reserved_at, last_reserved_at) AS last_reserved_at",
        )
        .where("last IS NOT NULL OR reserves > 0")
    )


def get_updated_tasks(tasks: DataFrame, summaries: DataFrame) -> DataFrame:
    """Apply transition summaries to the matching tasks and return the updated rows.

    A summary with a null `last` updates only `attempts` and `started_at`.
    """
    transition_exprs = {
        "status": _status_after("last.kind"),
        "finished_at": "if(last.kind IN ('complete', 'fail'), last.occurred_at, NULL)",
        "worker_id": "if(last.kind = 'reserve', last.worker_id, NULL)",
        "reservation_ref": "if(last.kind = 'reserve', last.reservation_ref, NULL)",
        "last_error": "if(last.kind IN ('fail', 'retry'), last.error_msg, NULL)",
    }
    update_exprs = {
        "started_at": "coalesce(reserved_at, started_at)",
        "attempts": "CAST(attempts + reserves AS INT)",
        **{
            name: f"if(last IS NULL, {name}, {value})"
            for name, value in transition_exprs.items()
        },
    }
    joined = lookup_join(summaries, tasks, "id", "inner", costly=True)
    return joined.selectExpr(
        *[f"{update_exprs.get(name, name)} AS {name}" for name in tasks.columns]
    )


def summarize_work(items: DataFrame, now: datetime | Column) -> DataFrame:
    """Build transition summaries from processed work items.

    Each item counts as one attempt, and a task's last item determines its status.
    """
    cases = " ".join(
        f"WHEN '{status}' THEN '{kind}'"
        for kind, status in STATUS_BY_TRANSITION.items()
    )
    transition = F.struct(
        time_column(now).alias("occurred_at"),
        F.expr(f"CASE task_status {cases} END AS kind"),
        F.expr("CAST(NULL AS STRING) AS worker_id"),
        F.expr("CAST(NULL AS STRING) AS reservation_ref"),
        F.expr("error AS error_msg"),
    )
    return items.groupBy(F.col("task_id").alias("id")).agg(
        F.max_by(transition, "turn").alias("last"),
        F.max(time_column(now)).alias("reserved_at"),
        F.count("*").alias("reserves"),
    )


def get_latest_statuses(transitions: DataFrame) -> DataFrame:
    """Return the `new_status` set by the latest transition per task `id`. Supports streaming."""
    status = _status_after("max_by(kind, struct(occurred_at, transition_id))")
    return (
        transitions.where(F.col("kind").isin(*STATUS_BY_TRANSITION))
        .groupBy(F.col("task_id").alias("id"))
        .agg(F.expr(status).alias("new_status"))
    )


def with_statuses(
    tasks: DataFrame, statuses: DataFrame, how: str = "left"
) -> DataFrame:
    """Return each task's `id`, `root_id` and `status`, overridden by `new_status` if present."""
    joined = tasks.select("id", "root_id", "status").join(statuses, "id", how)
    return joined.withColumn("status", F.coalesce("new_status", "status"))


def tree_progress(tasks: DataFrame) -> DataFrame:
    """Count tasks by status for each stored `root_id` and flag fully completed trees."""
    count_exprs = [
        F.expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES
    ]
    trees = tasks.where("root_id IS NOT NULL").groupBy("root_id")
    return trees.agg(F.count("*").alias("tasks"), *count_exprs).selectExpr(
        "*", _TREE_COMPLETED
    )


def update_tree_progress(progress: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Return updated progress rows for trees whose tasks changed from `status` to `new_status`."""
    delta_exprs = [
        f"count_if(new_status = '{s}') - count_if(status = '{s}') AS {s}"
        for s in STATUSES
    ]
    tree_deltas = status_changes.groupBy("root_id").agg(
        F.expr(f"struct({', '.join(delta_exprs)}) AS gain")
    )
    count_exprs = [f"{status} + gain.{status} AS {status}" for status in STATUSES]
    joined = lookup_join(tree_deltas, progress, "root_id", "inner", costly=True)
    return joined.selectExpr("root_id", "tasks", *count_exprs).selectExpr(
        "*", _TREE_COMPLETED
    )


def attempts(tasks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return one attempt per reservation of a stored task, ending at the task's next transition."""
    history = with_running_aggregates(
        filter_known_transitions(transitions).drop("reservation_ref"),
        ["task_id"],
        ["occurred_at", "transition_id"],
        earlier=sum_before(F.expr("if(kind = 'reserve', 1, 0)")),
        next=min_after(F.struct("occurred_at", "transition_id", "kind", "error_msg")),
    )
    reservations = history.where("kind = 'reserve'")
    stored_attempts = tasks.selectExpr("id AS task_id", "attempts")
    outcome = """CASE next.kind WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed'
        WHEN 'retry' THEN 'retried' WHEN 'reserve' THEN 'abandoned' ELSE 'running' END"""
    duration = micros_between(F.col("occurred_at"), F.col("next.occurred_at"))
    return lookup_join(
        reservations, stored_attempts, "task_id", "inner", row_id="transition_id"
    ).select(
        "task_id",
        F.expr("CAST(attempts + earlier + 1 AS INT) AS attempt"),
        "worker_id",
        F.col("occurred_at").alias("started_at"),
        F.expr(outcome).alias("outcome"),
        F.when(F.col("next.kind") != "reserve", duration).alias("duration_us"),
        F.expr("if(next.kind IN ('fail', 'retry'), next.error_msg, NULL) AS error_msg"),
    )


def summarize_failures(tasks: DataFrame) -> DataFrame:
    """Count failed and retrying tasks by hook, repository and error."""
    failed_or_retrying = tasks.where("status IN ('failed', 'retry_scheduled')")
    return (
        with_payload_fields(failed_or_retrying, F.col("payload_ref"))
        .groupBy("hook", "repository", "last_error")
        .agg(
            F.expr("count_if(status = 'failed') AS failed"),
            F.expr("count_if(status = 'retry_scheduled') AS retrying"),
            F.sum("attempts").alias("attempts"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
        )
    )


def compute_latency_percentiles(tasks: DataFrame) -> DataFrame:
    """Compute creation-to-completion latency percentiles, in seconds, per hook and day.

    Percentiles come from a mergeable sketch whose rank error is at most 0.01%.
    """
    latency_seconds = seconds_between(F.col("created_at"), F.col("finished_at"))
    return (
        tasks.where("status = 'completed' AND finished_at >= created_at")
        .groupBy("hook", F.col("created_at").cast("date").alias("created_date"))
        .agg(
            F.count("*").alias("tasks"),
            F.percentile_approx(latency_seconds, [0.5, 0.95, 0.99], 10_000).alias(
                "percentiles"
            ),
            F.max(latency_seconds).alias("max_seconds"),
        )
        .selectExpr(
            "hook",
            "created_date",
            "tasks",
            "percentiles[0] AS p50_seconds",
            "percentiles[1] AS p95_seconds",
            "percentiles[2] AS p99_seconds",
            "max_seconds",
        )
    )


def with_linked_task(documents: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the linked task's `task_status`, `attempts` and `last_error` to documents.

    The status is `none` if `flux_task_id` is null and `missing` if it matches no task. `has_task`
    distinguishes these sentinel values from stored statuses of the same name.
    """
    task_states = tasks.selectExpr(
        "id AS flux_task_id", "status", "attempts", "last_error"
    )
    return lookup_join(documents, task_states, "flux_task_id", row_id="id").selectExpr(
        "* EXCEPT (status)",
        "status IS NOT NULL AS has_task",
        "coalesce(status, if(flux_task_id IS NULL, 'none', 'missing')) AS task_status",
    )


def find_orphan_documents(documents: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return documents with no embedding and no unfinished linked task, along with the `reason`."""
    linked = with_linked_task(documents.where("embedding IS NULL"), tasks)
    orphans = linked.where(
        ~F.col("has_task") | F.col("task_status").isin(*FINAL_STATUSES)
    )
    reason = (
        "if(flux_task_id IS NULL, 'no_task', concat('task_', task_status)) AS reason"
    )
    return orphans.selectExpr(*documents.columns, reason)
