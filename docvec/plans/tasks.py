"""Task store jobs: enqueue tasks, apply transitions, and report on tasks and task trees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.functions.payloads import with_payload_fields
from docvec.operators import task_trees
from docvec.operators import tasks as task_ops
from docvec.operators.joins import lookup_join
from docvec.operators.ordering import with_row_number
from docvec.operators.views import with_hex_id
from docvec.plans.common import create_tasks, record_applied, get_unapplied_rows
from docvec.settings import EXAMPLE, Settings
from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import materialize
from docvec.sources.tables import (
    DOCUMENTS,
    LONG,
    STRING,
    TASK_REQUESTS,
    TASKS,
    TIME,
    TRANSITIONS,
    Table,
    Write,
    columns,
)
from docvec.sources.warehouse import Snapshot, open_tables

ENQUEUE_OUTCOMES = Table("enqueue_outcomes")

# Latest transition and reservation per task, so late-arriving events cannot overwrite newer state.
LAST_TASK_TRANSITIONS = Table(
    "task_turns",
    columns(
        id=STRING,
        last_turn=columns(occurred_at=TIME, transition_id=LONG),
        last_reserved_at=TIME,
    ),
    key="id",
    starts_empty=True,
)


def enqueue_tasks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Create the requested tasks with their root ids and publish them to the queue.

    Returns each request's outcome. Tasks and messages are committed atomically, so a rerun either
    writes everything or finds that every task already exists.
    """
    tables = open_tables(spark, source, target)
    requests = tables.read(TASK_REQUESTS)
    new_tasks = materialize(
        task_ops.build_requested_tasks(requests, tables.read(TASKS))
    )
    outcomes = task_ops.get_enqueue_outcomes(requests, new_tasks)
    writes = create_tasks(tables, new_tasks, settings.clock())
    return tables.commit(*writes, ENQUEUE_OUTCOMES.replace(outcomes)).read(
        ENQUEUE_OUTCOMES
    )


def transition_writes(tables: Snapshot, transitions: DataFrame) -> list[Write]:
    """Build the writes that apply transitions idempotently across batch and streaming runs.

    Only reservations increment a counter, so only they are tracked individually. For all other
    kinds, tracking each task's latest transition is enough.
    """
    new_reservations = get_unapplied_rows(
        tables, TRANSITIONS, transitions.where("kind = 'reserve'")
    )
    other_transitions = transitions.where("kind != 'reserve'")
    summaries = task_ops.summarize_transitions(
        other_transitions.unionByName(new_reservations)
    )
    updates = materialize(
        task_ops.drop_superseded_transitions(
            summaries, tables.read(LAST_TASK_TRANSITIONS)
        )
    )
    return [
        TASKS.update(task_ops.get_updated_tasks(tables.read(TASKS), updates)),
        LAST_TASK_TRANSITIONS.merge(updates),
        record_applied(TRANSITIONS, new_reservations),
    ]


def apply_task_transitions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Apply a transition log to the task store and return every task's state.

    The result is the same however the log is split across runs: no attempt is counted twice, and
    a late-arriving transition never overrides a newer one.
    """
    tables = open_tables(spark, source, target)
    updated_tables = tables.commit(*transition_writes(tables, tables.read(TRANSITIONS)))
    return updated_tables.read(TASKS).select("id", *task_ops.STATE_COLUMNS)


def task_get(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Fetch the stored record of every task referenced in the transition log."""
    tables = open_tables(spark, source, target)
    task_ids = tables.read(TRANSITIONS).selectExpr("task_id AS id").distinct()
    return lookup_join(tables.read(TASKS), task_ids, "id", "left_semi")


def task_unfinished(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """List tasks with a non-terminal status, oldest first, so they can be resumed."""
    tasks = task_ops.filter_unfinished(open_tables(spark, source, target).read(TASKS))
    output_columns = [
        "plugin_id",
        "hook",
        "status",
        "created_at",
        "attempts",
        "worker_id",
    ]
    ranked = with_row_number(
        tasks.select("id", *output_columns).orderBy("created_at", "id")
    )
    return ranked.select("id", "position", *output_columns)


def task_children(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """List the direct children of every parent in creation order."""
    tasks = open_tables(spark, source, target).read(TASKS)
    output_columns = ["hook", "status", "created_at"]
    ranked = task_trees.rank_children(tasks.select("id", "parent_id", *output_columns))
    return ranked.select("id", "parent_id", "position", "children", *output_columns)


def task_descendants(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """List the descendants of every task in depth-first order."""
    return task_trees.get_descendants(open_tables(spark, source, target).read(TASKS))


def task_root_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Traverse every task's parent links to detect incorrect roots, missing parents and cycles."""
    return task_trees.resolve_task_roots(open_tables(spark, source, target).read(TASKS))


def task_status_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Report each task with its descendant rollup, plus missing tasks referenced by documents."""
    tables = open_tables(spark, source, target)
    linked_ids = tables.read(DOCUMENTS).select("flux_task_id")
    return task_trees.build_status_report(tables.read(TASKS), linked_ids)


def task_status_lookup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    ids: str | Sequence[str] | DataFrame | None = None,
    with_descendants: bool = True,
) -> DataFrame:
    """Report the status, rollup and descendants of the given tasks, such as a single import.

    `ids` is a single id, a list or a single-column DataFrame, and defaults to the parent ids in
    `task_requests`. A task's own row has position 0, and its descendants follow depth-first.
    """
    tables = open_tables(spark, source, target)
    if ids is None:
        ids = tables.read(TASK_REQUESTS).select("parent_id").where("parent_id != ''")
    elif not isinstance(ids, DataFrame):
        ids = create_local_dataframe(
            spark, zip([ids] if isinstance(ids, str) else ids), columns(id=STRING)
        )
    return task_trees.get_task_statuses(
        tables.read(TASKS), ids, with_descendants=with_descendants
    )


def task_tree_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Compute each task tree's progress using the latest statuses from the transition log."""
    tables = open_tables(spark, source, target)
    statuses = task_ops.get_latest_statuses(tables.read(TRANSITIONS))
    return task_ops.tree_progress(task_ops.with_statuses(tables.read(TASKS), statuses))


def task_attempt_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Reconstruct each attempt's worker, duration and outcome from the transition log."""
    tables = open_tables(spark, source, target)
    return task_ops.attempts(tables.read(TASKS), tables.read(TRANSITIONS))


def task_failure_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Group failed and retrying tasks by hook, repository and error to identify blockers."""
    return task_ops.summarize_failures(open_tables(spark, source, target).read(TASKS))


def task_latency_percentiles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Compute creation-to-completion latency percentiles per hook and day."""
    return task_ops.compute_latency_percentiles(
        open_tables(spark, source, target).read(TASKS)
    )


def task_document_link(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Join each document to its task's state and flag orphans (no embedding and no task)."""
    tables = open_tables(spark, source, target)
    documents = tables.read(DOCUMENTS)
    links = documents.selectExpr(
        "id", "flux_task_id", "embedding IS NOT NULL AS embedded"
    )
    joined = task_ops.with_linked_task(links, tables.read(TASKS)).selectExpr(
        *links.columns,
        "task_status",
        "attempts",
        "last_error",
        "NOT embedded AND NOT has_task AS orphan",
    )
    return with_hex_id(joined)


def payload_ref_parse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Parse each task's JSON payload into columns that identify the referenced record."""
    parsed = with_payload_fields(
        open_tables(spark, source, target).read(TASKS), F.col("payload_ref")
    )
    return parsed.select("id", "hook", "shape", "repository", "ref_id", "track_id")
