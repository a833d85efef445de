"""Helpers shared by multiple jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.operators.embedders import Embedder, TableEmbedder
from docvec.operators.joins import filter_new_records
from docvec.operators.messages import (
    assign_message_ids,
    build_envelope,
    build_consumer_events,
)
from docvec.operators.tasks import get_updated_tasks, summarize_work
from docvec.settings import Settings
from docvec.sources.scratch import materialize
from docvec.sources.store_files import IncompatibleStore
from docvec.sources.tables import (
    DOCUMENTS,
    MESSAGES,
    QUEUE_EVENTS,
    TASKS,
    TEXT_VECTORS,
    Table,
    Write,
)
from docvec.sources.warehouse import Snapshot

_EMBEDDING_SIZE = "embedding_size"


def resolve_embedder(
    tables: Snapshot, settings: Settings, *, resizing: bool = False
) -> Embedder:
    """Return the configured embedder, falling back to a lookup table of precomputed vectors.

    Raises IncompatibleStore if the stored and configured embedding sizes differ, unless `resizing`.
    """
    size = settings.embedding_size
    stored_size = tables.marks.get(_EMBEDDING_SIZE)
    if size and stored_size and stored_size.value not in (None, size) and not resizing:
        raise IncompatibleStore(
            f"the store's vectors have {stored_size.value} elements, not {size}; run reembed_store"
        )
    return settings.embedder or TableEmbedder(tables.read(TEXT_VECTORS))


def store_vectors(documents: DataFrame, settings: Settings) -> Write:
    """Return a write that updates newly embedded documents and records the embedding size."""
    return DOCUMENTS.update(documents).marking(
        {_EMBEDDING_SIZE: settings.embedding_size}
    )


def _ledger_table(log: Table) -> Table:
    """Return the table that tracks the ids and timestamps of a log's applied rows."""
    return Table(f"applied_{log.name}", log.schema[:2])


def get_unapplied_rows(
    tables: Snapshot, log: Table, rows: DataFrame | None = None
) -> DataFrame:
    """Return rows not marked as applied by an earlier commit. `rows` defaults to the full log."""
    rows = tables.read(log) if rows is None else rows
    ledger = _ledger_table(log)
    if not tables.has(ledger):
        return rows
    return filter_new_records(rows, tables.read(ledger), ledger.schema.names)


def record_applied(log: Table, rows: DataFrame) -> Write:
    """Return a write that marks rows as applied, so reruns skip them even if the log has grown."""
    ledger = _ledger_table(log)
    return ledger.append(rows.select(*ledger.schema.names).distinct())


def task_id_seed(tables: Snapshot, now: datetime) -> str:
    """Return a seed that makes generated task ids unique to this commit."""
    return f"{tables.version}/{now.isoformat()}"


def create_tasks(tables: Snapshot, tasks: DataFrame, now: datetime) -> list[Write]:
    """Return writes that insert tasks as pending and publish one message each, in `turn` order."""
    queued = materialize(
        assign_message_ids(tasks, ["turn"], tables.read(MESSAGES), now)
    )
    pending_tasks = queued.selectExpr(
        "*", "'pending' AS status", "0 AS attempts", "message_id AS queue_ref"
    )
    messages = queued.select("message_id", build_envelope("id", F.col("available_at")))
    return [TASKS.append(pending_tasks), MESSAGES.append(messages)]


def finish_tasks(
    tables: Snapshot,
    items: DataFrame,
    now: datetime | Column,
    tasks: DataFrame | None = None,
) -> Write:
    """Return a write that updates task attempts, statuses and errors from processed work items.

    Pass `tasks` if they have already been read, to avoid another scan of the task store.
    """
    summaries = summarize_work(items.where("task_status IS NOT NULL"), now)
    return TASKS.update(
        get_updated_tasks(tables.read(TASKS) if tasks is None else tasks, summaries)
    )


def acknowledge(
    tables: Snapshot, items: DataFrame, settings: Settings, now: datetime
) -> Write:
    """Return a write that appends `deliver` and `ack` events for each processed item's message."""
    event_kinds = [F.lit("deliver"), F.lit("ack")]
    event_log = tables.read(QUEUE_EVENTS)
    processed = items.where("task_status IS NOT NULL")
    return QUEUE_EVENTS.append(
        build_consumer_events(
            processed, event_kinds, event_log, settings.worker_id, now
        )
    )
