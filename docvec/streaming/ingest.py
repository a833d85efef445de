"""Streaming ingestion and embedding of documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from docvec.functions.ids import to_hex
from docvec.functions.payloads import build_document_payload
from docvec.operators.embedding import tasks_to_work_items, process_work_items
from docvec.operators.identity import get_first_submissions, submitted_ids
from docvec.operators.joins import lookup_join
from docvec.operators.tasks import filter_unfinished, with_linked_task
from docvec.operators.views import with_hex_id
from docvec.plans.common import (
    acknowledge,
    resolve_embedder,
    finish_tasks,
    store_vectors,
)
from docvec.plans.ingest import store_new_documents
from docvec.settings import EXAMPLE, Settings
from docvec.sources.scratch import materialize
from docvec.sources.tables import (
    BINARY,
    DOCUMENTS,
    LONG,
    MESSAGES,
    QUEUE_EVENTS,
    SUBMISSIONS,
    TASKS,
    Table,
    Write,
    columns,
)
from docvec.sources.warehouse import Snapshot, Warehouse, commit_version
from docvec.streaming.runner import (
    UNTIL_CAUGHT_UP,
    FeedConfig,
    resolve_batch_rows,
    batch_writer,
    read_log_stream,
    run_streams,
)

# Maps each document stored by the stream to its source submission.
INGESTED = Table(
    "ingested_submissions", columns(id=BINARY, submission_id=LONG), starts_empty=True
)

_INGEST, _EMBEDDING = "ingest", "task_embedding"


def _with_log_tail(log_table: Table, tables: Snapshot, stream_name: str) -> Snapshot:
    """Return a snapshot with enough of the log for a stream to assign its next IDs.

    IDs appended by the stream's last batch exceed all earlier IDs, so older rows can be skipped.
    """
    if (last_mark := tables.marks.get(stream_name)) is None:
        return tables
    before, after = map(
        tables.warehouse.snapshot, (last_mark.version - 1, last_mark.version)
    )
    return (
        tables
        if before.parts_of(log_table) == after.parts_of(log_table)
        else tables.since(last_mark.version)
    )


def _get_task_documents(
    tasks: DataFrame, recent_tables: Snapshot, tables: Snapshot, settings: Settings
) -> DataFrame:
    """Return the recent documents if every embedding task was created for one, otherwise all."""
    documents = recent_tables.read(DOCUMENTS)
    payload = build_document_payload(to_hex("id"), settings.repository).alias(
        "payload_ref"
    )
    linked_tasks = documents.select(documents["flux_task_id"].alias("task_id"), payload)
    unmatched = tasks_to_work_items(tasks, settings).join(
        linked_tasks, linked_tasks.columns, "left_anti"
    )
    return tables.read(DOCUMENTS) if unmatched.count() else documents


def ingest_writer(
    warehouse: Warehouse, settings: Settings, feed: FeedConfig
) -> DataStreamWriter:
    """Build a stream writer that stores new documents as they arrive.

    Submissions are deduplicated against the document store, so the stream is stateless, needs no
    watermark, and detects duplicates however late they arrive.
    """

    def process_batch(tables: Snapshot, batch: DataFrame) -> list[Write]:
        first_submissions = get_first_submissions(
            submitted_ids(batch, settings.id_key), tables.read(DOCUMENTS)
        )
        new_submissions = materialize(first_submissions).where("is_new")
        queue_snapshot = _with_log_tail(MESSAGES, tables, _INGEST)
        return [
            *store_new_documents(queue_snapshot, new_submissions, batch, settings),
            INGESTED.append(new_submissions),
        ]

    return batch_writer(
        warehouse,
        _INGEST,
        read_log_stream(warehouse, SUBMISSIONS, feed),
        process_batch,
        feed,
    )


def embedding_writer(
    warehouse: Warehouse, settings: Settings, feed: FeedConfig
) -> DataStreamWriter:
    """Build a stream writer that embeds the documents referenced by new tasks.

    The stream reads the warehouse's commit files, so it sees only committed tasks and never a
    partially written folder. Its updates commute with the appends of a concurrent ingest.

    Each batch looks up its tasks only in data written since its oldest commit. Documents are
    looked up there first, falling back to the full table.
    """

    def process_batch(tables: Snapshot, batch: DataFrame) -> list[Write]:
        if (added_tasks := resolve_batch_rows(warehouse, TASKS, batch)) is None:
            return []
        recent_tables = tables.since(min(commit.version for commit in batch.collect()))
        unfinished_ids = filter_unfinished(recent_tables.read(TASKS)).select("id")
        work_items = tasks_to_work_items(
            lookup_join(added_tasks, unfinished_ids, "id", "left_semi"), settings
        )
        documents = _get_task_documents(added_tasks, recent_tables, tables, settings)
        result = process_work_items(
            work_items, documents, resolve_embedder(tables, settings), settings
        )
        outcomes = materialize(
            result.items.select(
                "task_id", "message_id", "turn", "item", "task_status", "error"
            )
        )
        now = settings.clock()
        return [
            store_vectors(result.documents, settings),
            finish_tasks(recent_tables, outcomes, now),
            acknowledge(
                _with_log_tail(QUEUE_EVENTS, tables, _EMBEDDING),
                outcomes,
                settings,
                now,
            ),
        ]

    task_commits = warehouse.appends(TASKS, feed.max_commits).select(
        "folder", commit_version()
    )
    return batch_writer(warehouse, _EMBEDDING, task_commits, process_batch, feed)


def downstream_config(feed: FeedConfig) -> FeedConfig:
    """Return the feed config for a downstream stream that must not stop before its upstream."""
    return FeedConfig(every_seconds=feed.every_seconds or 0.1)


def _ingested_documents(tables: Snapshot) -> DataFrame:
    """Return the documents stored by the stream. All come from commits, so the input is skipped."""
    return lookup_join(
        tables.read(INGESTED), tables.since(1).read(DOCUMENTS), "id", "inner"
    )


def stream_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Ingest a stream of texts, deduplicating by content and enqueuing embedding tasks.

    Returns the documents stored by the stream, each with its source submission.
    """
    warehouse = Warehouse(spark, source, target)
    run_streams(spark, ingest_writer(warehouse, settings, feed))
    documents = _ingested_documents(warehouse.snapshot())
    return with_hex_id(documents.select("id", "submission_id", "text", "created"))


def stream_ingest_embed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
    embed_only: bool = False,
) -> DataFrame:
    """Run ingestion and embedding concurrently, so ingestion never blocks on the embedder.

    Each stage has its own checkpoint and can run alone: ingestion via `stream_ingest`, embedding
    with `embed_only`. Returns the ingested documents with their embeddings and task statuses.
    """
    warehouse = Warehouse(spark, source, target)
    if embed_only:
        run_streams(spark, embedding_writer(warehouse, settings, feed))
    else:
        ingest = ingest_writer(warehouse, settings, feed)
        run_streams(
            spark,
            ingest,
            follower=embedding_writer(warehouse, settings, downstream_config(feed)),
        )
    tables = warehouse.snapshot()
    documents = _ingested_documents(tables).select(
        "id", "text", "embedding", "flux_task_id"
    )
    documents_with_tasks = with_linked_task(materialize(documents), tables.read(TASKS))
    return with_hex_id(
        documents_with_tasks.select("id", "text", "embedding", "task_status")
    )
