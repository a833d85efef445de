"""Embed ingested documents from the queue, from the task store, or as a batch backfill."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.functions.ids import to_hex
from docvec.functions.text import token_count
from docvec.functions.vectors import is_valid, vector_status
from docvec.operators import deliveries, embedding
from docvec.operators.embedders import RemoteEmbedder, TokenHashEmbedder
from docvec.operators.messages import is_due
from docvec.operators.tasks import (
    build_embedding_tasks,
    find_orphan_documents,
    filter_unfinished,
    with_new_task_id,
)
from docvec.operators.views import with_hex_id
from docvec.plans.common import (
    acknowledge,
    create_tasks,
    resolve_embedder,
    finish_tasks,
    store_vectors,
    task_id_seed,
)
from docvec.settings import EXAMPLE, Settings
from docvec.sources.scratch import materialize
from docvec.sources.sizes import ensure_parallelism
from docvec.sources.tables import (
    CORPUS,
    DOCUMENTS,
    MESSAGES,
    QUEUE_EVENTS,
    TASKS,
    TEXT_VECTORS,
    Table,
)
from docvec.sources.warehouse import Snapshot, open_tables

DRAIN_OUTCOMES = Table("drain_outcomes")


def embed_worker_drain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Process all ready embedding messages and return the outcome of each.

    Vectors, task states and acks are committed atomically, so a restart processes exactly the
    unacknowledged messages. An invalid message fails only its own task. A message affected by a
    model service outage has a null `task_status` and stays in the queue for the next run.
    """
    tables = open_tables(spark, source, target)
    now = settings.clock()
    messages = embedding.embedding_messages(tables.read(MESSAGES), settings)
    due_items = embedding.messages_to_work_items(messages.where(is_due(now)))
    items = deliveries.waiting_messages(due_items, tables.read(QUEUE_EVENTS))
    embedder = resolve_embedder(tables, settings)
    processed = embedding.process_work_items(
        items, tables.read(DOCUMENTS), embedder, settings
    )
    outcomes = processed.items.select(
        "message_id", "task_id", "outcome", "task_status", "embedding"
    )
    return tables.commit(
        store_vectors(processed.documents, settings),
        finish_tasks(tables, processed.items, now),
        acknowledge(tables, processed.items, settings, now),
        DRAIN_OUTCOMES.replace(outcomes),
    ).read(DRAIN_OUTCOMES)


def embed_unfinished_tasks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Process unfinished embedding tasks directly from the task store, e.g. after queue loss."""
    tables = open_tables(spark, source, target)
    items = embedding.tasks_to_work_items(
        filter_unfinished(tables.read(TASKS)), settings
    )
    embedder = resolve_embedder(tables, settings)
    processed = embedding.process_work_items(
        items, tables.read(DOCUMENTS), embedder, settings
    )
    task_write = finish_tasks(tables, processed.items, settings.clock())
    tables.commit(store_vectors(processed.documents, settings), task_write)
    return processed.items.select(
        "task_id",
        to_hex("id").alias("doc_id"),
        "outcome",
        F.coalesce("task_status", "status").alias("status"),
        F.expr("attempts + if(outage, 0, 1) AS attempts"),
    )


def pending_embeddings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Return the documents that have no embedding yet."""
    documents = open_tables(spark, source, target).read(DOCUMENTS)
    return with_hex_id(embedding.filter_pending(documents).drop("embedding"))


def _embed_and_commit(
    tables: Snapshot, documents: DataFrame, settings: Settings
) -> tuple[Snapshot, DataFrame]:
    """Embed and commit the pending `documents`. Return the new snapshot and all attempts."""
    embedder = resolve_embedder(tables, settings)
    attempts = embedding.embed_pending(documents, embedder, settings.embedding_size)
    return (
        tables.commit(store_vectors(attempts.where("embedding IS NOT NULL"), settings)),
        attempts,
    )


def backfill_embedding(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Backfill missing vectors in one batch, bypassing the queue. Existing vectors are preserved.

    Returns every document's `outcome` and vector.
    """
    tables = open_tables(spark, source, target)
    _, attempts = _embed_and_commit(tables, tables.read(DOCUMENTS), settings)
    existing = tables.read(DOCUMENTS).where("embedding IS NOT NULL")
    existing = existing.selectExpr("id", "'already_present' AS outcome", "embedding")
    return with_hex_id(existing.union(attempts.select(*existing.columns)))


def embed_with_remote_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    slice_rows: int = 200_000,
) -> DataFrame:
    """Embed the pending documents through the configured model service and store the vectors.

    Calls are billed, so vectors are committed in batches of about `slice_rows`, and a lost Spark
    task recomputes only its part of one batch. Returns each pending document's `outcome` and
    `error`. Failed documents stay pending, so a rerun retries only those.
    """
    if not isinstance(settings.embedder, RemoteEmbedder):
        raise ValueError("the settings name no model service")
    tables = open_tables(spark, source, target)
    results = []
    pending = embedding.filter_pending(tables.read(DOCUMENTS))
    num_slices = max(math.ceil(pending.count() / slice_rows), 1)
    pending = pending.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(num_slices)))
    pending = materialize(pending.orderBy("slice"))
    for slice_id in range(num_slices):
        tables, attempts = _embed_and_commit(
            tables, pending.where(F.col("slice") == slice_id), settings
        )
        results.append(attempts.select("id", "outcome", "error", "embedding"))
    return with_hex_id(reduce(DataFrame.union, results))


def reembed_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Replace or clear vectors that are invalid for the configured size, preserving valid ones."""
    tables = open_tables(spark, source, target)
    size = settings.embedding_size
    documents = tables.read(DOCUMENTS)
    vector = F.col("embedding")
    embedder = resolve_embedder(tables, settings, resizing=True)
    reembedded = embedding.reembed_invalid(documents, embedder, size)
    tables.commit(store_vectors(reembedded, settings))
    unchanged = documents.where(vector.isNull() | is_valid(vector, size)).selectExpr(
        "id",
        "array_size(embedding) AS old_size",
        "if(embedding IS NULL, 'pending', 'kept') AS action",
        "embedding",
    )
    action_expr = "if(embedding IS NULL, 'cleared', 'replaced')"
    return with_hex_id(
        unchanged.union(
            reembedded.selectExpr("id", "old_size", action_expr, "embedding")
        )
    )


def requeue_orphan_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Enqueue a new task for each document with no vector and no unfinished embedding task."""
    tables = open_tables(spark, source, target)
    now = settings.clock()
    orphans = find_orphan_documents(tables.read(DOCUMENTS), tables.read(TASKS))
    orphans = orphans.withColumn("old_task_id", F.col("flux_task_id"))
    relinked = materialize(with_new_task_id(orphans, task_id_seed(tables, now)))
    tasks = build_embedding_tasks(relinked, settings, now)
    tables.commit(DOCUMENTS.update(relinked), *create_tasks(tables, tasks, now))
    report = relinked.selectExpr(
        "id", "old_task_id", "reason", "flux_task_id AS new_task_id"
    )
    return with_hex_id(report)


def embed_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Embed a whole corpus with the configured embedder, defaulting to `TokenHashEmbedder`."""
    corpus = open_tables(spark, source, target).read(CORPUS)
    size = settings.embedding_size
    embedder = settings.embedder or TokenHashEmbedder(size or TokenHashEmbedder.size)
    with_token_counts = ensure_parallelism(corpus).withColumn(
        "n_tokens", token_count("text")
    )
    embedded = embedding.embed(with_token_counts, embedder, size, "doc_id")
    return embedded.select("doc_id", "n_tokens", "embedding")


def embedding_validate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Validate each embedder response and report whether it can be stored and, if not, why."""
    responses = open_tables(spark, source, target).read(TEXT_VECTORS)
    validated = responses.withColumn(
        "verdict", vector_status(F.col("embedding"), settings.embedding_size)
    )
    return validated.selectExpr(
        "text",
        "array_size(embedding) AS size",
        "verdict",
        "if(verdict = 'ok', embedding, NULL) AS embedding",
    )


def embedding_shape_audit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Count the stored vectors that are missing, malformed or unscorable."""
    documents = open_tables(spark, source, target).read(DOCUMENTS)
    return embedding.count_vectors_by_status(documents, settings.embedding_size)
