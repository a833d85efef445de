"""Run ingestion, embedding and search as one restartable job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docvec.functions.ids import to_hex
from docvec.functions.payloads import build_document_payload
from docvec.operators.embedding import embed_pending
from docvec.operators.joins import lookup_join
from docvec.operators.ordering import with_row_number
from docvec.plans.common import (
    acknowledge,
    resolve_embedder,
    finish_tasks,
    store_vectors,
)
from docvec.plans.ingest import ingest_texts
from docvec.plans.search import search_answers
from docvec.settings import EXAMPLE, Settings
from docvec.sources.tables import DOCUMENTS, TASKS
from docvec.sources.warehouse import Snapshot, Warehouse


def ingest_embed_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Ingest new texts, embed all pending documents, and run the text queries.

    Each stage is idempotent and reads the previous stage's committed output, so the job can be
    restarted after an interruption at any point.
    """
    warehouse = Warehouse(spark, source, target)
    ingest_texts(spark, source, warehouse.target, settings)
    _embed_and_finish_tasks(warehouse.snapshot(), settings)
    return search_answers(spark, source, warehouse.target, settings).drop(
        "source_items"
    )


def _embed_and_finish_tasks(tables: Snapshot, settings: Settings) -> None:
    """Embed all pending documents and mark their pending embedding tasks completed or failed."""
    now = settings.clock()
    embedder = resolve_embedder(tables, settings)
    attempts = embed_pending(tables.read(DOCUMENTS), embedder, settings.embedding_size)
    results = attempts.where("outage IS NOT TRUE").select(
        F.col("flux_task_id").alias("task_id"),
        build_document_payload(to_hex("id"), settings.repository).alias("own_payload"),
        F.expr("if(outcome = 'embedded', 'completed', 'failed') AS task_status"),
        F.col("id").alias("turn"),
        "error",
    )
    dedup_window = Window.partitionBy("task_id", "own_payload").orderBy("own_payload")
    results = results.where("task_id IS NOT NULL").withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    pending_tasks = (
        tables.read(TASKS)
        .where((F.col("status") == "pending") & (F.col("hook") == settings.embed_hook))
        .selectExpr(
            "id AS task_id",
            "payload_ref",
            "queue_ref AS message_id",
            "struct(*) AS task",
        )
    )
    # Spark adds the per-document payload to the join key, so a shared task id causes no skew.
    linked = lookup_join(results, pending_tasks, "task_id", "inner")
    items = with_row_number(linked.where("payload_ref = own_payload"), "item")
    tables.commit(
        store_vectors(attempts.where("embedding IS NOT NULL"), settings),
        finish_tasks(tables, items, now, items.where("copy = 1").select("task.*")),
        acknowledge(tables, items.where("message_id IS NOT NULL"), settings, now),
    )
