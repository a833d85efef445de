"""Ingest texts into the document store, deduplicating by content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.functions.text import normalized
from docvec.functions.times import time_literal
from docvec.operators import identity
from docvec.operators.tasks import build_embedding_tasks, with_new_task_id
from docvec.operators.views import with_hex_id
from docvec.plans.common import create_tasks, task_id_seed
from docvec.settings import EXAMPLE, Settings
from docvec.sources.scratch import materialize
from docvec.sources.tables import (
    CORPUS,
    CORPUS_VECTORS,
    DOCUMENTS,
    SUBMISSIONS,
    Table,
    Write,
)
from docvec.sources.warehouse import Snapshot, open_tables

RECEIPTS = Table("ingest_receipts")


def store_new_documents(
    tables: Snapshot,
    first_submissions: DataFrame,
    submissions: DataFrame,
    settings: Settings,
) -> list[Write]:
    """Build writes that append new documents without vectors, each with a task and a message."""
    now = settings.clock()
    with_task_ids = with_new_task_id(
        first_submissions.where("is_new"), task_id_seed(tables, now)
    )
    documents = identity.with_submitted_text(with_task_ids, submissions)
    tasks = build_embedding_tasks(with_task_ids, settings, now)
    return [DOCUMENTS.append(documents), *create_tasks(tables, tasks, now)]


def ingest_texts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Store each new text under its content id and enqueue its embedding task.

    Returns one receipt per submission with its tracking id. Documents, tasks and messages are
    committed atomically, so a rerun either writes everything or finds every text already stored.
    """
    tables = open_tables(spark, source, target)
    submissions = tables.read(SUBMISSIONS)
    submitted_ids = materialize(identity.submitted_ids(submissions, settings.id_key))
    first_submissions = materialize(
        identity.get_first_submissions(submitted_ids, tables.read(DOCUMENTS))
    )
    writes = store_new_documents(tables, first_submissions, submissions, settings)
    receipts = identity.build_receipts(submitted_ids, first_submissions)
    return tables.commit(*writes, RECEIPTS.replace(receipts)).read(RECEIPTS)


def duplicate_check(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Flag submissions whose content id already exists in the store. This job is read-only."""
    tables = open_tables(spark, source, target)
    submissions = tables.read(SUBMISSIONS)
    documents = tables.read(DOCUMENTS)
    return identity.flag_duplicates(submissions, documents, settings.id_key)


def text_normalize(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Return each submission's normalized text, which shows why two texts count as duplicates."""
    submissions = open_tables(spark, source, target).read(SUBMISSIONS)
    return (
        submissions.select("submission_id", "text")
        .distinct()
        .withColumn("normalized", normalized("text"))
        .selectExpr("submission_id", "normalized", "NOT normalized <=> text AS changed")
    )


def dedup_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Deduplicate a corpus by content, keeping the first row and counting copies and variants."""
    corpus = open_tables(spark, source, target).read(CORPUS)
    return with_hex_id(identity.deduplicate_contents(corpus, settings.id_key))


def load_corpus_with_vectors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Initialize a document store from a corpus and its precomputed vectors.

    If the first occurrence of a document has no vector, a duplicate's vector can be used.
    """
    tables = open_tables(spark, source, target)
    if tables.has(DOCUMENTS):
        raise ValueError(f"{target} already holds a document store")
    documents = materialize(
        identity.contents_with_vectors(
            tables.read(CORPUS),
            tables.read(CORPUS_VECTORS),
            settings.id_key,
            settings.embedding_size,
        )
    )
    metadata_columns = {
        "created": time_literal(settings.clock()),
        "flux_task_id": F.lit(None),
    }
    tables.commit(DOCUMENTS.replace(documents.withColumns(metadata_columns)))
    return with_hex_id(documents)
