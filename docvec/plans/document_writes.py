"""Apply request logs to the document store. Each job commits only the rows it changes."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.functions.times import time_literal
from docvec.operators import mutations
from docvec.operators.tasks import build_embedding_tasks, with_new_task_id
from docvec.operators.views import with_hex_id
from docvec.plans.common import (
    create_tasks,
    record_applied,
    task_id_seed,
    get_unapplied_rows,
)
from docvec.settings import EXAMPLE, Settings
from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import materialize
from docvec.sources.tables import (
    DOCUMENT_REQUESTS,
    DOCUMENTS,
    INT,
    STRING,
    Table,
    Write,
    columns,
)
from docvec.sources.warehouse import Snapshot, open_tables

REJECTED_REQUESTS = Table("refused_requests")
REQUEST_OUTCOMES = Table("request_outcomes")
REQUEST_HISTORY = Table("document_request_history", key="id")
INSERT_HISTORY = Table("document_inserts")

_DAILY_PREFIX = "daily/"


def _read_validated_requests(tables: Snapshot, settings: Settings) -> DataFrame:
    return mutations.validate_requests(
        tables.read(DOCUMENT_REQUESTS), settings.embedding_size
    )


def compute_request_effects(
    tables: Snapshot, requests: DataFrame
) -> tuple[mutations.MutationEffects, list[Write]]:
    """Return the effects of validated requests and the history writes for later batches or streams."""
    history = None
    if tables.has(REQUEST_HISTORY):
        history = mutations.MutationHistory(
            tables.read(REQUEST_HISTORY), tables.read(INSERT_HISTORY)
        )
    effects = mutations.compute_effects(requests, tables.read(DOCUMENTS), history)
    return effects, [
        REQUEST_HISTORY.merge(effects.history()),
        INSERT_HISTORY.append(effects.inserts),
    ]


def _build_audit_writes(requests: DataFrame) -> list[Write]:
    """Build the writes that record rejected requests and mark every request as applied."""
    rejected_write = REJECTED_REQUESTS.append(mutations.get_rejected_requests(requests))
    return [rejected_write, record_applied(DOCUMENT_REQUESTS, requests)]


def _build_request_writes(
    tables: Snapshot, raw_requests: DataFrame, settings: Settings
) -> list[Write]:
    requests = mutations.validate_requests(raw_requests, settings.embedding_size)
    effects, history_writes = compute_request_effects(tables, requests)
    return [
        DOCUMENTS.merge(effects.changes()),
        *history_writes,
        *_build_audit_writes(requests),
    ]


def apply_document_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Merge a log of inserts, partial updates and deletes, and return the updated store.

    Rejected requests are written to `refused_requests`. Requests applied by an earlier run are
    skipped, and late-arriving requests are reconciled with them in event-time order.
    """
    tables = open_tables(spark, source, target)
    writes = _build_request_writes(
        tables, get_unapplied_rows(tables, DOCUMENT_REQUESTS), settings
    )
    return with_hex_id(tables.commit(*writes).read(DOCUMENTS))


def invalidate_stale_vectors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Apply a request log, clear vectors whose text changed, and enqueue re-embedding tasks.

    Use this instead of `apply_document_requests`. Edits, cleared vectors, tasks and messages are
    committed atomically. Returns the enqueued documents with the `embedded_text` of each old vector.
    """
    tables = open_tables(spark, source, target)
    now = settings.clock()
    raw_requests = get_unapplied_rows(tables, DOCUMENT_REQUESTS)
    requests = mutations.validate_requests(raw_requests, settings.embedding_size)
    effects, history_writes = compute_request_effects(tables, requests)
    changes = effects.changes()
    stale = changes.join(mutations.find_stale_vectors(requests, effects), "id")
    queued = materialize(
        with_new_task_id(stale.drop("embedding"), task_id_seed(tables, now))
    )
    other_changes = changes.join(queued, "id", "left_anti")
    tables.commit(
        DOCUMENTS.merge(other_changes.unionByName(queued, allowMissingColumns=True)),
        *history_writes,
        *_build_audit_writes(requests),
        *create_tasks(tables, build_embedding_tasks(queued, settings, now), now),
    )
    report = queued.selectExpr(
        "id", "text", "embedded_text", "flux_task_id AS new_task_id"
    )
    return with_hex_id(report)


def document_request_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Return the outcome of each request in a mixed log when the log is applied sequentially."""
    tables = open_tables(spark, source, target)
    return mutations.get_sequential_outcomes(
        _read_validated_requests(tables, settings), tables.read(DOCUMENTS)
    )


def insert_if_absent(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Apply insert requests without overwriting existing documents, and return the inserted rows.

    The outcome of each insert is written to `request_outcomes`.
    """
    tables = open_tables(spark, source, target)
    requests = _read_validated_requests(tables, settings)
    inserted = materialize(
        mutations.get_inserted_documents(requests, tables.read(DOCUMENTS))
    )
    outcomes = mutations.get_insert_outcomes(requests, inserted)
    tables.commit(DOCUMENTS.append(inserted), REQUEST_OUTCOMES.replace(outcomes))
    return with_hex_id(inserted)


def patch_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Apply field-level updates and return the store with a `patches` count per document.

    The outcome of each update is written to `request_outcomes`.
    """
    tables = open_tables(spark, source, target)
    requests = _read_validated_requests(tables, settings)
    documents = tables.read(DOCUMENTS)
    patched = materialize(mutations.get_updated_documents(requests, documents))
    outcomes = mutations.get_snapshot_outcomes(requests, documents, "update")
    committed = tables.commit(
        DOCUMENTS.update(patched), REQUEST_OUTCOMES.replace(outcomes)
    )
    with_counts = committed.read(DOCUMENTS).join(
        patched.select("id", "patches"), "id", "left"
    )
    return with_hex_id(with_counts.fillna({"patches": 0}))


def delete_by_id(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Apply delete requests and return the remaining documents.

    The outcome of each delete is written to `request_outcomes`.
    """
    tables = open_tables(spark, source, target)
    requests = _read_validated_requests(tables, settings)
    documents = tables.read(DOCUMENTS)
    committed = tables.commit(
        DOCUMENTS.update(mutations.get_deleted_documents(requests, documents)),
        REQUEST_OUTCOMES.replace(
            mutations.get_snapshot_outcomes(requests, documents, "delete")
        ),
    )
    return with_hex_id(committed.read(DOCUMENTS))


def snapshot_commit(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Commit a request log in daily batches and return statistics for each store version.

    Version 0 is the store before the first batch. A restart skips days already committed.
    """
    tables = open_tables(spark, source, target)
    raw_requests = get_unapplied_rows(tables, DOCUMENT_REQUESTS)
    days = raw_requests.select(F.col("requested_at").cast("date")).distinct().collect()
    for (day,) in sorted(days):
        marks = {f"{_DAILY_PREFIX}{tables.version}": day.isoformat()}
        tables = tables.commit(
            *_build_request_writes(
                tables, _filter_requests_by_day(day, raw_requests), settings
            ),
            marks=marks,
        )

    daily_marks = [
        mark for name, mark in tables.marks.items() if name.startswith(_DAILY_PREFIX)
    ]
    base_version = daily_marks[0].version - 1 if daily_marks else tables.version
    documents = tables.warehouse.read_versions(
        DOCUMENTS, [base_version, *(m.version for m in daily_marks)]
    )
    version_dates = enumerate([None, *(mark.value for mark in daily_marks)])
    versions = create_local_dataframe(
        spark, version_dates, columns(version=INT, batch_date=STRING)
    )
    versions = versions.withColumn("batch_date", F.col("batch_date").cast("date"))
    return versions.join(_sizes_by_version(documents), "version", "left").fillna(0)


def _filter_requests_by_day(day: date, requests: DataFrame) -> DataFrame:
    start = datetime.combine(day, time())
    requested_at = F.col("requested_at")
    end = start + timedelta(days=1)
    return requests.where(
        (requested_at >= time_literal(start)) & (requested_at < time_literal(end))
    )


def _sizes_by_version(documents: DataFrame) -> DataFrame:
    """Compute size metrics per version, pre-aggregating by validity range before exploding."""
    metrics = {
        "n_documents": F.count("*"),
        "n_embedded": F.count("embedding"),
        "n_chars": F.sum(F.char_length("text")),
    }
    return (
        documents.groupBy("since", "until")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("version", F.explode(F.sequence("since", F.col("until") - 1)))
        .groupBy("version")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
