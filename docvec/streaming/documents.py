"""Keep the document store up to date from a stream of write requests."""

from pyspark.sql import DataFrame, SparkSession

from docvec.operators import mutations
from docvec.operators.views import with_hex_id
from docvec.plans.document_writes import compute_request_effects
from docvec.settings import EXAMPLE, Settings
from docvec.sources.tables import DOCUMENT_REQUESTS, DOCUMENTS, Write
from docvec.sources.warehouse import Snapshot, Warehouse
from docvec.streaming.runner import (
    UNTIL_CAUGHT_UP,
    FeedConfig,
    batch_writer,
    read_log_stream,
    run_streams,
)


def stream_document_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Apply inserts, partial updates and deletes as they arrive, and return the document store.

    After each micro-batch, the store reflects all requests so far in event-time order, including
    late arrivals. Fields not determined by a batch keep the values written by other jobs.
    """
    warehouse = Warehouse(spark, source, target)
    request_log = read_log_stream(warehouse, DOCUMENT_REQUESTS, feed)
    requests = mutations.validate_requests(request_log, settings.embedding_size)
    write_requests = mutations.filter_valid_requests(
        requests, "insert", "update", "delete"
    )
    run_streams(
        spark,
        batch_writer(
            warehouse, "document_requests", write_requests, _apply_batch, feed
        ),
    )
    return with_hex_id(warehouse.snapshot().read(DOCUMENTS))


def _apply_batch(tables: Snapshot, batch: DataFrame) -> list[Write]:
    effects, bookkeeping_writes = compute_request_effects(tables, batch)
    return [DOCUMENTS.merge(effects.changes()), *bookkeeping_writes]
