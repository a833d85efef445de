"""Streaming search over incoming text queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from docvec.operators.joins import filter_new_records
from docvec.operators.retrieval import answer_requests
from docvec.plans.common import resolve_embedder
from docvec.settings import EXAMPLE, Settings
from docvec.sources.scratch import materialize
from docvec.sources.tables import (
    DOCUMENTS,
    LONG,
    SEARCH_REQUESTS,
    STRING,
    STRINGS,
    Table,
    Write,
    columns,
)
from docvec.sources.warehouse import Snapshot, Warehouse
from docvec.streaming.ingest import embedding_writer, downstream_config, ingest_writer
from docvec.streaming.runner import (
    UNTIL_CAUGHT_UP,
    FeedConfig,
    batch_writer,
    read_log_stream,
    run_streams,
)

LIVE_ANSWERS = Table(
    "live_answers",
    columns(
        request_id=LONG,
        status=STRING,
        response=STRING,
        used_source_ids=STRINGS,
        store_version=LONG,
    ),
    starts_empty=True,
)


def search_writer(
    warehouse: Warehouse, settings: Settings, feed: FeedConfig
) -> DataStreamWriter:
    """Build a writer that answers new requests from the latest snapshot and records its version."""

    def process_batch(tables: Snapshot, requests: DataFrame) -> list[Write]:
        answered_ids = tables.read(LIVE_ANSWERS).select("request_id")
        new_requests = materialize(
            filter_new_records(requests, answered_ids, ["request_id"])
        )
        embedder = resolve_embedder(tables, settings)
        answers = answer_requests(
            new_requests, tables.read(DOCUMENTS), embedder, settings.embedding_size
        )
        return [
            LIVE_ANSWERS.append(
                answers.withColumn("store_version", F.lit(tables.version))
            )
        ]

    return batch_writer(
        warehouse,
        "search",
        read_log_stream(warehouse, SEARCH_REQUESTS, feed),
        process_batch,
        feed,
    )


def stream_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Answer a stream of text queries, deduplicating requests across all micro-batches."""
    warehouse = Warehouse(spark, source, target)
    run_streams(spark, search_writer(warehouse, settings, feed))
    return warehouse.snapshot().read(LIVE_ANSWERS).drop("store_version")


def stream_search_live_store(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Answer a stream of queries while ingestion and embedding write to the store.

    The three streams run concurrently. Each answer is exact as of its `store_version`, and that
    version remains readable.
    """
    warehouse = Warehouse(spark, source, target)
    run_streams(
        spark,
        ingest_writer(warehouse, settings, feed),
        search_writer(warehouse, settings, feed),
        follower=embedding_writer(warehouse, settings, downstream_config(feed)),
    )
    return warehouse.snapshot().read(LIVE_ANSWERS)
