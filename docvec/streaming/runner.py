"""Helpers for reading logs as streams and committing each micro-batch exactly once."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Event
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docvec.sources.files import Location
from docvec.sources.scratch import materialize, scratch_scope
from docvec.sources.sizes import MIB, estimated_bytes
from docvec.sources.tables import Part, Table, Write
from docvec.sources.warehouse import (
    UNLIMITED_FILE_AGE,
    ConcurrentCommit,
    Snapshot,
    Warehouse,
)

# Maps the latest snapshot and one micro-batch to the writes to commit.
BatchStep = Callable[[Snapshot, DataFrame], Sequence[Write]]

_MAX_COMMIT_ATTEMPTS = 5
_REPLAY_FILE_BYTES = 4 * MIB

# Late rows are never dropped, so state grows with the log and cannot be kept on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FeedConfig:
    """Trigger and rate limit settings for a stream.

    Attributes:
        batches: Target number of micro-batches for a stream that stops after its backlog.
        every_seconds: Trigger interval. If set, the stream keeps running and polls for new files.
        max_bytes: Maximum input file bytes per micro-batch; the rest is left for later batches.
        max_commits: Maximum number of commits from other jobs per micro-batch.
    """

    batches: int = 3
    every_seconds: float | None = None
    max_bytes: int = 64 * 1024 * MIB
    max_commits: int = 32


UNTIL_CAUGHT_UP = FeedConfig()


def read_log_stream(warehouse: Warehouse, table: Table, feed: FeedConfig) -> DataFrame:
    """Read an input log as a stream.

    A folder is monitored for new files. A single file is treated as a static archive: it is split
    into replay files once and replayed in order of its first column. Checkpoints are tied to one
    input, so a warehouse rejects reading the same log from a different path.
    """
    spark = warehouse.spark
    tables = warehouse.snapshot()
    input_parts = warehouse.input_parts(table)
    if not input_parts:
        raise FileNotFoundError(f"there is no table {warehouse.input_path(table)}")
    folder = input_parts[0].folder
    mark_key = f"log/{table.name}"
    replay_table = Table(f"{table.name}_replay", table.schema)
    if mark_key not in tables.marks:
        is_archive = not Location(spark, folder).is_folder()
        log_df = warehouse.scan(input_parts, table.schema)
        writes = (
            [_stage_replay_files(tables, replay_table, log_df, feed.batches)]
            if is_archive
            else []
        )
        tables = tables.commit(*writes, marks={mark_key: folder})
    if (registered_folder := tables.marks[mark_key].value) != folder:
        raise ValueError(
            f"the streams of this warehouse follow {registered_folder}, not {folder}"
        )
    if tables.has(replay_table):
        folder = warehouse.path(tables.parts_of(replay_table)[0])

    backlog = spark.read.schema(table.schema).parquet(folder)
    rate_limit = {}
    if (
        feed.every_seconds is None
        and estimated_bytes(backlog) <= feed.batches * feed.max_bytes
    ):
        rate_limit["maxFilesPerTrigger"] = max(
            math.ceil(len(backlog.inputFiles()) / feed.batches), 1
        )
    else:
        rate_limit["maxBytesPerTrigger"] = feed.max_bytes
    reader = spark.readStream.schema(table.schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, **rate_limit
    )
    return reader.parquet(folder)


def read_table_stream(
    warehouse: Warehouse, table: Table, feed: FeedConfig
) -> DataFrame:
    """Stream a table's existing and new data: its input log, if any, and committed appends.

    Each committed folder appears as a single row holding its name. Use `resolve_batch_rows` to
    expand a batch into table rows.
    """
    appends = warehouse.appends(table, feed.max_commits)
    if not warehouse.input_parts(table):
        return appends
    return appends.unionByName(
        read_log_stream(warehouse, table, feed), allowMissingColumns=True
    )


def resolve_batch_rows(
    warehouse: Warehouse, table: Table, batch: DataFrame
) -> DataFrame | None:
    """Expand a `read_table_stream` batch into table rows, or return None if it is empty."""
    folders = [folder for (folder,) in batch.select("folder").distinct().collect()]
    if not folders:
        return None
    committed_rows = warehouse.scan(
        [Part("append", name) for name in folders if name], table.schema
    )
    if None not in folders:
        return committed_rows
    return (
        batch.where("folder IS NULL").select(*table.schema.names).union(committed_rows)
    )


def _stage_replay_files(
    tables: Snapshot, replay_table: Table, log_df: DataFrame, num_batches: int
) -> Write:
    num_files = num_batches * math.ceil(
        estimated_bytes(log_df) / num_batches / _REPLAY_FILE_BYTES
    )
    staged = tables.stage(
        replay_table.replace(log_df.repartitionByRange(num_files, log_df.columns[0]))
    )
    # The file source processes files in order of modification time.
    for mtime_seconds, path in enumerate(sorted(staged.rows.inputFiles()), start=1):
        Location(log_df.sparkSession, unquote(path)).set_modified(mtime_seconds * 1000)
    return staged


def commit_step(
    warehouse: Warehouse,
    step: BatchStep,
    batch: DataFrame,
    marks: dict[str, int] | None = None,
) -> None:
    """Run `step` on a batch and commit its writes, retrying on a concurrent commit conflict."""
    for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
        tables = warehouse.snapshot()
        try:
            with scratch_scope(warehouse.spark):
                if writes := step(tables, batch):
                    tables.commit(*writes, marks=marks)
            return
        except ConcurrentCommit:
            if not attempts_left:
                raise


def batch_writer(
    warehouse: Warehouse,
    stream_name: str,
    stream: DataFrame,
    step: BatchStep,
    feed: FeedConfig,
    *,
    stateful: bool = False,
) -> DataStreamWriter:
    """Build a stream writer that runs `step` on each micro-batch and commits its writes.

    The batch ID is committed atomically with the writes. Spark replays an interrupted batch on
    restart, and the stored ID shows whether that batch was already committed.

    Args:
        stateful: Whether the stream keeps state. If so, each batch holds the changed groups and
            must be evaluated exactly once, even when skipped, for the state store to advance.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            if stateful:
                batch = materialize(batch)
            last_mark = warehouse.snapshot().marks.get(stream_name)
            if last_mark is None or last_mark.value < batch_id:
                commit_step(warehouse, step, batch, {stream_name: batch_id})

    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = writer.option(
        "checkpointLocation", f"{warehouse.target}/streams/{stream_name}"
    )
    if feed.every_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{int(feed.every_seconds * 1000)} milliseconds"
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults, such as RocksDB state, where the session sets none.

    A checkpoint permanently fixes the number of state partitions. Clusters may scale up, so they
    use `spark.sql.shuffle.partitions`; local mode defaults to one partition per core.
    """
    sc = spark.sparkContext
    defaults = dict(_ROCKSDB_STATE_CONF)
    if sc.master.partition("[")[0] == "local":
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def running(spark: SparkSession, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Start a streaming query and stop it when the context exits."""
    with _stream_defaults(spark):
        query = writer.start()
    try:
        yield query
    finally:
        query.stop()


def run_streams(
    spark: SparkSession,
    *writers: DataStreamWriter,
    follower: DataStreamWriter | None = None,
) -> None:
    """Run streams until they terminate and `follower` has caught up. Any failure stops them all."""
    with ExitStack() as stack:
        queries = [
            stack.enter_context(running(spark, w)) for w in (*writers, follower) if w
        ]
        for query in queries[: len(writers)]:
            while not query.awaitTermination(1):
                if failure := next(
                    filter(None, (other.exception() for other in queries)), None
                ):
                    raise failure
        if follower:
            queries[-1].processAllAvailable()


def run_until(spark: SparkSession, writer: DataStreamWriter, stop_event: Event) -> None:
    """Run an unbounded stream until its step sets `stop_event` or the query terminates."""
    with running(spark, writer) as query:
        while not (stop_event.is_set() or query.awaitTermination(0.1)):
            continue
