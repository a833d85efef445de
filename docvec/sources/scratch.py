"""Materialize intermediate results as Parquet in the shared `spark.checkpoint.dir` directory.

A materialized result survives executor loss, is computed once however often it is read, and has
accurate size statistics, so Spark can decide whether to broadcast it.
"""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import reduce
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from docvec.sources.files import TemporaryFolder

# Disable dictionary encoding and statistics for vector elements: they rarely repeat and do not
# help with row group pruning.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary#embedding.list.element": "false",
    "parquet.column.statistics.enabled#embedding.list.element": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_LISTENER_TIMEOUT_SECONDS = 2

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="docvec-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in scratch storage."""
    folder = _scoped_folder.get()
    if folder is None:
        parent = get_checkpoint_dir(spark)
        if parent not in _application_folders:
            _application_folders[parent] = TemporaryFolder(spark, parent)
        folder = _application_folders[parent]
    return f"{folder.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not leak storage."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet directory and return a DataFrame that reads it back."""
    rows.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_metrics(
    rows: DataFrame, path: str, partition_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` with `write_parquet` and compute aggregate metrics in the same pass.

    Metrics are delivered through Spark's listener bus, which drops events under load. If they do
    not arrive in time, they are recomputed from the written data.
    """
    observation = Observation()
    metrics_queue = SimpleQueue()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    written = write_parquet(
        rows.observe(observation, *metric_columns), path, partition_by
    )
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    with suppress(Empty):
        if values := metrics_queue.get(timeout=_LISTENER_TIMEOUT_SECONDS):
            return written, values
    return written, written.agg(*metric_columns).first().asDict()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and truncate the lineage."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession))


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    return write_with_metrics(rows, new_scratch_path(rows.sparkSession), **metrics)


def union_incrementally(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, materializing each as the next arrives to keep plans small."""
    parts: list[DataFrame] = []
    for df in dfs:
        parts = [*parts[:-1], *map(materialize, parts[-1:]), df]
    return reduce(DataFrame.union, parts)
