"""Shared DataFrame helpers for the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from docvec.sources.scratch import materialize, materialize_measured
from docvec.sources.sizes import shuffle_partitions

DOCUMENT_KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1
_ROW_OVERHEAD_BYTES = 32
_PARTS_PER_TASK, _MOST_TASKS = 32, 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    """Return a string column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def document_key() -> dict[str, Column]:
    """Return non-null columns that identify and order documents despite null or duplicate ids.

    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and
    text have the same key.
    """
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "variant": F.xxhash64(text_or_empty()),
    }


def nest_columns(rows: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct, so `temp_cols` can be added without collisions."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in temp_cols.items())
    )


def unnest_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `nest_columns` and append `result_cols`, replacing input columns of the same name."""
    result_names = {name.lower() for name in result_cols}
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in input_cols), *result_cols
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage and let Spark clean up the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize_to_scratch`, but also compute aggregate metrics in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_measured(rows, **metrics)


def splittable(per_key: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to source rows that may have skewed keys.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle, so the aggregate's existing partitioning must be discarded.
    """
    return per_key.hint("rebalance")


def total_text_bytes(docs: DataFrame) -> int:
    """Estimate the total in-memory size of the texts, for choosing a partition count."""
    row_bytes = F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def compute_num_partitions(
    rows: DataFrame, total_size: float | None, target_size: float
) -> int:
    """Return the partition count for `target_size` per partition, with at least one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((total_size or 0) / target_size), num_cores)


def hash_partition_id(parts: int, *keys: Column | str) -> Column:
    """Hash the keys to a partition id in `[0, parts)`."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def group_by_partition(rows: DataFrame, parts: int) -> GroupedData:
    """Group by the `part` column, distributing groups evenly across tasks by id instead of hash.

    Each task processes one group at a time. The task count is raised above the session's shuffle
    partition setting if each task would otherwise have to sort too many groups.
    """
    num_tasks = max(
        shuffle_partitions(rows), min(parts // _PARTS_PER_TASK, _MOST_TASKS)
    )
    return rows.repartitionById(min(parts, num_tasks), "part").groupBy("part")
