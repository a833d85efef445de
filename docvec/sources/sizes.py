"""Size checks for choosing between small-input and large-input query plans."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIB = 1024 * 1024
_MIN_REPARTITION_BYTES = 4 * MIB
_ROW_GROUP_BYTES = 128 * MIB
_KEY_OVERHEAD_BYTES = 32
_KEY_BROADCAST_FACTOR = 16

# Enough for several waves of tasks on a large cluster.
_MAX_RANKING_TASKS = 32_768


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def key_bytes(*keys: str) -> Column:
    """Build an aggregate that estimates the in-memory size of a hash table of the key columns."""
    lengths = [
        F.coalesce(F.octet_length(F.col(key).cast("string")), F.lit(0)) for key in keys
    ]
    return F.coalesce(F.sum(sum(lengths) + _KEY_OVERHEAD_BYTES), F.lit(0))


def keys_fit_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether join keys of the given size are small enough to broadcast.

    Avoiding a shuffle of a large table justifies a limit several times higher than
    `spark.sql.autoBroadcastJoinThreshold`: 160 MiB with the default setting.
    """
    return size_bytes <= _KEY_BROADCAST_FACTOR * broadcast_threshold(spark)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with too few row groups so expensive per-row work uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_mid_sized = (
        _MIN_REPARTITION_BYTES < estimated_bytes(df) < cores * _ROW_GROUP_BYTES
    )
    return (
        df.repartition(cores)
        if is_mid_sized and 2 * len(df.inputFiles()) <= cores
        else df
    )


def coalesce_for_top_k(df: DataFrame) -> DataFrame:
    """Coalesce a very large scan into fewer partitions before a top-k, without a shuffle.

    Each task emits its own top k rows, so capping the task count bounds the final merge's input.
    """
    exceeds_task_limit = estimated_bytes(df) > _MAX_RANKING_TASKS * _ROW_GROUP_BYTES
    return df.coalesce(_MAX_RANKING_TASKS) if exceeds_task_limit else df
