"""Skew-aware lookup join shared by all jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import materialize, materialize_measured
from docvec.sources.sizes import (
    MIB,
    estimated_bytes,
    fits_broadcast,
    key_bytes,
    keys_fit_broadcast,
    shuffle_partitions,
)
from docvec.sources.tables import LONG, columns

# Each key is split into salt buckets sized at 1 / SALTS_PER_TASK of the average rows per task,
# with ROWS_PER_SALT as the minimum target size.
SALTS_PER_TASK = 8
ROWS_PER_SALT = 2_000

# Prefiltering a table by join key pays off if it is this large and this many times the keys' size.
LARGE_TABLE_BYTES = 128 * MIB
SIZE_RATIO_THRESHOLD = 4


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    row_id: str | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, adapting to input sizes and key skew.

    Equivalent to `rows.join(table, on, how)` for inner, left, semi and anti joins.

    - Spark is left to broadcast a small `table`, or small `rows` in an inner join.
    - A table much larger than `rows` is prefiltered with a semi join if the measured keys are small
      enough to broadcast, so a small batch never shuffles a large store.
    - Skewed keys are salted with a hash of `row_id`, which is deterministic across task retries.
      Only the table rows for those keys are replicated.

    Args:
        on: Join key columns. These should be ids or hashes, not large values.
        row_id: A column that distinguishes rows with the same key. None if keys are unique.
        costly: Materialize `rows` to scratch storage to avoid recomputing them.
    """
    on = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(table, on, how)
    table_bytes = estimated_bytes(table)
    if row_id is None and table_bytes <= LARGE_TABLE_BYTES:
        return rows.join(table, on, how)
    if costly:
        rows = materialize(rows)
    if how == "inner" and fits_broadcast(rows):
        return rows.join(table, on, how)

    keys = rows.groupBy(*on).count() if row_id else rows.select(*on)
    if table_bytes > max(
        LARGE_TABLE_BYTES, estimated_bytes(keys) * SIZE_RATIO_THRESHOLD
    ):
        keys, metrics = materialize_measured(keys, bytes=key_bytes(*on))
        if keys_fit_broadcast(rows.sparkSession, metrics["bytes"]):
            table = table.join(F.broadcast(keys), on, "left_semi")
    skewed_keys = _find_skewed_keys(keys, on) if row_id else None
    if skewed_keys is None:
        return rows.join(table, on, how)

    is_skewed = F.xxhash64(*on) == F.col("_hot")
    num_salts = F.coalesce("_ways", F.lit(1))
    salted_df = rows.join(skewed_keys, is_skewed, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), num_salts)
    )
    replicated_df = table.join(skewed_keys, is_skewed, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = salted_df.drop("_hot", "_ways").join(
        replicated_df.drop("_hot", "_ways"), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")


def filter_new_records(
    log: DataFrame, processed_df: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Deduplicate a log on its `identity` columns and drop records already in `processed_df`.

    The first identity column increases with arrival order, so each file of `processed_df` covers a
    narrow range of it. Files outside the batch's range are skipped, however large the history is.
    """
    if not fits_broadcast(processed_df):
        sequence_col = F.col(identity[0])
        processed_df = processed_df.where(
            sequence_col.between(
                *log.agg(F.min(sequence_col), F.max(sequence_col)).first()
            )
        )
    return lookup_join(
        log.dropDuplicates(list(identity)), processed_df, identity, "left_anti"
    )


def _find_skewed_keys(key_counts: DataFrame, on: list[str]) -> DataFrame | None:
    """Return the hash and salt bucket count of each skewed key, or None if there are none.

    A skewed key exceeds a fixed share of the rows, so there are at most SALTS_PER_TASK per task.
    """
    num_buckets = SALTS_PER_TASK * shuffle_partitions(key_counts)
    bucket_size = F.greatest(
        key_counts.agg(F.sum("count")).scalar() / num_buckets, F.lit(ROWS_PER_SALT)
    )
    salt_counts = key_counts.select(
        F.xxhash64(*on), F.ceil(F.col("count") / bucket_size).alias("ways")
    )
    skewed_keys = dict(salt_counts.where("ways > 1").collect())
    schema = columns(_hot=LONG, _ways=LONG)
    return (
        F.broadcast(
            create_local_dataframe(key_counts.sparkSession, skewed_keys.items(), schema)
        )
        if skewed_keys
        else None
    )
