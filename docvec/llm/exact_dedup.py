"""Exact deduplication that avoids shuffle skew from very frequent texts.

Misra-Gries summaries find candidate heavy-hitter digests. An exact count verifies them and selects
the row to keep for each. This small table is broadcast, so the other duplicates of these digests
are resolved without a shuffle. The remaining rows are shuffled by digest, where no repeated digest
accounts for more than `1 / (counters + 1)` of the input.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as an empty
string. The row with the largest `doc_id` is kept; null ids rank last, and exactly one row is kept
in a tie. Empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from docvec.llm.frames import (
    nest_columns,
    unnest_columns,
    materialize_to_scratch,
    materialize_with_metrics,
    text_or_empty,
)

DEFAULT_NUM_COUNTERS = 4096

_IS_HOT_KEY_DUPLICATE = "copies IS NOT NULL AND NOT doc_id <=> winner"


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the SHA-256 `digest` per input row.

    Args:
        counters: Number of Misra-Gries counters, which also caps the number of broadcast rows.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    joined = digests.join(F.broadcast(heavy_hitters), "digest", "left")
    hot_key_duplicates = joined.where(_IS_HOT_KEY_DUPLICATE).selectExpr(
        "doc_id", "winner AS keep_id", "copies AS group_size", "false AS kept", "digest"
    )
    digest_window = Window.partitionBy("digest")
    shuffled = joined.where(f"NOT ({_IS_HOT_KEY_DUPLICATE})").select(
        "doc_id",
        F.max("doc_id").over(digest_window).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(digest_window)).alias("group_size"),
        (_duplicate_rank() == 1).alias("kept"),
        "digest",
    )
    return shuffled.unionByName(hot_key_duplicates)


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Deduplicate documents by text, preserving all input columns."""
    _, heavy_hitters = _compute_digests_and_heavy_hitters(docs, counters)
    rows = nest_columns(
        docs, doc_id=F.col("doc_id"), digest=_hash_texts(text_or_empty())
    )
    candidates = rows.join(F.broadcast(heavy_hitters), "digest", "left").where(
        f"NOT ({_IS_HOT_KEY_DUPLICATE})"
    )
    return unnest_columns(
        candidates.withColumn("rank", _duplicate_rank()).where("rank = 1")
    )


def find_heavy_hitters(digests: DataFrame, total_rows: int, counters: int) -> DataFrame:
    """Return repeated digests that occur in more than `total_rows / (counters + 1)` rows.

    `copies` is the exact row count and `winner` is the `doc_id` to keep.
    """
    candidates = (
        digests.select("digest")
        .mapInArrow(
            partial(_misra_gries, counters=counters), "digest binary, count long"
        )
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "digest")
        .limit(counters)
    )
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("doc_id").alias("winner"))
        .where(F.col("copies") > max(1, total_rows // (counters + 1)))
    )


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, counters: int
) -> tuple[DataFrame, DataFrame]:
    digests = docs.select("doc_id", _hash_texts(text_or_empty()).alias("digest"))
    digests, metrics = materialize_with_metrics(digests, total=F.count("*"))
    return digests, materialize_to_scratch(
        find_heavy_hitters(digests, metrics["total"], counters)
    )


def _duplicate_rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    )


@F.arrow_udf(BinaryType())
def _hash_texts(texts: pa.Array) -> pa.Array:
    digests = [sha256(text.as_buffer()).digest() for text in pc.ascii_lower(texts)]
    return pa.array(digests, pa.binary())


def _misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary of one partition's digests, with at most `counters` entries."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        merged = grouped.aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], counts], schema=summary.schema).filter(
            counts > 0
        )
    yield from summary.to_batches()
