"""Approximate nearest neighbour search by inner product using sharded multiprobe LSH indexes.

Vectors are hash-partitioned into shards by id, so hot buckets and duplicate vectors cannot cause
task skew. Every query block is searched against every shard. The first pass probes only each
query's home buckets. Its k-th best inner product becomes a lower bound for all shards in the second
pass, which reduces both the buckets probed and the rows returned.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docvec.llm.frames import (
    group_by_partition,
    hash_partition_id,
    materialize_to_scratch,
    materialize_with_metrics,
)
from docvec.llm.multiprobe import LSHIndex
from docvec.sources.sizes import MIB

SHARD_BYTES = 16 * MIB
QUERY_BLOCK_BYTES = 16 * MIB

_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    tables: int = 24,
    seed: int = 0,
    exclude_own_id: bool = True,
) -> DataFrame:
    """Find the approximate top-k vectors for each query by inner product.

    Both inputs must have `vec_id` and `embedding`; other columns are ignored. Returns `query_id`,
    `rank` (1-based), `vec_id` and `score`. The score is the exact double-precision inner product,
    and ties are broken by lowest id. A query has fewer than k results only if there are not enough
    vectors of the same dimension.

    Rows are dropped if the id or vector is null, the vector is empty or all zeros, or any element
    is null or non-finite. Rows are deduplicated by id, keeping the lexicographically largest
    vector. Either input may be empty.

    Args:
        recall: Target probability of finding each of the true top-k neighbours.
        exclude_own_id: Whether to exclude the vector with the same id as the query.
    """
    if k < 1 or tables < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and tables must be positive, and the recall above 0 and at most 1"
        )
    vectors, vector_bytes = _prepare_vectors(vectors, overhead=16 * tables)
    queries, query_bytes = _prepare_vectors(queries, overhead=24 * k)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(vector_bytes / SHARD_BYTES), math.isqrt(parallelism))
    num_blocks = max(
        math.ceil(query_bytes / QUERY_BLOCK_BYTES), math.ceil(parallelism / num_shards)
    )

    shard_id = hash_partition_id(num_shards, "id")
    replicated_vectors_df = vectors.withColumn(
        "part",
        F.explode(
            F.sequence(shard_id * num_blocks, shard_id * num_blocks + num_blocks - 1)
        ),
    )
    query_partitions = F.sequence(
        hash_partition_id(num_blocks, "id"),
        F.lit(num_shards * num_blocks - 1),
        F.lit(num_blocks),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search_top_k(queries_df: DataFrame, recall: float) -> DataFrame:
        search = partial(
            _search_shard,
            k=k,
            recall=recall,
            tables=tables,
            seed=seed,
            exclude_own_id=exclude_own_id,
        )
        grouped_queries = group_by_partition(
            queries_df.withColumn("part", F.explode(query_partitions)),
            num_shards * num_blocks,
        )
        cogrouped = grouped_queries.cogroup(
            group_by_partition(replicated_vectors_df, num_shards * num_blocks)
        )
        hits_df = cogrouped.applyInArrow(search, from_arrow_schema(_HIT_SCHEMA))
        return hits_df.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= k
        )

    no_bound = F.lit(-math.inf)
    kth_hits_df = search_top_k(queries.withColumn("floor", no_bound), 0).where(
        F.col("rank") == k
    )
    lower_bounds_df = materialize_to_scratch(
        kth_hits_df.selectExpr("query_id AS id", "score AS floor")
    )
    bounded_queries_df = queries.join(lower_bounds_df, "id", "left").withColumn(
        "floor", F.coalesce("floor", no_bound)
    )
    return search_top_k(bounded_queries_df, recall).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(rows: DataFrame, overhead: int) -> tuple[DataFrame, int]:
    """Return valid vectors deduplicated by `id`, and their estimated memory usage in bytes."""
    valid_df = rows.selectExpr("CAST(vec_id AS LONG) AS id", "embedding").where(
        """id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.max("embedding").alias("vector"))
    deduplicated_df, metrics = materialize_with_metrics(
        deduplicated_df, size=F.sum(8 * F.size("vector") + overhead)
    )
    return deduplicated_df, metrics["size"] or 0


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    *,
    k: int,
    recall: float,
    tables: int,
    seed: int,
    exclude_own_id: bool,
) -> pa.Table:
    hit_batches = []
    dimensions = (
        pc.list_value_length(table["vector"]).to_numpy() for table in (queries, shard)
    )
    for dimension in np.intersect1d(*dimensions):
        vector_table, vector_matrix = _filter_by_dimension(
            shard.sort_by("id"), dimension
        )
        query_table, query_matrix = _filter_by_dimension(queries, dimension)
        index, vector_ids = (
            LSHIndex(vector_matrix, tables, seed),
            vector_table["id"].to_numpy(),
        )
        self_match_rows = pc.index_in(
            query_table["id"], vector_table["id"].combine_chunks()
        ).to_pylist()
        excluded_rows = self_match_rows if exclude_own_id else [None] * len(query_table)
        search_args = zip(
            query_matrix,
            query_table["floor"].to_pylist(),
            excluded_rows,
            index.scorers(query_matrix),
            strict=True,
        )
        results = [
            index.search(query, k, recall, *args) for query, *args in search_args
        ]
        row_indices, scores, _ = zip(*results, strict=True)
        query_ids = np.repeat(
            query_table["id"].to_numpy(), [len(indices) for indices in row_indices]
        )
        columns = [
            query_ids,
            vector_ids[np.concatenate(row_indices)],
            np.concatenate(scores),
        ]
        hit_batches.append(pa.record_batch(columns, schema=_HIT_SCHEMA))
    return pa.Table.from_batches(hit_batches, _HIT_SCHEMA).combine_chunks()


def _filter_by_dimension(rows: pa.Table, length: int) -> tuple[pa.Table, np.ndarray]:
    rows = rows.filter(pc.equal(pc.list_value_length(rows["vector"]), length))
    return rows, pc.list_flatten(rows["vector"]).to_numpy().astype(float).reshape(
        -1, length
    )
