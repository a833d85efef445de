"""Cosine top-k search for a table of queries against a table of vectors.

Pairs are scored by matrix multiplication and never materialized as rows: a task emits at most k
rows per query. A query set within the size limit is broadcast, so the vectors are not shuffled; a
larger one is matched against the vectors in blocks of bounded size.

Both sides may have a `groups` column. A query is only compared with vectors that have the same
dimension and share a group with it, which is how filters and index cells prune a search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from docvec.operators.joins import lookup_join
from docvec.operators.ordering import sum_before, with_running_aggregates
from docvec.operators.scoring import (
    prepare_candidates,
    find_top_k_match_lists,
    find_top_k_matches,
)
from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import materialize_measured
from docvec.sources.sizes import MIB, coalesce_for_top_k
from docvec.sources.tables import BOOLEAN, INT, LONG, columns

# Queries are broadcast if they and their requested hits fit in this much memory.
BROADCAST_BYTES = 32 * MIB

# Otherwise both sides are split into blocks. Fewer rows than this do not justify a separate block.
BLOCK_ROWS = 20_000

# Approximate maximum block size. Each task holds its vector block in memory.
BLOCK_BYTES = 256 * MIB

# Adjacent groups form a shard, and are shuffled and stored together.
GROUPS_PER_SHARD = 16

# Shards are assigned round-robin to bands, and a query is shuffled once per band, however many
# shards it probes. Bands are added only if each would otherwise exceed this fraction of a block.
_MIN_BANDS = 4
_BAND_FILL_FACTOR = 0.85

_HITS_PER_BATCH = 500_000
_LISTED_HIT_BYTES = 32
_ROW_BYTES_EXPR = "4L * (size(embedding) + size(groups))"
_GRID_SCHEMA = columns(band=LONG, first_square=INT, query_blocks=INT, vector_blocks=INT)

# Up to this k, each query's partial results are merged in a single task.
_SMALL_K = 1_000


@dataclass(frozen=True)
class QuerySet:
    """Materialized queries and their statistics.

    Attributes:
        rows: `query` (any unique key), `embedding` (valid), `k` and `groups`.
        count: Number of queries with a positive k.
        local: Those queries as an Arrow table, if they are small enough to broadcast.
    """

    rows: DataFrame
    count: int
    largest_k: int
    local: pa.Table | None


def _with_default_groups(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "groups" in rows.columns
        else rows.withColumn("groups", F.expr("array(0)"))
    )


def build_query_set(queries: DataFrame, *, may_broadcast: bool = True) -> QuerySet:
    """Prepare rows of `query`, `embedding`, `k` and optional `groups` for `find_nearest_neighbors`.

    An optional `near` column gives the number of leading groups that count as near. If it is
    present, `compute_partial_hits` flags hits from the remaining groups as `is_far`.
    """
    near_cols = ["near"] if "near" in queries.columns else []
    rows, metrics = materialize_measured(
        _with_default_groups(queries).selectExpr(
            "query", "embedding", "CAST(k AS INT) AS k", "groups", *near_cols
        ),
        bytes=F.expr(f"sum({_ROW_BYTES_EXPR} + 64 * (greatest(k, 0) + 1L))"),
        count=F.expr("count_if(k > 0)"),
        largest_k=F.max("k"),
    )
    should_broadcast = may_broadcast and (metrics["bytes"] or 0) <= BROADCAST_BYTES
    local_queries = rows.where("k > 0").toArrow() if should_broadcast else None
    return QuerySet(rows, metrics["count"], metrics["largest_k"] or 0, local_queries)


def find_nearest_neighbors(
    queries: QuerySet, vectors: DataFrame, details: DataFrame | None = None
) -> DataFrame:
    """Return `query, rank, id, score`, ranked by rounded score descending (nulls last), then id.

    Args:
        vectors: `id`, `embedding` (valid) and optionally `groups`.
        details: A table keyed by `id` whose columns are joined to the final hits only.
    """
    hits = merge_top_k(compute_partial_hits(queries, vectors), queries.largest_k)
    hits = hits.select("query", "rank", "id", "score")
    if details is None:
        return hits
    if queries.local is None:
        return lookup_join(hits, details, "id", "inner", row_id="query", costly=True)
    return F.broadcast(hits).join(details, "id")


def compute_partial_hits(queries: QuerySet, vectors: DataFrame) -> DataFrame:
    """Return each task's top-k hits per query as `query, k, id, score`."""
    vectors = _with_default_groups(vectors).select("id", "embedding", "groups")
    schema = columns(
        query=queries.rows.schema["query"].dataType,
        k=INT,
        id=vectors.schema["id"].dataType,
        score=DoubleType(),
    )
    if "near" in queries.rows.columns:
        schema.add("is_far", BOOLEAN)
    if queries.local is None:
        return _search_in_blocks(queries.rows.where("k > 0"), vectors, schema)

    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(queries.local)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_top_k_matches(broadcast_queries.value, batches)

    return coalesce_for_top_k(vectors).mapInArrow(search_partition, schema)


def _explode_by_band(rows: DataFrame, num_bands: int) -> DataFrame:
    """Emit one copy of each row per band it has groups in, keeping only that band's groups."""
    band_expr = f"pmod(g DIV {GROUPS_PER_SHARD}, {num_bands})"
    row_bands = F.expr(f"array_distinct(transform(groups, g -> {band_expr}))")
    band_cols = {"groups": F.expr(f"filter(groups, g -> {band_expr} = band)")}
    if "near" in rows.columns:
        band_cols["near"] = F.expr(
            f"size(filter(slice(groups, 1, near), g -> {band_expr} = band))"
        )
    return rows.withColumn("band", F.explode(row_bands)).withColumns(band_cols)


def _plan_block_grid(queries: DataFrame, vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the query and vector block counts per band, and the total number of block pairs.

    Each side is replicated once per block of the other, so the plan uses only enough blocks to
    stay within BLOCK_BYTES and keep all cores busy, and replicates the smaller side more.
    """
    # A query with a very large k is weighted as several queries.
    capped_k = F.least("k", F.lit(BLOCK_ROWS))
    query_stats = queries.groupBy("band").agg(
        F.sum(F.greatest(capped_k / 100, F.lit(1))).alias("queries"),
        F.expr(f"sum({_ROW_BYTES_EXPR}) AS query_bytes"),
        F.sum(_LISTED_HIT_BYTES * capped_k).alias("hit_bytes"),
    )
    vector_stats = vectors.groupBy("band").agg(
        F.count("*").alias("vectors"), F.expr(f"sum({_ROW_BYTES_EXPR}) AS vector_bytes")
    )
    spark = queries.sparkSession
    bands = query_stats.join(vector_stats, "band").collect()
    grid = []
    num_pairs = 0
    for band in sorted(bands):
        tasks_per_band = spark.sparkContext.defaultParallelism / len(bands)
        balanced_blocks = math.sqrt(
            tasks_per_band * band.vector_bytes / (band.query_bytes + band.hit_bytes)
        )
        vector_blocks = _blocks(
            band.vectors, band.vector_bytes, math.floor(balanced_blocks)
        )
        query_blocks = _blocks(
            band.queries, band.query_bytes, math.ceil(tasks_per_band / vector_blocks)
        )
        grid.append((band.band, num_pairs, query_blocks, vector_blocks))
        num_pairs += query_blocks * vector_blocks
    return F.broadcast(create_local_dataframe(spark, grid, _GRID_SCHEMA)), num_pairs


def _blocks(rows: float, size: int, target_blocks: int) -> int:
    return max(
        min(math.ceil(rows / BLOCK_ROWS), target_blocks),
        math.ceil(size / BLOCK_BYTES),
        1,
    )


def _search_in_blocks(
    queries: DataFrame, vectors: DataFrame, schema: StructType
) -> DataFrame:
    """Partition each band into query and vector blocks, and search each block pair in one task."""
    (vector_bytes,) = vectors.selectExpr(
        "coalesce(sum(4L * size(embedding)), 0)"
    ).first()
    num_bands = max(
        _MIN_BANDS, math.ceil(vector_bytes / (_BAND_FILL_FACTOR * BLOCK_BYTES))
    )
    queries = _explode_by_band(queries, num_bands)
    vectors = _explode_by_band(vectors, num_bands)
    grid, num_pairs = _plan_block_grid(queries, vectors)

    def assign_block_pairs(
        rows: DataFrame, key: str, side: str, other_side: str
    ) -> DataFrame:
        replicated = rows.join(grid, "band").selectExpr(
            "*",
            f"pmod(xxhash64({key}), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        pair_id_expr = (
            "INT(first_square + query_block * vector_blocks + vector_block) AS square"
        )
        return replicated.selectExpr(*rows.drop("band").columns, pair_id_expr)

    array_fields = [
        StructField(field.name, ArrayType(field.dataType)) for field in schema[2:]
    ]
    hit_lists = (
        assign_block_pairs(queries, "query", "query", "vector")
        .unionByName(
            assign_block_pairs(vectors, "id", "vector", "query"),
            allowMissingColumns=True,
        )
        .repartitionById(max(num_pairs, 1), "square")
        .sortWithinPartitions(F.isnotnull("k"), F.col("groups")[0])
        .mapInArrow(_search_block_pair, StructType([*schema[:2], *array_fields]))
    )
    # Shuffle hits as arrays and explode them only in the partition that ranks them.
    hits = F.inline(F.arrays_zip(*schema.names[2:]))
    return hit_lists.repartition("query").select("query", "k", hits)


def _search_block_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer the vectors, which are sorted first, then stream the queries against them."""
    candidates, num_vectors = [], 0
    for batch in batches:
        num_vector_rows = batch["k"].null_count
        candidates += prepare_candidates(
            [batch.slice(0, num_vector_rows).select(["id", "embedding", "groups"])]
        )
        num_vectors += num_vector_rows
        queries = pa.table(batch.slice(num_vector_rows))
        if num_vectors and len(queries):
            chunk_size = max(
                _HITS_PER_BATCH // min(pc.max(queries["k"]).as_py(), num_vectors), 1
            )
            for start in range(0, len(queries), chunk_size):
                yield from find_top_k_match_lists(
                    queries.slice(start, chunk_size), candidates
                )


def merge_top_k(hits: DataFrame, largest_k: int) -> DataFrame:
    """Merge per-task hits into each query's global top k and add a `rank` column."""
    hits = hits.withColumn("shortfall", F.expr("coalesce(-score, 2)"))
    if largest_k <= _SMALL_K:
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy("shortfall", "id")
        )
    else:
        hits = with_running_aggregates(
            hits, ["query"], ["shortfall", "id"], better=sum_before(F.lit(1))
        )
        rank = F.expr("CAST(better + 1 AS INT)")
    # Spark can only push the rank limit below the shuffle if the bound is a literal.
    top_hits = hits.withColumn("rank", rank).where(f"rank <= {largest_k} AND rank <= k")
    return top_hits.drop("shortfall", "better")
