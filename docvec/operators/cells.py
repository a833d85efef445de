"""Cluster vectors into cells using spherical k-means over the full dataset.

With cosine distance, MLlib's k-means compares vectors to centroids one pair at a time. With
thousands of cells, one matrix product per block is many times faster, so the algorithm is
implemented here: tasks compute partial sums per cell, and a shuffle by cell merges them.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.functions.vectors import normalize_rows
from docvec.operators.nearest import GROUPS_PER_SHARD
from docvec.operators.scoring import iter_tiles
from docvec.sources.scratch import materialize
from docvec.sources.sizes import MIB

# Centroids are broadcast in blocks of at most this size, with one pass over the rows per block.
CENTRE_BLOCK_BYTES = 256 * MIB

# Training converges when an iteration's relative gain in mean similarity falls below this.
TOLERANCE = 0.005

_SEEDING_ROUNDS = 3
_MAX_MISSING_FRACTION = 0.1

# Directions closer than this are indistinguishable in single precision.
_SAME_DIRECTION_TOLERANCE = 1e-6

_CELL_SUM_SCHEMA = "cell int, total array<double>"


def train_centroids(vectors: DataFrame, size: int) -> np.ndarray:
    """Train about sqrt(n) unit-length centroids from n searchable `embedding` vectors.

    Seeds are sampled over a few rounds, each favouring vectors far from the existing centroids.
    Empty cells are reseeded as long as distinct directions remain.
    """
    vectors = vectors.select("embedding")
    num_vectors = vectors.count()
    centroids = np.empty((0, size), np.float32)
    if num_vectors == 0:
        return centroids
    target_count = math.isqrt(num_vectors - 1) + 1
    draw_ids = count()
    for rounds_left in range(_SEEDING_ROUNDS, 0, -1):
        num_seeds = math.ceil((target_count - len(centroids)) / rounds_left)
        centroids = _add_seed_centroids(vectors, centroids, num_seeds, next(draw_ids))

    prev_similarity = 0.0
    while True:
        nonempty_centroids, total_similarity = _update_centroids(vectors, centroids)
        num_missing = target_count - len(nonempty_centroids)
        num_to_reseed = (
            num_missing if num_missing > _MAX_MISSING_FRACTION * target_count else 0
        )
        centroids = _add_seed_centroids(
            vectors, nonempty_centroids, num_to_reseed, next(draw_ids)
        )
        if (
            len(centroids) == len(nonempty_centroids)
            and total_similarity - prev_similarity <= TOLERANCE * total_similarity
        ):
            return _order_by_similarity(centroids)
        prev_similarity = total_similarity


def with_nearest_cells(
    rows: DataFrame, centroids: np.ndarray, wanted: Column
) -> DataFrame:
    """Add `cells`: the `wanted` nearest cells to each `embedding`, with `cell` and `similarity`."""
    block_size = _centroids_per_block(centroids)
    spark = rows.sparkSession
    rows = rows.withColumn(
        "cells", _nearest_in_block(spark, centroids[:block_size], 0, wanted)
    )
    for offset in range(block_size, len(centroids), block_size):
        candidates = _nearest_in_block(
            spark, centroids[offset : offset + block_size], offset, wanted
        )
        merged = F.slice(F.sort_array(F.concat("cells", candidates)), 1, wanted)
        rows = materialize(rows).withColumn("cells", merged)
    return rows


def _centroids_per_block(centroids: np.ndarray) -> int:
    return max(CENTRE_BLOCK_BYTES // (centroids.shape[1] * centroids.itemsize), 1)


def _iter_similarity_tiles(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's row indices, with cosine similarities and distances to all centroids."""
    unit_centroids = (
        centroids / np.linalg.norm(centroids.astype(float), axis=1)[:, None]
    )
    for rows in iter_tiles(np.arange(len(unit_vectors)), max(len(unit_centroids), 1)):
        similarities = unit_vectors[rows] @ unit_centroids.T
        similarities.clip(-1, 1, out=similarities)
        # Comparing in single precision hides rounding noise, so equal directions share a cell.
        yield rows, similarities, 1 - similarities.astype(np.float32)


def _nearest_in_block(
    spark: SparkSession, block: np.ndarray, first: int, wanted: Column
) -> Column:
    broadcast_block = spark.sparkContext.broadcast(block)

    @F.arrow_udf("array<struct<distance: float, cell: int, similarity: double>>")
    def find_nearest(vectors: pa.Array, wanted: pa.Array) -> pa.Array:
        wanted = np.minimum(wanted.to_numpy(), len(broadcast_block.value))
        tile_results = []
        for rows, similarities, distances in _iter_similarity_tiles(
            normalize_rows(vectors)[0], broadcast_block.value
        ):
            cells = _smallest_k_indices(distances, wanted[rows].max())
            row_idx, rank = np.nonzero(np.arange(cells.shape[1]) < wanted[rows, None])
            cell_idx = cells[row_idx, rank]
            tile_results.append(
                (
                    distances[row_idx, cell_idx],
                    cell_idx + first,
                    similarities[row_idx, cell_idx],
                )
            )
        fields = [np.concatenate(field) for field in zip(*tile_results, strict=True)]
        structs = pa.StructArray.from_arrays(fields, ["distance", "cell", "similarity"])
        return pa.ListArray.from_arrays(np.append(0, wanted.cumsum()), structs)

    return find_nearest("embedding", wanted)


def _smallest_k_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` smallest distances, ordered by distance, then index."""
    if k == 1:
        return distances.argmin(axis=1, keepdims=True).astype(np.int32)
    keys = distances.view(np.int32).astype(np.int64) << 32 | np.arange(
        distances.shape[1]
    )
    if k < keys.shape[1]:
        keys = np.partition(keys, k, axis=1)[:, :k]
    return np.sort(keys, axis=1).astype(np.int32)


def _add_seed_centroids(
    vectors: DataFrame, centroids: np.ndarray, num_seeds: int, draw: int
) -> np.ndarray:
    """Append up to `num_seeds` sampled vectors, weighted by distance to the nearest centroid.

    Vectors are hashed into one bucket per seed, so sampling is a plain aggregation.
    """
    if num_seeds == 0:
        return centroids
    distance = F.lit(1.0)
    if len(centroids):
        vectors = with_nearest_cells(vectors, centroids, F.lit(1))
        distance = F.col("cells")[0]["distance"]
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(draw), "embedding"), 11) + 1
    ) / 2.0**53
    sampling_key = F.when(
        distance > _SAME_DIRECTION_TOLERANCE, -F.log(uniform) / distance
    )
    bucket = F.pmod(F.hash(F.lit(draw), "embedding"), F.lit(num_seeds)).alias("lottery")
    sampled = vectors.groupBy(bucket).agg(
        F.min_by("embedding", sampling_key).alias("embedding")
    )
    seeds = sampled.toArrow().sort_by("lottery")["embedding"].drop_null()
    return (
        np.vstack([centroids, normalize_rows(seeds)[0]], dtype=np.float32)
        if len(seeds)
        else centroids
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the new centroids of non-empty cells and the vectors' total similarity to them."""
    partial_sums = _partial_sums(vectors, centroids)
    cell_sums = (
        partial_sums.repartition("cell")
        .mapInArrow(_merge_partial_sums, _CELL_SUM_SCHEMA)
        .toArrow()
        .sort_by("cell")
    )
    totals = _to_matrix(cell_sums["total"])
    norms = np.linalg.norm(totals, axis=1, keepdims=True)
    # Keep the previous centroid if a cell's vectors cancel out.
    updated = centroids[cell_sums["cell"].to_numpy()]
    return (
        np.divide(totals, norms, out=updated, where=norms > _SAME_DIRECTION_TOLERANCE),
        norms.sum(),
    )


def _partial_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Sum the unit vectors by nearest cell within each partition.

    Each Python operator in a task needs its own worker process, which then stays in memory. So
    assignment and summation run either in a single operator or in separate passes.
    """
    if len(centroids) > _centroids_per_block(centroids):
        assigned = with_nearest_cells(vectors, centroids, F.lit(1))
        assigned = materialize(
            assigned.selectExpr("cells[0].cell AS cell", "embedding")
        )
        return assigned.mapInArrow(_sum_unit_vectors, _CELL_SUM_SCHEMA)

    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors, _ = normalize_rows(block["embedding"])
        cells = [
            _smallest_k_indices(distances, 1)
            for *_, distances in _iter_similarity_tiles(
                unit_vectors, broadcast_centroids.value
            )
        ]
        return np.concatenate(cells).ravel(), unit_vectors

    return vectors.mapInArrow(
        lambda blocks: _sum_by_cell(map(assign_cells, blocks)), _CELL_SUM_SCHEMA
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _sum_unit_vectors(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_by_cell(
        (block[0].to_numpy(), normalize_rows(block[1])[0]) for block in blocks
    )


def _merge_partial_sums(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_by_cell((block[0].to_numpy(), _to_matrix(block[1])) for block in blocks)


def _sum_by_cell(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    cells, totals = np.empty(0, np.int32), None
    for block_cells, rows in blocks:
        cells = np.append(cells, block_cells)
        rows = rows if totals is None else np.vstack([totals, rows])
        order = np.argsort(cells, kind="stable")
        cells, starts = np.unique(cells[order], return_index=True)
        totals = np.add.reduceat(rows[order], starts)
    if totals is not None:
        offsets = np.arange(len(cells) + 1) * totals.shape[1]
        totals_array = pa.ListArray.from_arrays(offsets, totals.ravel())
        yield pa.record_batch({"cell": cells, "total": totals_array})


def _order_by_similarity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids so similar ones share a shard, by bisecting along the principal axis."""
    num_shards = math.ceil(len(centroids) / GROUPS_PER_SHARD)
    if num_shards == 1:
        return centroids
    centred = centroids - centroids.mean(axis=0)
    principal_axis = np.linalg.svd(centred, full_matrices=False).Vh[0]
    halves = np.split(
        centroids[np.argsort(centred @ principal_axis)],
        [num_shards // 2 * GROUPS_PER_SHARD],
    )
    return np.concatenate([_order_by_similarity(half) for half in halves])
