"""Distributed connected components for graphs too large for one machine.

Each iteration contracts edges within partitions, then applies the large-star and small-star steps
of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until only stars remain.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.llm.frames import (
    materialize_to_scratch,
    materialize_with_metrics,
    splittable,
)

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two non-null long columns. Roots have no row of their own. The result is
    materialized, so it can be reused without recomputation.
    """
    src, dst = edges.columns
    edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges, metrics = materialize_with_metrics(edges, edges=F.count("*"))
        if not metrics["edges"]:
            return edges
        num_tasks = math.ceil(metrics["edges"] / EDGES_PER_TASK)
        edges = materialize_to_scratch(
            edges.coalesce(num_tasks).mapInArrow(
                _contract_partition, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both incoming and outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return splittable(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edge_exprs = "if(root = lowest, node, root) AS node", "lowest AS root"
    return edges.join(_min_neighbours(edges), "node").selectExpr(*edge_exprs).distinct()


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= EDGES_PER_TASK:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Contract the given edges into one star per local connected component."""
    node_ids, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    parents = np.arange(len(node_ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    is_leaf = node_ids != node_ids[parents]
    return pa.record_batch(
        {"node": node_ids[is_leaf], "root": node_ids[parents[is_leaf]]}
    )
