"""Inverted file (IVF) index for cosine search, with documents clustered by their nearest cell.

A search reads only the cells nearest to its queries and computes exact scores within them. The
index stores full documents, so it supports any filter and returns text without reading the document
store. Storage is columnar, so columns that a search does not use are pruned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docvec.functions.ids import to_hex
from docvec.functions.vectors import is_searchable
from docvec.operators.cells import with_nearest_cells
from docvec.operators.find import matching_predicate_indices
from docvec.operators.joins import lookup_join
from docvec.operators.nearest import (
    GROUPS_PER_SHARD,
    QuerySet,
    find_nearest_neighbors,
    compute_partial_hits,
    build_query_set,
    merge_top_k,
)
from docvec.operators.search import batch_queries_by_filter
from docvec.sources.scratch import (
    materialize,
    materialize_measured,
    union_incrementally,
)
from docvec.sources.tables import DELETED, DOCUMENT_COLUMNS

# Per-round multiplier for the number of cells probed by queries that have not converged.
_PROBE_GROWTH_FACTOR = 4

# Minimum number of hits used to check convergence; with fewer, a query could converge by chance.
_MIN_EVIDENCE = 10

# Above this many cells, pushing an IN filter down to Parquet costs more than it saves.
_MAX_LISTED_CELLS = 1_000


def _is_in(column: str, values: np.ndarray) -> Column:
    return F.expr(f"{column} IN ({', '.join(map(str, values))})")


def filter_searchable(df: DataFrame, embedding_size: int | None) -> DataFrame:
    """Return rows whose `embedding` is valid for indexing or querying."""
    return df.where(is_searchable(F.col("embedding"), embedding_size))


def assign_to_cells(
    documents: DataFrame, centroids: np.ndarray, *, added: Column
) -> DataFrame:
    """Build index rows by assigning each searchable document to its nearest cell.

    `added` flags documents inserted after the index was built.
    """
    assigned = with_nearest_cells(
        documents.select(*DOCUMENT_COLUMNS, added), centroids, F.lit(1)
    )
    return assigned.selectExpr(
        *DOCUMENT_COLUMNS,
        "cells[0].cell AS cell",
        "cells[0].similarity AS similarity",
        "added",
        f"INT(cells[0].cell DIV {GROUPS_PER_SHARD}) AS shard",
    )


@dataclass(frozen=True)
class ExactSearch:
    """Brute-force search that scores every searchable document instead of using an index."""

    documents: DataFrame
    size: int | None

    def search(self, queries: DataFrame, *, details: tuple[str, ...]) -> DataFrame:
        candidates = filter_searchable(self.documents, self.size)
        return find_nearest_neighbors(
            build_query_set(queries), candidates, self.documents.select("id", *details)
        )


@dataclass(frozen=True)
class VectorIndex:
    """A loaded vector index.

    Attributes:
        rows: The indexed documents with their `cell`, `similarity`, `added` and `shard`.
        centres: The unit-length centroid of each cell.
        effort: The fraction of cells to probe, or None for the default.
    """

    rows: DataFrame
    centres: np.ndarray
    effort: float | None = None

    def with_effort(self, effort: float | None) -> "VectorIndex":
        """Return a copy with the given search effort; 1 is exact and None uses the default."""
        if effort is not None and not 0 < effort <= 1:
            raise ValueError(f"effort is a share above 0 and at most 1, not {effort!r}")
        return replace(self, effort=effort)

    def search(
        self,
        queries: DataFrame,
        *,
        tests: Sequence[Column] = (),
        details: tuple[str, ...] = (),
        may_broadcast: bool = True,
    ) -> DataFrame:
        """Return each query's top k hits, like `find_nearest_neighbors`, using the index.

        Probing is adaptive per query. Each round probes more of the query's nearest cells until it
        has k hits and, unless an effort is set, none come from the farther half of those cells. A
        selective filter therefore never causes too few hits to be returned, and a query far from
        all stored vectors scans more cells than one close to them.

        Args:
            queries: Rows with `query`, a searchable `embedding` and `k`.
            tests: Filter predicates; each query's `slot` selects the one its hits must satisfy.
            details: Index columns to return with the hits.
        """
        num_cells, results = len(self.centres), []
        num_probes = math.ceil(
            self.effort * num_cells if self.effort else 2 * math.sqrt(num_cells)
        )
        min_hits = 1 if self.effort else _MIN_EVIDENCE
        pending = queries.where("k > 0").selectExpr(
            "struct(query AS key, k AS wanted) AS query",
            "embedding",
            f"greatest(k, {min_hits}) AS k",
            "slot" if tests else "0 AS slot",
        )
        while True:
            pending = materialize(pending)
            query_set = build_query_set(
                self._in_halves(pending, num_probes), may_broadcast=may_broadcast
            )
            candidates = self.probed_rows(query_set, tests)
            hits = compute_partial_hits(query_set, candidates)
            hit_condition = "true" if self.effort else "NOT is_far"
            is_converged = f"{num_probes >= num_cells} OR count_if({hit_condition}) OVER (PARTITION BY query) = k"
            hits, metrics = materialize_measured(
                merge_top_k(hits, query_set.largest_k).withColumn(
                    "settled", F.expr(is_converged)
                ),
                settled=F.expr("count_if(settled AND rank = 1)"),
            )
            final_hits = hits.where("settled AND rank <= query.wanted")
            final_hits = final_hits.selectExpr(
                "query.key AS query", "rank", "id", "score"
            )
            if details:
                final_hits = lookup_join(
                    final_hits,
                    candidates.select("id", *details),
                    "id",
                    "inner",
                    row_id="query",
                )
            results.append(final_hits)
            if num_probes >= num_cells or metrics["settled"] == query_set.count:
                return reduce(DataFrame.union, results)
            pending = pending.join(
                hits.where("settled AND rank = 1"), "query", "left_anti"
            )
            num_probes = (
                num_probes * _PROBE_GROWTH_FACTOR
                if 2 * num_probes * _PROBE_GROWTH_FACTOR < num_cells
                else num_cells
            )

    def with_groups(self, queries: DataFrame, num_probes: Column) -> DataFrame:
        """Add `groups`: ids combining each query's filter `slot` and `num_probes` nearest cells."""
        groups = f"transform(cells, near -> slot * {len(self.centres)}L + near.cell)"
        return with_nearest_cells(queries, self.centres, num_probes).withColumn(
            "groups", F.expr(groups)
        )

    def _in_halves(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Add each query's `groups` and `near`, the number of groups in the nearer half."""
        num_near = max(math.ceil(num_probes / 2), 1)
        return self.with_groups(queries, F.lit(num_probes)).withColumn(
            "near", F.lit(num_near)
        )

    def probed_rows(self, queries: QuerySet, tests: Sequence[Column] = ()) -> DataFrame:
        """Return index rows with their `groups`, pruning unprobed partitions and row groups."""
        num_cells = len(self.centres)
        slots = matching_predicate_indices(tests) if tests else F.expr("array(0)")
        groups = F.transform(
            slots, lambda slot: slot.cast("long") * num_cells + F.col("cell")
        )
        rows = self.rows.withColumn("groups", groups)
        if queries.local is None:
            return rows
        probed_cells = np.unique(
            pc.list_flatten(queries.local["groups"]).to_numpy() % max(num_cells, 1)
        )
        if not len(probed_cells):
            return rows.limit(0)
        rows = rows.where(_is_in("shard", np.unique(probed_cells // GROUPS_PER_SHARD)))
        return (
            rows.where(_is_in("cell", probed_cells))
            if len(probed_cells) <= _MAX_LISTED_CELLS
            else rows
        )

    def changes(self, documents: DataFrame) -> DataFrame:
        """Return the upserts and deletes that sync the index with the given searchable documents.

        Rows are compared by hash, which avoids shuffling full documents, and only new or changed
        documents are assigned to cells. `old_cell` is an updated or deleted row's previous cell.
        """
        row_hash = f"xxhash64({', '.join(DOCUMENT_COLUMNS)})"
        indexed = self.rows.selectExpr(
            "id", f"{row_hash} AS old", "cell AS old_cell", "added"
        )
        changed = materialize(
            indexed.join(documents.selectExpr("id", f"{row_hash} AS new"), "id", "full")
            .where("NOT old <=> new")
            .selectExpr(
                "id",
                "old_cell",
                "nvl(added, true) AS added",
                f"isnull(new) AS {DELETED}",
            )
        )
        upserts = lookup_join(changed.where(f"NOT {DELETED}"), documents, "id", "inner")
        assigned = assign_to_cells(upserts, self.centres, added=F.col("added"))
        return materialize(changed.drop("added").join(assigned, "id", "left"))


def _prepare_queries(queries: DataFrame, index: VectorIndex, top_k: int) -> DataFrame:
    return filter_searchable(queries, index.centres.shape[1]).selectExpr(
        "*", "query_id AS query", f"{top_k:d} AS k"
    )


def _format_hits(hits: DataFrame, *details: str) -> DataFrame:
    query_id = F.col("query").alias("query_id")
    hex_id = to_hex("id").alias("id")
    return hits.select(query_id, "rank", hex_id, "score", *details)


def search_index(
    index: VectorIndex, queries: DataFrame, top_k: int, *details: str
) -> DataFrame:
    """Return the `top_k` hits for each saved query that has a searchable vector."""
    return _format_hits(
        index.search(_prepare_queries(queries, index, top_k), details=details), *details
    )


def search_index_filtered(
    index: VectorIndex, queries: DataFrame, top_k: int
) -> DataFrame:
    """Like `search_index`, but apply each query's filter and skip queries with an invalid one."""
    hits = (
        index.search(batch.where("slot IS NOT NULL"), tests=predicates)
        for batch, predicates in batch_queries_by_filter(
            _prepare_queries(queries, index, top_k), index.centres.shape[1]
        )
    )
    return _format_hits(union_incrementally(hits))


def measure_recall_by_effort(
    index: VectorIndex, queries: DataFrame, efforts: Sequence[int], top_k: int
) -> DataFrame:
    """Measure each query's recall against an exact search at each effort (in percent)."""

    def collect_ranked_ids(hits: DataFrame, output_col: str) -> DataFrame:
        sorted_hits = F.sort_array(
            F.collect_list(F.struct("rank", to_hex("id").alias("id")))
        )
        return hits.groupBy("query").agg(sorted_hits["id"].alias(output_col))

    prepared_queries = _prepare_queries(queries, index, top_k)
    trials = prepared_queries.withColumn(
        "percent", F.explode(F.lit(list(efforts)))
    ).withColumns({"query": F.struct("query_id", "percent"), "slot": F.lit(0)})
    num_probes = F.ceil(F.col("percent") * len(index.centres) / 100).cast("int")
    query_set = build_query_set(index.with_groups(trials, num_probes))
    approximate_ids = collect_ranked_ids(
        find_nearest_neighbors(query_set, index.probed_rows(query_set)), "found_ids"
    )
    exact_ids = collect_ranked_ids(
        find_nearest_neighbors(build_query_set(prepared_queries), index.rows),
        "exact_ids",
    )
    return (
        trials.select("query", "query_id", "percent")
        .join(approximate_ids, "query", "left")
        .join(exact_ids.withColumnRenamed("query", "query_id"), "query_id", "left")
        .selectExpr(
            "query_id",
            "percent AS effort",
            "coalesce(exact_ids, array()) AS exact_ids",
            "coalesce(found_ids, array()) AS found_ids",
            "coalesce(size(array_intersect(exact_ids, found_ids)) / size(exact_ids), 1) AS recall",
        )
    )


def find_related_documents(index: VectorIndex, top_k: int) -> DataFrame:
    """Return each indexed document's `top_k` nearest neighbors as `id, rank, related_id, score`.

    Self-matches are excluded. Duplicate vectors are queried once. Because they tie in every
    ranking, only the `top_k + 1` with the lowest ids can appear in any result, so a large group of
    duplicates costs no more to score than a small one.
    """
    vector_key = F.expr(
        "struct(xxhash64(embedding) AS a, xxhash64(reverse(embedding)) AS b)"
    )
    keyed = index.rows.withColumn("query", vector_key)
    duplicate_rank = F.row_number().over(Window.partitionBy("query").orderBy("id"))
    candidates = keyed.select(
        "id", "embedding", "cell", "query", duplicate_rank.alias("copy")
    )
    candidates = materialize(candidates.where(F.col("copy") <= top_k + 1))

    queries = candidates.where("copy = 1").withColumn("k", F.lit(top_k + 1))
    hits = replace(index, rows=candidates).search(queries, may_broadcast=False)
    sorted_hits = F.sort_array(F.collect_list(F.struct("rank", "id", "score")))
    neighbors = materialize(hits.groupBy("query").agg(sorted_hits.alias("hits")))
    non_self_hits = F.expr(f"slice(filter(hits, hit -> hit.id != id), 1, {top_k:d})")
    return (
        lookup_join(
            keyed.select("id", "query"), neighbors, "query", "inner", row_id="id"
        )
        .select("id", F.posexplode(non_self_hits).alias("place", "hit"))
        .select(
            to_hex("id").alias("id"),
            F.expr("place + 1 AS rank"),
            to_hex("hit.id").alias("related_id"),
            "hit.score",
        )
    )
