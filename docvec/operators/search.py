"""Exact vector search for a single query, a table of queries, and queries with filters."""

from collections.abc import Iterator, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docvec.functions.filters import Filter, InvalidRequest, compile_filter
from docvec.functions.vectors import cosine_similarity, is_valid
from docvec.operators.find import (
    FindRequest,
    matching_predicate_indices,
    iter_scan_groups,
)
from docvec.operators.nearest import find_nearest_neighbors, build_query_set
from docvec.operators.views import selected_columns
from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import union_incrementally
from docvec.sources.sizes import coalesce_for_top_k
from docvec.sources.tables import INT, STRING, columns

DEFAULT_TOP_K = 10


def effective_top_k() -> Column:
    """Return `top_k` as `k`, defaulting nulls to DEFAULT_TOP_K and clamping negatives to 0."""
    return F.expr(f"greatest(coalesce(top_k, {DEFAULT_TOP_K}), 0) AS k")


def filter_valid_vectors(rows: DataFrame, size: int | None) -> DataFrame:
    """Return the rows whose `embedding` is valid."""
    return rows.where(is_valid(F.col("embedding"), size))


def search(
    documents: DataFrame,
    vector: Sequence[float],
    size: int | None,
    top_k: int = DEFAULT_TOP_K,
    where: Filter = None,
    select: Sequence[str] | None = None,
) -> DataFrame:
    """Return the documents most similar to `vector`, with `rank`, the selected columns and `score`.

    The filter is applied before ranking, and each task keeps only its local `top_k`.
    Raises InvalidRequest if the vector or filter is invalid.
    """
    if (
        vector is None
        or not len(vector)
        or None in vector
        or size not in (None, len(vector))
    ):
        raise InvalidRequest(
            "the query vector is missing, incomplete or of the wrong size"
        )
    order = [F.desc_nulls_last("score"), F.asc("id")]
    top_hits = (
        filter_valid_vectors(
            coalesce_for_top_k(documents).where(compile_filter(where, size)),
            len(vector),
        )
        .withColumn("score", cosine_similarity(F.col("embedding"), vector))
        .orderBy(*order)
        .limit(max(top_k, 0))
    )
    rank = F.row_number().over(Window.orderBy(*order))
    return top_hits.select(rank.alias("rank"), *FindRequest(select).shown(), "score")


def search_all(
    queries: DataFrame, vectors: DataFrame, size: int | None, top_k: int
) -> DataFrame:
    """Find each query's `top_k` nearest vectors (`id`, `embedding`) of the same dimension.

    Returns `query_id, rank, size, id, score`. Invalid vectors are excluded.
    """
    valid_queries = filter_valid_vectors(queries, size).selectExpr(
        "struct(query_id, size(embedding) AS size) AS query",
        "embedding",
        f"{top_k:d} AS k",
    )
    hits = find_nearest_neighbors(
        build_query_set(valid_queries), filter_valid_vectors(vectors, size)
    )
    return hits.select("query.query_id", "rank", "query.size", "id", "score")


def batch_queries_by_filter(
    queries: DataFrame, size: int | None
) -> Iterator[tuple[DataFrame, list[Column]]]:
    """Split queries into batches whose distinct filters can be evaluated in a single scan.

    Yields each batch with its list of predicates. An added `slot` column holds the index of each
    query's predicate, or null if its `where_json` is invalid.
    """
    queries = queries.withColumn("where_json", F.expr("coalesce(where_json, '[]')"))
    for scan_group in iter_scan_groups(queries.select("where_json").distinct()):
        predicates, slots = [], []
        for (where,) in scan_group:
            try:
                predicates.append(compile_filter(where, size))
                slots.append((where, len(predicates) - 1))
            except InvalidRequest:
                slots.append((where, None))
        slot_lookup = create_local_dataframe(
            queries.sparkSession, slots, columns(where_json=STRING, slot=INT)
        )
        yield queries.join(F.broadcast(slot_lookup), "where_json"), predicates


def search_requests(
    queries: DataFrame, documents: DataFrame, size: int | None
) -> DataFrame:
    """Run saved searches, each with its own filter, result count and columns.

    A query with an invalid vector or filter produces one `rejected` row and does not affect others.
    """

    def search_batch(query_batch: DataFrame, predicates: list[Column]) -> DataFrame:
        is_valid_query = is_valid(F.col("embedding"), size) & F.isnotnull("slot")
        valid_queries = query_batch.where(is_valid_query).select(
            F.struct("query_id", "select_fields").alias("query"),
            "embedding",
            effective_top_k(),
            F.array("slot").alias("groups"),
        )
        candidates = filter_valid_vectors(documents, size).withColumn(
            "groups", matching_predicate_indices(predicates)
        )
        hits = find_nearest_neighbors(
            build_query_set(valid_queries), candidates, details=documents
        ).select(
            "query.query_id",
            "rank",
            F.lit("ok").alias("status"),
            "score",
            *selected_columns("query.select_fields"),
        )
        rejected = query_batch.where(~is_valid_query).selectExpr(
            "query_id", "0 AS rank", "'rejected' AS status"
        )
        return hits.unionByName(rejected, allowMissingColumns=True)

    return union_incrementally(
        starmap(search_batch, batch_queries_by_filter(queries, size))
    )
