"""Embed text queries, retrieve their source documents and build responses.

Query texts are heavily duplicated, so each distinct text is embedded and searched once, using its
largest requested `top_k`. A final lookup join maps the results back to the requests.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.functions.ids import to_hex
from docvec.functions.text import exact_text_hash
from docvec.functions.vectors import is_searchable
from docvec.operators.embedders import Embedder
from docvec.operators.embedding import embed
from docvec.operators.identity import with_content_id
from docvec.operators.joins import lookup_join
from docvec.operators.nearest import find_nearest_neighbors, build_query_set
from docvec.operators.search import effective_top_k, filter_valid_vectors
from docvec.sources.scratch import materialize

ResponseBuilder = Callable[[Column], Column]


class Searcher(Protocol):
    """Interface for finding documents given rows of `query`, `embedding` and `k`."""

    def search(self, queries: DataFrame, *, details: tuple[str, ...]) -> DataFrame: ...


def best_text(sources: Column) -> Column:
    """Return the text of the top-ranked source. This is the default response builder."""
    return F.get(sources, 0)["text"]


def _prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and hash their text into the join key `query`."""
    query_key = exact_text_hash("query_text").alias("query")
    return requests.select(
        "request_id", query_key, effective_top_k(), "return_mode"
    ).distinct()


def _query_vectors(
    requests: DataFrame, embedder: Embedder, size: int | None
) -> DataFrame:
    """Return the distinct query texts with a valid embedding, each with its largest requested `k`."""
    texts = (
        requests.where("query_text IS NOT NULL")
        .groupBy(F.col("query_text").alias("text"))
        .agg(F.max(effective_top_k()).alias("k"))
        .withColumn("query", exact_text_hash("text"))
    )
    return embed(texts, embedder, size, "query").where("embedding IS NOT NULL")


def embed_distinct_queries(
    requests: DataFrame, embedder: Embedder, size: int | None
) -> DataFrame:
    """Return each distinct query text with its `requests` count, `status` and `embedding`."""
    texts = (
        requests.where("query_text IS NOT NULL")
        .groupBy(F.col("query_text").alias("text"))
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    return embed(texts, embedder, size, "text").selectExpr(
        "text AS query_text",
        "requests",
        "if(embedding IS NULL, 'INVALID', 'ok') AS status",
        "embedding",
    )


def _retrieve_sources(
    requests: DataFrame, documents: DataFrame, embedder: Embedder, size: int | None
) -> DataFrame:
    """Return the hits for each valid requested (`query`, `k`), or one null hit if it has none."""
    queries = build_query_set(_query_vectors(requests, embedder, size))
    details = documents.select("id", "text", "created")
    hits = find_nearest_neighbors(
        queries, filter_valid_vectors(documents, size), details
    )
    requested_queries = requests.groupBy(
        exact_text_hash("query_text").alias("query"), effective_top_k()
    ).agg(F.expr("bool_or(return_mode <=> 'WITH_ITEMS') AS with_items"))
    valid_queries = requested_queries.join(queries.rows, "query", "left_semi")
    hits = hits.withColumnRenamed("query", "hit_query").withColumn("id", to_hex("id"))
    return valid_queries.join(
        hits, F.expr("query = hit_query AND rank <= k"), "left"
    ).drop("hit_query")


def retrieve(
    requests: DataFrame,
    documents: DataFrame,
    embedder: Embedder,
    size: int | None,
    repository_id: str,
) -> DataFrame:
    """Return one row per request and source. A request with no sources gets a single status row."""
    sources = materialize(
        _retrieve_sources(requests, documents, embedder, size).fillna({"rank": 0})
    )
    status_expr = "CASE WHEN rank > 0 THEN 'ok' WHEN rank = 0 THEN 'NO_RESULTS' ELSE 'INVALID' END"
    return lookup_join(
        _prepare_requests(requests), sources, ["query", "k"], row_id="request_id"
    ).select(
        "request_id",
        F.expr("coalesce(rank, 0) AS rank"),
        F.expr(status_expr).alias("status"),
        "id",
        "text",
        "created",
        F.when(F.col("rank") > 0, repository_id).alias("repository_id"),
        "score",
    )


def answer_requests(
    requests: DataFrame,
    documents: DataFrame,
    embedder: Embedder,
    size: int | None,
    build_response: ResponseBuilder = best_text,
) -> DataFrame:
    """Return one row per request with `status`, `response`, `used_source_ids` and `source_items`.

    `build_response` receives the array of sources (`id, text, created, score`). The default needs
    only the top-ranked text, so the other texts are collected only for `WITH_ITEMS` requests.
    """
    sources = _retrieve_sources(requests, documents, embedder, size)
    if build_response is best_text:
        sources = sources.withColumn(
            "text", F.expr("if(rank = 1 OR with_items, text, NULL)")
        )
    hit = F.expr(
        "if(rank > 0, struct(rank, struct(id, text, created, score) AS source), NULL)"
    )
    answers = (
        sources.groupBy("query", "k")
        .agg(F.sort_array(F.collect_list(hit))["source"].alias("sources"))
        .withColumn(
            "response", F.when(F.size("sources") > 0, build_response(F.col("sources")))
        )
    )
    status_expr = """CASE WHEN sources IS NULL THEN 'INVALID'
        WHEN size(sources) = 0 THEN 'NO_RESULTS' ELSE 'ok' END"""
    return (
        lookup_join(
            _prepare_requests(requests),
            materialize(answers),
            ["query", "k"],
            row_id="request_id",
        )
        .withColumn("status", F.expr(status_expr))
        .selectExpr(
            "request_id",
            "status",
            "response",
            "coalesce(sources.id, array()) AS used_source_ids",
            "if(status = 'ok' AND return_mode = 'WITH_ITEMS', sources, NULL) AS source_items",
        )
    )


def retrieve_with_searcher(
    searcher: Searcher, requests: DataFrame, embedder: Embedder, size: int | None
) -> DataFrame:
    """Retrieve sources with `searcher` for each request that has a searchable vector."""
    vectors = _query_vectors(requests, embedder, size)
    vectors = vectors.where(is_searchable(F.col("embedding"), size))
    hits = searcher.search(vectors, details=("text", "created"))
    keyed_requests = _prepare_requests(requests)
    sources = (
        keyed_requests.select("query", "k")
        .distinct()
        .join(hits, "query")
        .where("rank <= k")
    )
    results = lookup_join(
        keyed_requests,
        materialize(sources),
        ["query", "k"],
        "inner",
        row_id="request_id",
    )
    return results.select(
        "request_id", "rank", to_hex("id").alias("id"), "text", "created", "score"
    )


def retrieve_from_corpus(
    questions: DataFrame,
    corpus: DataFrame,
    embedder: Embedder,
    hash_key: bytes,
    top_k: int,
) -> DataFrame:
    """Return the `top_k` documents per question from a raw corpus, deduplicated by content.

    Documents are hashed and embedded in one pass, so vectors are shuffled rather than texts.
    """
    unique_documents = (
        embed(with_content_id(corpus, hash_key, "content"), embedder, None, "doc_id")
        .where("embedding IS NOT NULL")
        .groupBy("content")
        .agg(
            F.min("doc_id").alias("id"),
            F.min_by("embedding", "doc_id").alias("embedding"),
        )
    )
    query_vectors = embed(questions, embedder, None, "item_id").where(
        "embedding IS NOT NULL"
    )
    queries = build_query_set(
        query_vectors.selectExpr("item_id AS query", "embedding", f"{top_k:d} AS k")
    )
    return find_nearest_neighbors(queries, unique_documents).withColumnsRenamed(
        {"query": "item_id", "id": "doc_id"}
    )
