"""Exact search jobs: vector search, and text search with source retrieval and answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.functions.vectors import SCORE_DECIMALS, cosine_similarity
from docvec.operators import refusals, retrieval, search
from docvec.operators.embedders import TokenHashEmbedder
from docvec.operators.search import DEFAULT_TOP_K
from docvec.operators.views import with_hex_id
from docvec.plans.common import resolve_embedder
from docvec.settings import EXAMPLE, Settings
from docvec.sources.tables import (
    CORPUS,
    CORPUS_VECTORS,
    DOCUMENTS,
    OUTAGES,
    QUESTIONS,
    SEARCH_REQUESTS,
    VECTOR_QUERIES,
    Table,
)
from docvec.sources.warehouse import Snapshot, open_tables

RETRIEVAL_RESULTS = Table("retrieved_documents")
ANSWERS = Table("search_answers")
REJECTED_SEARCHES = Table("refused_searches")


def _first_saved_vector(tables: Snapshot, size: int | None) -> list[float] | None:
    valid_queries = search.filter_valid_vectors(tables.read(VECTOR_QUERIES), size)
    first_row = valid_queries.orderBy("query_id").select("embedding").first()
    return first_row and first_row["embedding"]


def vector_topk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    vector: Sequence[float] | None = None,
    top_k: int = DEFAULT_TOP_K,
    where: Sequence | None = None,
) -> DataFrame:
    """Return the top-k documents for `vector`, which defaults to the first valid saved query."""
    tables = open_tables(spark, source, target)
    size = settings.embedding_size
    vector = vector or _first_saved_vector(tables, size)
    if vector is None:
        return spark.createDataFrame(
            [], "rank int, id string, text string, score double"
        )
    documents = tables.read(DOCUMENTS)
    return with_hex_id(
        search.search(documents, vector, size, top_k, where, ["id", "text"])
    )


def cosine_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    vector: Sequence[float] | None = None,
) -> DataFrame:
    """Score every document against `vector`, which defaults to the first valid saved query."""
    tables = open_tables(spark, source, target)
    vector = vector or _first_saved_vector(tables, settings.embedding_size)
    score = (
        cosine_similarity(F.col("embedding"), vector)
        if vector
        else F.lit(None).cast("double")
    )
    scored = tables.read(DOCUMENTS).select("id", score.alias("score"))
    return with_hex_id(
        scored.withColumn("distance", F.round(1 - F.col("score"), SCORE_DECIMALS))
    )


def vector_topk_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Find each saved query's exact nearest neighbors in a single scan of a plain vector table."""
    tables = open_tables(spark, source, target)
    vectors = tables.read(CORPUS_VECTORS).withColumnRenamed("vec_id", "id")
    hits = search.search_all(
        tables.read(VECTOR_QUERIES), vectors, settings.embedding_size, top_k
    )
    return hits.selectExpr("query_id", "rank", "id AS vec_id", "score")


def vector_search_any_size(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Search a mixed-dimension store, comparing each query with vectors of the same dimension."""
    tables = open_tables(spark, source, target)
    queries = tables.read(VECTOR_QUERIES)
    documents = tables.read(DOCUMENTS)
    return with_hex_id(search.search_all(queries, documents, None, top_k))


def vector_search_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Run an exact search for each saved query, using its own filter, limit and output columns."""
    tables = open_tables(spark, source, target)
    queries = tables.read(VECTOR_QUERIES)
    documents = tables.read(DOCUMENTS)
    return search.search_requests(queries, documents, settings.embedding_size)


def query_embed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Embed each distinct query text once and flag those without a valid embedding."""
    tables = open_tables(spark, source, target)
    requests = tables.read(SEARCH_REQUESTS)
    embedder = resolve_embedder(tables, settings)
    return retrieval.embed_distinct_queries(requests, embedder, settings.embedding_size)


def retrieve_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Find the most similar documents for each text query and commit them as a table."""
    tables = open_tables(spark, source, target)
    retrieved = retrieval.retrieve(
        tables.read(SEARCH_REQUESTS),
        tables.read(DOCUMENTS),
        resolve_embedder(tables, settings),
        settings.embedding_size,
        settings.repository,
    )
    return tables.save(RETRIEVAL_RESULTS, retrieved)


def search_answers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    respond: retrieval.ResponseBuilder = retrieval.best_text,
) -> DataFrame:
    """Answer each text query from its retrieved sources and commit the answers as a table.

    `respond` builds the response from the array of sources. The default returns the text of the
    top-ranked source.
    """
    tables = open_tables(spark, source, target)
    answers = retrieval.answer_requests(
        tables.read(SEARCH_REQUESTS),
        tables.read(DOCUMENTS),
        resolve_embedder(tables, settings),
        settings.embedding_size,
        respond,
    )
    return tables.save(ANSWERS, answers)


def refused_searches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Commit a table of rejected text and vector searches with their rejection reasons.

    `reason` is the first match among `outage`, `no_vector`, `wrong_size`, `null_element` and
    `invalid_filter`; `detail` explains it.
    """
    tables = open_tables(spark, source, target)
    size = settings.embedding_size
    requests = tables.read(SEARCH_REQUESTS)
    embedder = resolve_embedder(tables, settings)
    rejected_texts = refusals.get_rejected_text_queries(
        requests, tables.read(OUTAGES), embedder, size
    )
    rejected_vectors = refusals.get_rejected_vector_queries(
        tables.read(VECTOR_QUERIES), size
    )
    rejections = rejected_texts.selectExpr("'text' AS source", "*").union(
        rejected_vectors.selectExpr("'vector'", "*")
    )
    return tables.save(REJECTED_SEARCHES, rejections)


def corpus_retrieve(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = 5,
) -> DataFrame:
    """Rank deduplicated raw corpus documents for each question. Requires no store or model."""
    tables = open_tables(spark, source, target)
    size = settings.embedding_size or TokenHashEmbedder.size
    embedder = settings.embedder or TokenHashEmbedder(size, unit_length=False)
    questions = tables.read(QUESTIONS)
    corpus = tables.read(CORPUS)
    return retrieval.retrieve_from_corpus(
        questions, corpus, embedder, settings.id_key, top_k
    )
