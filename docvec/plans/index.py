"""Build the cosine similarity index, keep it in sync with the document store, and search it."""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from docvec.operators import retrieval, vector_index
from docvec.operators.cells import train_centroids
from docvec.operators.joins import lookup_join
from docvec.operators.search import DEFAULT_TOP_K
from docvec.operators.vector_index import ExactSearch, VectorIndex, filter_searchable
from docvec.operators.views import with_hex_id
from docvec.plans.common import resolve_embedder
from docvec.plans.document_writes import delete_by_id
from docvec.plans.embedding import backfill_embedding
from docvec.settings import EXAMPLE, Settings
from docvec.sources.literals import create_local_dataframe
from docvec.sources.tables import (
    BOOLEAN,
    DOCUMENTS,
    INT,
    SEARCH_REQUESTS,
    VECTOR,
    VECTOR_QUERIES,
    Table,
    Write,
    columns,
)
from docvec.sources.warehouse import ConcurrentCommit, Snapshot, open_tables

logger = logging.getLogger(__name__)

_PLACEMENT_SCHEMA = columns(cell=INT, similarity=DoubleType(), added=BOOLEAN, shard=INT)
INDEX_ROWS = Table(
    "vector_index",
    StructType([*DOCUMENTS.schema, *_PLACEMENT_SCHEMA]),
    key="id",
    clustering=("shard", "cell"),
)
INDEX_CELLS = Table("vector_index_cells", columns(cell=INT, centre=VECTOR))
INDEX_RETRIEVAL_RESULTS = Table("retrieved_from_index")


class IndexUnavailable(RuntimeError):
    """Raised when an index cannot be built for the document store."""


def ensure_index(
    tables: Snapshot, settings: Settings, *, rebuild: bool = False
) -> VectorIndex:
    """Load the index, building it if it is missing and refreshing it if it is stale.

    Rows, centroids and the document store fingerprint are committed atomically, so readers never
    see a partially built index.
    """
    size = settings.embedding_size
    if size is None:
        raise IndexUnavailable("an index needs a fixed embedding size")
    documents = filter_searchable(tables.read(DOCUMENTS), size)
    mark = tables.marks.get(INDEX_ROWS.name)
    if rebuild or mark is None or mark.value["size"] != size or not mark.value["cells"]:
        return _build_index(tables, documents, size)

    cells = tables.read(INDEX_CELLS).toArrow().sort_by("cell")
    centroids = pc.list_flatten(cells["centre"]).to_numpy().reshape(-1, size)
    index = VectorIndex(tables.read(INDEX_ROWS), centroids)
    if mark.value["covers"] == tables.fingerprint(DOCUMENTS):
        return index
    return _commit_index(tables, centroids, INDEX_ROWS.merge(index.changes(documents)))


def _build_index(tables: Snapshot, documents: DataFrame, size: int) -> VectorIndex:
    centroids = train_centroids(documents, size)
    rows = vector_index.assign_to_cells(
        documents, centroids, added=F.expr("false AS added")
    )
    cells = create_local_dataframe(
        tables.warehouse.spark, enumerate(centroids), INDEX_CELLS.schema
    ).coalesce(1)
    return _commit_index(
        tables, centroids, INDEX_ROWS.replace(rows), INDEX_CELLS.replace(cells)
    )


def _commit_index(
    tables: Snapshot, centroids: np.ndarray, *writes: Write
) -> VectorIndex:
    num_cells, size = centroids.shape
    metadata = {
        "cells": num_cells,
        "size": size,
        "covers": tables.fingerprint(DOCUMENTS),
    }
    committed = tables.commit(*writes, marks={INDEX_ROWS.name: metadata})
    return VectorIndex(committed.read(INDEX_ROWS), centroids)


def vector_index_build(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Build or reuse the index, and return each document's cell and centroid.

    `rebuild` retrains the centroids, which helps when many documents were added since training.
    """
    tables = open_tables(spark, source, target)
    rows = ensure_index(tables, settings, rebuild=rebuild).rows.select(
        "id", "cell", "similarity"
    )
    cells = tables.warehouse.snapshot().read(INDEX_CELLS)
    assignments = lookup_join(rows, cells, "cell", "inner", row_id="id")
    return with_hex_id(assignments.select("id", "cell", "centre", "similarity"))


def vector_ann_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = DEFAULT_TOP_K,
    effort: float | None = None,
) -> DataFrame:
    """Run ANN search for the saved query vectors. Scores are exact, but some hits may be missed.

    `effort` is the fraction of the index to scan: 1 is exact search, and None adapts per query.
    """
    tables = open_tables(spark, source, target)
    index = ensure_index(tables, settings).with_effort(effort)
    return vector_index.search_index(index, tables.read(VECTOR_QUERIES), top_k)


def vector_ann_filtered(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = DEFAULT_TOP_K,
    effort: float | None = None,
) -> DataFrame:
    """Search the index with each saved query's filter, probing more cells for selective filters."""
    tables = open_tables(spark, source, target)
    index = ensure_index(tables, settings).with_effort(effort)
    return vector_index.search_index_filtered(index, tables.read(VECTOR_QUERIES), top_k)


def vector_ann_recall(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = DEFAULT_TOP_K,
    percents: Sequence[int] = (5, 10, 25, 100),
) -> DataFrame:
    """Measure index recall against exact search at several effort levels to help tune `effort`."""
    tables = open_tables(spark, source, target)
    index = ensure_index(tables, settings)
    return vector_index.measure_recall_by_effort(
        index, tables.read(VECTOR_QUERIES), percents, top_k
    )


def vector_index_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Backfill vectors, apply deletes, merge both into the index, and search the result.

    `added` flags hits that were added to the index after it was built.
    """
    tables = open_tables(spark, source, target)
    ensure_index(tables, settings)
    backfill_embedding(spark, source, tables.warehouse.target, settings)
    delete_by_id(spark, source, tables.warehouse.target, settings)
    index = ensure_index(tables.warehouse.snapshot(), settings)
    return vector_index.search_index(index, tables.read(VECTOR_QUERIES), top_k, "added")


def retrieve_indexed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    effort: float | None = None,
) -> DataFrame:
    """Run text queries against the index, falling back to exact search, and commit the hits."""
    tables = open_tables(spark, source, target)
    size = settings.embedding_size
    try:
        searcher = ensure_index(tables, settings).with_effort(effort)
    except (IndexUnavailable, ConcurrentCommit, PySparkException, Py4JJavaError) as exc:
        logger.warning("Searching exactly, without an index: %s", exc)
        searcher = ExactSearch(tables.read(DOCUMENTS), size)
    requests = tables.read(SEARCH_REQUESTS)
    embedder = resolve_embedder(tables, settings)
    return tables.save(
        INDEX_RETRIEVAL_RESULTS,
        retrieval.retrieve_with_searcher(searcher, requests, embedder, size),
    )


def related_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    top_k: int = DEFAULT_TOP_K,
    effort: float | None = None,
) -> DataFrame:
    """Return each document's nearest neighbours, excluding itself, using an index self-join."""
    index = ensure_index(open_tables(spark, source, target), settings).with_effort(
        effort
    )
    return vector_index.find_related_documents(index, top_k)
