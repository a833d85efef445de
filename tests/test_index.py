import math
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from docvec import EXAMPLE
from docvec.operators import cells, nearest
from docvec.plans import index
from docvec.sources.warehouse import open_tables
from tests import sequential
from tests.sequential import is_searchable
from tests.support import (
    index_by,
    get_executed_plan,
    collect_rows,
    stopping_at_commit,
    write_tables,
    written_plans,
)


@pytest.fixture(scope="module")
def index_targets(tmp_path_factory):
    return defaultdict(lambda: str(tmp_path_factory.mktemp("index")))


@pytest.fixture
def shared(spark, dataset, index_targets):
    """Return job arguments that let tests on the same dataset reuse one index."""
    return spark, dataset.path, index_targets[dataset]


def filter_searchable(rows):
    return [row for row in rows if is_searchable(row["embedding"])]


def compute_recall(results, query_id_col, searches, hit_id_col="id"):
    """Validate hit counts, order and scores, then return recall against exact search.

    A hit counts toward recall if it scores at least as high as the last exact top-k hit.
    `searches` maps each query ID to (vector, candidates, k).
    """
    hits = defaultdict(list)
    in_top_k = []
    score_cache = {}
    for row in sorted(results, key=lambda row: row["rank"]):
        hits[row[query_id_col]].append(row)
    assert hits.keys() <= searches.keys()
    for query_id, (vector, candidates, k) in searches.items():
        cache_key = id(vector), id(candidates)
        if cache_key not in score_cache:
            ranking = sequential.rank_documents(vector, candidates)
            score_cache[cache_key] = {row["id"].hex(): row["score"] for row in ranking}
        scores = score_cache[cache_key]
        exact_scores = list(islice(scores.values(), k))
        sort_keys = [(-hit["score"], hit[hit_id_col]) for hit in hits[query_id]]
        assert [hit["rank"] for hit in hits[query_id]] == list(
            range(1, len(exact_scores) + 1)
        )
        assert sort_keys == sorted(set(sort_keys))
        assert all(hit["score"] == scores[hit[hit_id_col]] for hit in hits[query_id])
        in_top_k += [hit["score"] >= exact_scores[-1] for hit in hits[query_id]]
    return sum(in_top_k) / len(in_top_k) if in_top_k else 1


def build_saved_searches(dataset, documents):
    queries = filter_searchable(dataset.rows("vector_queries"))
    return {query["query_id"]: (query["embedding"], documents, 10) for query in queries}


def converged_similarity(unit_vectors, num_cells):
    centroids = unit_vectors[
        np.random.default_rng(0).choice(len(unit_vectors), num_cells, replace=False)
    ]
    for _ in range(100):
        labels = (unit_vectors @ centroids.T).argmax(axis=1)
        centroids = np.array(
            [unit_vectors[labels == cell].sum(axis=0) for cell in np.unique(labels)]
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return (unit_vectors @ centroids.T).max(axis=1).mean()


def test_index_assigns_each_vector_to_nearest_centroid(dataset, shared):
    documents = filter_searchable(dataset.rows("raw_inputs"))
    assignments = index_by("id", collect_rows(index.vector_index_build(*shared)))
    assert assignments.keys() == {row["id"].hex() for row in documents}
    if not documents:
        return
    rows = [assignments[row["id"].hex()] for row in documents]
    centroids = np.array(list({row["cell"]: row["centre"] for row in rows}.values()))
    unit_vectors = np.array([row["embedding"] for row in documents])
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    similarities = [row["similarity"] for row in rows]

    assert math.sqrt(len(rows)) / 2 <= len(centroids) <= 2 * math.sqrt(len(rows))
    assert similarities == pytest.approx(
        (unit_vectors * [row["centre"] for row in rows]).sum(1), abs=1e-6
    )
    assert similarities == pytest.approx(
        (unit_vectors @ centroids.T).max(axis=1), abs=1e-6
    )
    assert np.mean(similarities) >= 0.9 * converged_similarity(
        unit_vectors, len(centroids)
    )


@pytest.mark.parametrize(("effort", "recall"), [(None, 0.9), (1, 1), (1e-9, 0)])
def test_ann_search_returns_k_hits_and_meets_recall_for_effort(
    dataset, shared, effort, recall
):
    searches = build_saved_searches(
        dataset, filter_searchable(dataset.rows("raw_inputs"))
    )
    results = collect_rows(index.vector_ann_search(*shared, effort=effort))
    assert compute_recall(results, "query_id", searches) >= recall


def test_filtered_search_returns_k_hits_matching_filter(dataset, shared):
    documents = filter_searchable(dataset.rows("raw_inputs"))
    searches = {}
    for query in filter_searchable(dataset.rows("vector_queries")):
        if predicate := sequential.compile_filter(query["where_json"]):
            candidates = [row for row in documents if predicate(row) == 1]
            searches[query["query_id"]] = query["embedding"], candidates, 10
    assert (
        compute_recall(
            collect_rows(index.vector_ann_filtered(*shared)), "query_id", searches
        )
        >= 0.9
    )


def test_recall_increases_with_effort_until_exact(dataset, shared):
    report = {
        (r["query_id"], r["effort"]): r
        for r in collect_rows(index.vector_ann_recall(*shared))
    }
    searches = build_saved_searches(
        dataset, filter_searchable(dataset.rows("raw_inputs"))
    )
    assert len(report) == 4 * len(searches)
    for query_id, (vector, documents, k) in searches.items():
        exact_ids = [
            row["id"].hex() for row in sequential.rank_documents(vector, documents)[:k]
        ]
        trials = [report[query_id, effort] for effort in (5, 10, 25, 100)]
        overlaps = [set(exact_ids) & set(trial["found_ids"]) for trial in trials]
        recalls = [len(ids) / len(exact_ids) if exact_ids else 1 for ids in overlaps]
        assert all(trial["exact_ids"] == exact_ids for trial in trials)
        assert [trial["recall"] for trial in trials] == recalls == sorted(recalls)
        assert trials[-1]["found_ids"] == exact_ids


def test_related_documents_exclude_self_and_meet_recall_target(dataset, shared):
    documents = filter_searchable(dataset.rows("raw_inputs"))
    searches = {
        row["id"].hex(): (
            row["embedding"],
            [other for other in documents if other is not row],
            10,
        )
        for row in documents
    }
    results = collect_rows(index.related_documents(*shared))
    assert compute_recall(results, "id", searches, "related_id") >= 0.9


def build_text_searches(dataset):
    vectors = sequential.load_known_vectors(dataset)
    documents = filter_searchable(dataset.rows("raw_inputs"))
    return {
        request["request_id"]: (vector, documents, sequential.resolve_top_k(request))
        for request in dataset.rows("search_requests")
        if is_searchable(vector := vectors.get(request["query_text"]))
    }


def test_text_queries_use_index(dataset, shared, caplog):
    documents = index_by("id", dataset.rows("raw_inputs"))
    results = collect_rows(index.retrieve_indexed(*shared))
    assert "without an index" not in caplog.text
    assert compute_recall(results, "request_id", build_text_searches(dataset)) >= 0.9
    assert all(
        row["text"] == documents[bytes.fromhex(row["id"])]["text"] for row in results
    )


def test_missing_index_falls_back_to_exact_search(spark, awkward, caplog):
    any_size_settings = replace(EXAMPLE, embedding_size=None)
    searches = build_text_searches(awkward)
    results = collect_rows(
        index.retrieve_indexed(spark, awkward.path, settings=any_size_settings)
    )
    default_size_results = [row for row in results if row["request_id"] in searches]
    assert compute_recall(default_size_results, "request_id", searches) == 1
    assert "without an index" in caplog.text


def test_unreadable_index_falls_back_to_exact_search(spark, awkward, target, caplog):
    index.vector_index_build(spark, awkward.path, target)
    for file in Path(target).glob("data/vector_index_cells/*/*.parquet"):
        file.write_text("damaged for the test")
    results = collect_rows(index.retrieve_indexed(spark, awkward.path, target))
    assert compute_recall(results, "request_id", build_text_searches(awkward)) == 1
    assert "without an index" in caplog.text


def test_refresh_adds_and_removes_vectors_without_retraining_centroids(
    spark, dataset, target
):
    stored = dataset.rows("raw_inputs")
    requests = dataset.rows("document_requests")
    deleted_ids = {
        sequential.parse_hex_id(row["doc_id"])
        for row in requests
        if row["op"] == "delete"
    }
    backfilled = sequential.backfill_embeddings(
        stored, sequential.load_known_vectors(dataset)
    )
    remaining = filter_searchable(
        row for row in backfilled if row["id"] not in deleted_ids
    )
    initial_index = index.ensure_index(
        open_tables(spark, dataset.path, target), EXAMPLE
    )

    results = collect_rows(index.vector_index_refresh(spark, dataset.path, target))
    assert (
        compute_recall(results, "query_id", build_saved_searches(dataset, remaining))
        >= 0.9
    )
    unembedded_ids = {row["id"].hex() for row in stored if row["embedding"] is None}
    assert all(row["added"] == (row["id"] in unembedded_ids) for row in results)

    refreshed_index = index.ensure_index(
        open_tables(spark, dataset.path, target), EXAMPLE
    )
    assert np.array_equal(initial_index.centres, refreshed_index.centres)
    assert (
        index_by("id", collect_rows(refreshed_index.rows)).keys()
        == index_by("id", remaining).keys()
    )


def test_uncommitted_index_is_ignored_and_committed_index_is_reused(
    spark, sample, target
):
    with stopping_at_commit(1):
        index.vector_index_build(spark, sample.path, target)
    index.vector_index_build(spark, sample.path, target)
    with written_plans() as plans:
        hits_df = index.vector_ann_search(spark, sample.path, target)
    assert open_tables(spark, sample.path, target).version == 1
    assert any("PartitionFilters: [shard" in plan for plan in plans.values())
    searches = build_saved_searches(
        sample, filter_searchable(sample.rows("raw_inputs"))
    )
    assert compute_recall(collect_rows(hits_df), "query_id", searches) >= 0.9


def write_vector_dataset(directory, doc_vectors, query_vectors):
    return write_tables(
        directory,
        raw_inputs=[
            {"id": n.to_bytes(2), "embedding": vector}
            for n, vector in enumerate(doc_vectors)
        ],
        vector_queries=[
            {"query_id": n, "embedding": vector}
            for n, vector in enumerate(query_vectors)
        ],
    )


def test_probing_quarter_of_index_finds_most_neighbours(spark, sample):
    report = collect_rows(index.vector_ann_recall(spark, sample.path, percents=[25]))
    assert np.mean([row["recall"] for row in report]) >= 0.6


def test_out_of_distribution_queries_meet_recall_target(spark, tmp_path):
    normal = np.random.default_rng(2).normal
    doc_vectors = np.repeat(normal(size=(60, 64)), 100, axis=0) + normal(
        size=(6000, 64)
    )
    query_vectors = normal(size=(100, 64))
    hits = collect_rows(
        index.vector_ann_search(
            spark, write_vector_dataset(tmp_path, doc_vectors, query_vectors).path
        )
    )
    exact_ids = np.argsort(
        -query_vectors @ (doc_vectors.T / np.linalg.norm(doc_vectors, axis=1))
    )[:, :10]
    assert len(hits) == 1000
    assert (
        np.mean([int(hit["id"], 16) in exact_ids[hit["query_id"]] for hit in hits])
        >= 0.9
    )


def test_index_has_enough_cells_when_most_vectors_are_collinear(spark, tmp_path):
    rng = np.random.default_rng(0)
    collinear_vectors = rng.normal(size=64) * rng.uniform(0.1, 10, (9500, 1))
    data = write_vector_dataset(
        tmp_path, [*collinear_vectors, *rng.normal(size=(500, 64))], []
    )
    assert (
        50
        <= index.vector_index_build(spark, data.path).select("cell").distinct().count()
        <= 200
    )


def test_nearest_cells_are_correct_across_centroid_blocks(spark, monkeypatch):
    centroids, vectors = (
        np.random.default_rng(0).normal(size=(2, 25, 4)).astype(np.float32)
    )
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, embedding array<float>"
    )
    monkeypatch.setattr(cells, "CENTRE_BLOCK_BYTES", 10 * 4 * 4)
    assigned_df = (
        cells.with_nearest_cells(df, centroids, F.lit(12))
        .orderBy("id")
        .select("cells.cell")
    )
    expected = np.argsort(-vectors @ (centroids.T / np.linalg.norm(centroids, axis=1)))[
        :, :12
    ]
    assert [row.cell for row in assigned_df.collect()] == expected.tolist()


def test_default_effort_meets_recall_target_with_near_duplicates(spark, tmp_path):
    normal = np.random.default_rng(0).normal
    centroids = normal(size=(12, 64))
    originals = np.repeat(centroids, 15, axis=0) + normal(size=(180, 64))
    near_duplicates = np.repeat(originals, 14, axis=0) + normal(size=(2520, 64)) / 20
    queries = np.repeat(centroids, 3, axis=0) + normal(size=(36, 64))
    data = write_vector_dataset(tmp_path, near_duplicates, queries)
    results = collect_rows(index.vector_ann_search(spark, data.path))
    assert (
        compute_recall(
            results, "query_id", build_saved_searches(data, data.rows("raw_inputs"))
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "vectors",
    [[[1, 0]], [[1, 0], [2, 0], [3, 0]] * 4, [[1, 0], [-1, 0], [0, 1], [0, -1]]],
    ids=["one vector", "one direction", "opposites"],
)
def test_degenerate_datasets_can_be_indexed(spark, tmp_path, vectors):
    rows = [
        {
            "id": bytes([i]),
            "text": "",
            "created": datetime(2025, 1, 1),
            "embedding": vector,
        }
        for i, vector in enumerate(vectors)
    ]
    data = write_tables(tmp_path, raw_inputs=rows)
    settings = replace(EXAMPLE, embedding_size=2)
    related_df = index.related_documents(spark, data.path, settings=settings)
    assert related_df.count() == len(rows) * min(len(rows) - 1, 10)


@pytest.mark.parametrize(
    "block_bytes", [None, 4_000], ids=["few bands", "small blocks"]
)
def test_query_is_not_replicated_per_probed_shard(spark, monkeypatch, block_bytes):
    if block_bytes:
        monkeypatch.setattr(nearest, "BLOCK_BYTES", block_bytes)
    num_groups = 40 * nearest.GROUPS_PER_SHARD
    vectors = np.random.default_rng(0).normal(size=(num_groups, 8)).astype(np.float32)
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, embedding array<float>"
    )
    probe_exprs = f"sequence(0L, {num_groups - 1}) AS groups", "300 AS near"
    queries_df = df.where("id < 10").selectExpr(
        "id AS query", "embedding", "3 AS k", *probe_exprs
    )
    query_set = nearest.build_query_set(queries_df, may_broadcast=False)
    hits_df = nearest.compute_partial_hits(
        query_set, df.withColumn("groups", F.array("id"))
    )
    assert block_bytes or hits_df.count() <= 10 * 3 * 4

    exact_ids = np.argsort(
        -vectors[:10] @ (vectors.T / np.linalg.norm(vectors, axis=1))
    )[:, :3]
    results = collect_rows(nearest.merge_top_k(hits_df, 3).orderBy("query", "rank"))
    assert [(hit["id"], hit["is_far"]) for hit in results] == [
        (n, n >= 300) for n in exact_ids.flat
    ]


def test_centroid_training_uses_one_python_worker_per_task(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(64, 4))
    vectors_df = spark.createDataFrame(
        zip(vectors.tolist()), "embedding array<float>"
    ).coalesce(2)
    to_arrow, plans = type(vectors_df).toArrow, []

    def to_arrow_spy(df):
        plans.append(get_executed_plan(df))
        return to_arrow(df)

    monkeypatch.setattr(type(vectors_df), "toArrow", to_arrow_spy)
    centroids = cells.train_centroids(vectors_df, 4)
    monkeypatch.setattr(cells, "CENTRE_BLOCK_BYTES", 5 * 4 * 4)
    assert cells.train_centroids(vectors_df, 4) == pytest.approx(centroids, abs=1e-6)
    stages = [stage for plan in plans for stage in plan.split("Exchange")]
    assert (
        max(
            stage.count("ArrowEvalPython") + stage.count("MapInArrow")
            for stage in stages
        )
        == 1
    )
