from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from docvec.llm import neighbours
from docvec.llm.multiprobe import LSHIndex, _ProbeSequence
from docvec.llm.neighbours import nearest_by_inner_product
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def compute_recall(results, vectors, query_ids, k):
    """Validate result ordering and scores, then return recall@k against brute-force search."""
    results_by_query = defaultdict(list)
    for row in sorted(results, key=lambda row: row["rank"]):
        results_by_query[row["query_id"]].append(row)
    assert sorted(results_by_query) == list(query_ids)
    hits = 0
    for query_id, rows in results_by_query.items():
        exact_scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -np.inf
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and len(
            set(ids)
        ) == k
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["score"] for row in rows] == pytest.approx(
            exact_scores[ids], rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    return hits / (k * len(results_by_query))


@pytest.mark.parametrize("kind", ["uniform", "uneven lengths", "a third are copies"])
def test_recall_against_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 400_000)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", 30_000)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (3000, 1)).astype(np.float32)
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors.tolist()))
    results = collect_rows(
        nearest_by_inner_product(embeddings.where("vec_id % 20 = 0"), embeddings, 10)
    )
    assert compute_recall(results, vectors, range(0, 3000, 20), 10) >= 0.9


def test_search_on_clustered_vectors_meets_recall_with_few_candidates():
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.standard_normal((200, 32)), 100, axis=0)
    vectors = centres + 0.25 * rng.standard_normal(centres.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = LSHIndex(vectors, tables=24, seed=0)
    hits = 0
    num_scored = 0
    for query in vectors[::400]:
        rows, _, count = index.search(query, 10, 0.95, -np.inf)
        hits += len(set(rows) & set(np.argsort(-vectors @ query)[:10]))
        num_scored += count
    assert hits >= 0.9 * 500 and num_scored <= 0.15 * 50 * len(vectors)


def test_easy_query_avoids_sorting_all_probes():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((100, 32)), 100, axis=0)
    vectors += 0.25 * rng.standard_normal(vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = LSHIndex(vectors, tables=24, seed=0)
    with mock.patch.object(np, "argsort", wraps=np.argsort) as argsort:
        index.search(vectors[0], 10, 0.95, -np.inf)
    assert sum(call.args[0].size for call in argsort.call_args_list) < 1000


@pytest.mark.parametrize("decimals", [2, 12])
def test_probe_order_matches_full_sort_including_ties(decimals):
    distances = np.random.default_rng(4).uniform(1, 9, (4, 256)).round(decimals)
    distances[:, 0] = 0
    expected = np.argsort(distances.astype(np.float32), axis=None)
    probes = _ProbeSequence(distances)
    probe_ids = np.arange(distances.size)
    for end in (20, 100, 500, 2500):
        assert list(probes.sums(np.zeros(4), probe_ids, 4, end)) == list(
            expected[4:end]
        )


@pytest.mark.parametrize("recall", [0, 0.95, 1])
def test_batched_scoring_matches_single_query_search(recall):
    vectors = np.random.default_rng(5).standard_normal((900, 12))
    vectors[::3] = vectors[0]
    index = LSHIndex(vectors, tables=6, seed=0)
    queries = vectors[:70]
    for query_row, (query, scorer) in enumerate(
        zip(queries, index.scorers(queries), strict=True)
    ):
        args = query, 5, recall, -np.inf, query_row
        np.testing.assert_equal(index.search(*args, scorer), index.search(*args))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [-inf, 1.0]]
    rows = [
        *enumerate(
            [
                [1.0, 0.0],
                [2.0, 5.0],
                [2.0, -5.0],
                [-1.0, 0.0],
                [1.0, 1.0, 1.0],
                *invalid_vectors,
            ]
        ),
        *[(None, [9.0, 9.0]), (1, [2.0, 5.0]), (3, [-7.0, 0.0])],
    ]
    embeddings = with_conflicting_columns(table(spark, rows))
    results = nearest_by_inner_product(
        embeddings.where("vec_id NOT IN (1, 2, 3)"), embeddings, 20
    )
    assert sorted(map(tuple, results.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_queries_or_vectors_return_no_neighbours(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1.0])])
    assert nearest_by_inner_product(empty_df, single_row_df, 3).count() == 0
    assert nearest_by_inner_product(single_row_df, empty_df, 3).count() == 0
