import random
from collections import Counter
from itertools import combinations

import pytest

from docvec.llm import components, jaccard_join, shingle_sets
from docvec.llm.jaccard_join import drop_near_duplicates, similarity_components
from tests.llm.corpus import (
    documents,
    replace_random_words,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def build_corpus():
    base = generate_text("family", 120)
    shared_line = generate_text("line", 30)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 500 + step, 2))
    words = [f"w{i}" for i in range(105)]
    texts = [
        *(replace_random_words(base, seed, seed % 6) for seed in range(70)),
        *chain,
        *(f"{shared_line} {generate_text(seed, seed % 14)}" for seed in range(50)),
        *(" ".join(words[:count]) for count in (104, 79, 60)),
        *(
            "a b",
            "A\tb ",
            "a b c",
            "b a",
            "É b",
            "é b",
            "a\u00a0b",
            "a a a a a",
            "a a a a a a a",
        ),
        *(generate_text(seed, 60) for seed in range(100, 130)),
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *build_edge_case_rows(), (None, base)]


def build_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(sets, percent):
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left
        and (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    ]


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_components(rows, width=5, percent=75):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [build_shingles(text, width) for _, text in rows]
    roots = find_component_roots(len(rows), find_similar_pairs(sets, percent))
    assignments = [
        {"doc_id": doc_id, "n_shingles": len(shingles), "component_id": rows[root][0]}
        for (doc_id, _), shingles, root in zip(rows, sets, roots, strict=True)
    ]
    return assignments, [rows[root] for root in set(roots)]


@pytest.fixture
def small_steps(monkeypatch):
    monkeypatch.setattr(shingle_sets, "SLICE_BYTES", 3000)
    monkeypatch.setattr(shingle_sets, "PART_TEXT_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "CROWD", 2)


def test_components_match_brute_force(spark):
    docs = with_conflicting_columns(documents(spark, build_corpus()))
    assert_rows_equal(
        similarity_components(docs), brute_force_components(build_corpus())[0]
    )


def test_components_match_brute_force_with_custom_settings_and_small_slices(
    spark, small_steps, large_plans
):
    actual = similarity_components(
        documents(spark, build_corpus(), 5), width=3, percent=85
    )
    assert_rows_equal(actual, brute_force_components(build_corpus(), 3, 85)[0])


def test_component_level_pruning_preserves_connectivity(spark, monkeypatch):
    original_links_to_leaders = jaccard_join._links_to_leaders

    def sample_leader_links(*args):
        return original_links_to_leaders(*args).where("pmod(set ^ other_set, 4) = 0")

    monkeypatch.setattr(jaccard_join, "_links_to_leaders", sample_leader_links)
    monkeypatch.setattr(jaccard_join, "FEW_CANDIDATES", 0)
    actual = similarity_components(documents(spark, build_corpus()))
    assert_rows_equal(actual, brute_force_components(build_corpus())[0])


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark, small_steps):
    rows = [row for row in build_corpus() if row[0] is not None and row[0] < 9000]
    members, edges = jaccard_join.jaccard_join(documents(spark, rows))
    texts = dict(rows)
    sets_by_id = {
        row["set"]: build_shingles(texts[row["doc_id"]])
        for row in collect_rows(members)
    }
    sets = list(sets_by_id.values())
    assert len(set(sets)) == len(sets)
    pair_counts = Counter()
    for edge in collect_rows(edges):
        left = sets_by_id[edge["set"]]
        right = sets_by_id[edge["other_set"]]
        assert edge["jaccard"] == len(left & right) / len(left | right)
        pair_counts[frozenset((left, right))] += 1
    assert pair_counts == Counter(
        frozenset((sets[a], sets[b])) for a, b in find_similar_pairs(sets, 75)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = with_conflicting_columns(documents(spark, build_corpus()))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = Counter((row["doc_id"], row["text"]) for row in collect_rows(deduplicated))
    assert actual == Counter(brute_force_components(build_corpus())[1])


@pytest.fixture
def verified_counts(monkeypatch):
    verify, counts = jaccard_join._verified, []

    def count_and_verify(pairs, percent):
        counts.append(pairs.count())
        return verify(pairs, percent)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    return counts


def test_large_cluster_avoids_all_pairs_verification(spark, verified_counts):
    rows = [
        (seed, replace_random_words(generate_text("family", 200), seed, 2))
        for seed in range(1500)
    ]
    actual = collect_rows(similarity_components(documents(spark, rows)))
    assert {row["component_id"] for row in actual} == {0}
    assert sum(verified_counts) < 5 * len(rows)


def test_clusters_sharing_one_line_avoid_all_pairs_verification(spark, verified_counts):
    bodies = [generate_text("one", 300), generate_text("other", 300)]
    shared_line = generate_text("line", 12)
    texts = [replace_random_words(bodies[seed % 2], seed, 2) for seed in range(1500)]
    rows = [
        (seed, text if seed % 3 else f"{shared_line} {text}")
        for seed, text in enumerate(texts)
    ]
    actual = collect_rows(similarity_components(documents(spark, rows)))
    assert all(row["component_id"] == row["doc_id"] % 2 for row in actual)
    assert sum(verified_counts) < 5 * len(rows)


def test_empty_input_returns_no_components(spark):
    assert similarity_components(documents(spark, [])).count() == 0


def test_connected_components_when_graph_spans_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 40)
    nodes = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151], strict=True),
        *((299, n) for n in nodes[200:280]),
    ]
    graph = spark.createDataFrame([*edges, (5, 5)], "a long, b long").repartition(6)
    component_by_node = dict(components.connected_components(graph).collect())
    assert [
        component_by_node.get(node, node) for node in range(300)
    ] == find_component_roots(300, edges)
