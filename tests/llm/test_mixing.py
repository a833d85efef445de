from collections import Counter

import pytest

from docvec.llm import mixing
from docvec.llm.mixing import MixtureLevel, compute_leaf_budgets, mix_sources
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

LEVELS = [
    MixtureLevel("lang", {"en": 3, "de": 1}, default=0),
    MixtureLevel("source", {("en", "b"): 2}),
]
ROWS = [
    (
        doc_id,
        generate_text(doc_id, 1 + doc_id % 17),
        "en" if doc_id % 4 else "de",
        "ab"[doc_id % 3 == 0],
    )
    for doc_id in range(600)
]


def compute_budgets(spark, supply, total_tokens, max_epochs=1):
    rows = [(list(path), tokens) for path, tokens in supply.items()]
    supply_df = spark.createDataFrame(rows, "path array<string>, supply long")
    budgets = compute_leaf_budgets(
        supply_df, LEVELS, total_tokens, max_epochs
    ).collect()
    return [budget for _, budget in sorted(budgets)]


@pytest.mark.parametrize(
    ("english", "total", "expected"),
    [
        pytest.param((9000, 9000), 1200, [150, 150, 300, 600], id="plenty"),
        pytest.param(
            (9000, 100), 1200, [150, 150, 800, 100], id="a sibling makes up for it"
        ),
        pytest.param(
            (200, 100), 1200, [450, 450, 200, 100], id="then the parent's sibling"
        ),
        pytest.param(
            (200, 100), 99_999, [1000, 1000, 200, 100], id="too little of everything"
        ),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, english, total, expected
):
    supply = {("de", "a"): 1000, ("de", "b"): 1000, ("fr", "a"): 5000}
    supply |= {("en", "a"): english[0], ("en", "b"): english[1]}
    assert compute_budgets(spark, supply, total) == expected


def test_rounding_preserves_total_token_budget(spark):
    supply = {
        (lang, str(source)): 50 + source for lang in ("en", "de") for source in range(7)
    }
    assert sum(compute_budgets(spark, supply, 1003, max_epochs=3)) == 1003


def test_each_leaf_selects_shortest_prefix_across_epochs_that_meets_budget(spark):
    docs = documents(spark, ROWS)
    all_samples = collect_rows(
        mix_sources(docs, LEVELS, total_tokens=10**9, max_epochs=4, seed=5)
    )
    assert Counter(row["doc_id"] for row in all_samples) == dict.fromkeys(range(600), 4)
    remaining_budget = {
        ("de", "a"): 1000,
        ("de", "b"): 1000,
        ("en", "a"): 2000,
        ("en", "b"): 4000,
    }
    expected = []
    for row in sorted(all_samples, key=lambda row: (row["epoch"], row["draw"])):
        assert row["n_tokens"] == len(row["text"].split()) + 1
        if remaining_budget[tuple(row["mix_path"])] > 0:
            remaining_budget[tuple(row["mix_path"])] -= row["n_tokens"]
            expected.append(row)
    mixed = mix_sources(
        docs.repartition(7), LEVELS, total_tokens=8000, max_epochs=4, seed=5
    )
    assert_rows_equal(mixed, expected)
    assert not any(
        operator in get_executed_plan(mixed)
        for operator in ("Python", "Arrow", "Pandas", "SortMerge")
    )


def test_sample_depends_on_seed_but_not_on_broadcast_threshold(spark, monkeypatch):
    def sample_doc_ids(seed):
        mixed = mix_sources(documents(spark, ROWS), LEVELS, corpus_share=0.3, seed=seed)
        return {row["doc_id"] for row in collect_rows(mixed)}

    baseline_ids = sample_doc_ids(1)
    monkeypatch.setattr(mixing, "BROADCAST_TREE_BYTES", 0)
    assert baseline_ids == sample_doc_ids(1) != sample_doc_ids(2)


def test_mixture_includes_edge_case_rows_and_null_group_keys(spark):
    docs = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    mixed = collect_rows(
        mix_sources(docs, [MixtureLevel("lang"), MixtureLevel("source")])
    )
    assert Counter((row["doc_id"], row["text"]) for row in mixed) == Counter(
        build_edge_case_rows()
    )
    assert {(row["path"], row["epoch"]) for row in mixed} == {("mine", 0)}


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(documents(spark, []), LEVELS, total_tokens=100).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="weights"):
        MixtureLevel("lang", {"en": -1})
