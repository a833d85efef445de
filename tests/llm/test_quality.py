from collections import Counter

import numpy as np
import pytest

from docvec.llm.quality import co_train, fit_logistic
from docvec.llm.queries import read_table
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


# These helpers deliberately corrupt text to create synthetic low-quality documents.
def shouted(text):
    return " ".join(f"{word.upper()}!!" for word in text.split())


def stuttered(text):
    return " ".join(word for word in text.split()[::15] for _ in range(15))


def add_price_suffixes(text):
    return " ".join(f"{word}${i % 10}" for i, word in enumerate(text.split()))


def test_classifies_held_out_documents_accurately(spark):
    corruptions = {0: shouted, 1: stuttered}
    rows = [
        (
            n,
            corruptions.get(n % 7, str)(generate_text(n, 40 + n % 90)),
            "en",
            f"s{n % 4}",
        )
        for n in range(1500)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 7 > 1)) for n in range(400)], LABEL_SCHEMA
    )
    docs = documents(spark, rows)
    model = co_train(docs, labels, max_labelled=200, pseudo_per_round=100)
    held_out = [row for row in collect_rows(model.score(docs)) if row["doc_id"] >= 400]
    errors = np.array(
        [row["quality_score"] - (row["doc_id"] % 7 > 1) for row in held_out]
    )
    assert len(held_out) == 1100 and np.mean(np.abs(errors) < 0.5) >= 0.99
    assert np.mean(errors**2) < 0.01
    for round_num, pseudo_label_counts in enumerate(model.taught, 1):
        assert all(
            60 * round_num < count < 140 * round_num
            for count in pseudo_label_counts.values()
        )


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    def build_row(n):
        text = generate_text(n, 60)
        spam_text = stuttered(text) if n < 200 else add_price_suffixes(text)
        return (n, text, "en", "press") if n % 2 else (n, spam_text, "xx", "spam")

    docs = documents(spark, map(build_row, range(1200)))
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    held_out = documents(spark, [(1, add_price_suffixes(generate_text("new", 60)))])
    baseline, co_trained = (
        co_train(docs, labels, rounds=n).score(held_out).first() for n in (0, 3)
    )
    assert baseline.content_score > 0.5 > co_trained.content_score


def test_scoring_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    label_rows = [(9006, 1), (9006, 0), (9004, 1), (9007, None), (None, 0), (77, 0)]
    scored = collect_rows(
        co_train(docs, spark.createDataFrame(label_rows, LABEL_SCHEMA)).score(docs)
    )
    assert Counter((row["doc_id"], row["text"]) for row in scored) == Counter(
        build_edge_case_rows()
    )
    for row in scored:
        assert (0 < row["quality_score"] < 1) == bool((row["text"] or "").split())


def test_keeps_all_non_blank_documents_when_labels_are_empty(spark):
    docs = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    filtered = co_train(docs, spark.createDataFrame([], LABEL_SCHEMA), rounds=1).keep(
        docs
    )
    assert filtered.columns == docs.columns and filtered.count() == 7


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        co_train(docs, spark.createDataFrame([], LABEL_SCHEMA), rounds=1)
        .score(docs)
        .count()
        == 0
    )


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2.0, -1.0] + 0.5)))
    model = fit_logistic(features, labels)
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    docs, labels = (
        read_table(spark, sample.path, name) for name in ("documents", "labels")
    )
    scored = co_train(docs, labels.where("doc_id % 2 = 0")).score(docs)
    held_out = collect_rows(
        scored.join(labels.where("doc_id % 2 = 1"), "doc_id").drop("text")
    )
    assert (
        np.mean([(row["quality_score"] >= 0.5) == row["quality"] for row in held_out])
        >= 0.95
    )
