from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from docvec.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.corpus import documents, build_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

ROWS = [
    *((doc_id, "Hot TEXT" if doc_id % 2 else "hot text") for doc_id in range(200)),
    *((doc_id, f"text {doc_id % 150}") for doc_id in range(200, 500)),
    (199, "hot text"),
    (None, "HOT text"),
    (600, "É"),
    (601, "é"),
    *build_edge_case_rows(),
]


def expected_duplicate_marks(rows):
    ids_by_digest = {}
    for doc_id, text in rows:
        ids_by_digest.setdefault(
            sha256((text or "").encode().lower()).digest(), []
        ).append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        for rank, doc_id in enumerate(ids):
            marks = {"keep_id": ids[0], "group_size": len(ids), "kept": rank == 0}
            yield {"doc_id": doc_id, "digest": digest, **marks}


@pytest.mark.parametrize("counters", [1, 4, 4096])
def test_duplicate_marks_are_independent_of_heavy_hitter_threshold(spark, counters):
    docs = with_conflicting_columns(documents(spark, ROWS))
    assert_rows_equal(
        mark_exact_duplicates(docs, counters), list(expected_duplicate_marks(ROWS))
    )


def test_drops_duplicates_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs, counters=4)
    assert deduplicated.columns == docs.columns
    expected_ids = Counter(
        row["doc_id"] for row in expected_duplicate_marks(ROWS) if row["kept"]
    )
    assert Counter(row["doc_id"] for row in collect_rows(deduplicated)) == expected_ids


def test_find_heavy_hitters_returns_exactly_the_frequent_digests(spark):
    skewed_key = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 5 = 1 THEN -2 ELSE id % 700 END"
    )
    digests = spark.range(0, 30_000, 1, 4).select(
        F.col("id").alias("doc_id"),
        skewed_key.cast("string").cast("binary").alias("digest"),
    )
    heavy_hitters = {
        tuple(row.values())
        for row in collect_rows(find_heavy_hitters(digests, 30_000, 9))
    }
    assert heavy_hitters == {(b"-1", 10_000, 29_997), (b"-2", 4_000, 29_996)}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )
