import json
import random
import re
from collections import Counter
from itertools import cycle
from unittest import mock

import pytest
from pyspark.sql import functions as F

from docvec.functions.filters import InvalidRequest, compile_filter
from docvec.operators import find as find_operators
from docvec.operators.find import FindRequest, find
from docvec.plans import document_reads
from docvec.plans.document_reads import REJECTED_FINDS
from docvec.sources.tables import DOCUMENTS
from docvec.sources.warehouse import open_tables
from tests import sequential
from tests.support import (
    assert_rows_equal,
    read_committed_rows,
    get_executed_plan,
    collect_rows,
    write_tables,
)


@pytest.fixture
def documents(spark, awkward):
    return open_tables(spark, awkward.path).read(DOCUMENTS)


def expected_pages(dataset):
    store = dataset.rows("raw_inputs")
    for request in dataset.rows("find_requests"):
        page = sequential.find(store, request)
        base_row = {"request_id": request["request_id"]}
        if page is None:
            yield base_row | {"position": 0, "status": "rejected"} | dict.fromkeys(
                sequential.COLUMNS
            )
        for position, document in enumerate(page or (), start=1):
            projected = sequential.project(document, request["select_fields"])
            yield base_row | {"position": position, "status": "ok"} | projected


def test_saved_requests_match_sequential_evaluation(spark, dataset, target):
    expected = list(expected_pages(dataset))
    assert_rows_equal(
        document_reads.find_documents(spark, dataset.path, target), expected
    )
    rejected = read_committed_rows(spark, dataset, target, REJECTED_FINDS)
    assert len(rejected) == sum(row["status"] == "rejected" for row in expected)
    assert all(row["reason"] for row in rejected)


@pytest.mark.usefixtures("large_plans")
def test_pagination_is_exact_with_bounds_and_multiple_scans(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(find_operators, "REQUESTS_PER_SCAN", 20)
    with mock.patch.object(
        find_operators, "_not_after", wraps=find_operators._not_after
    ) as bound_spy:
        assert_rows_equal(
            document_reads.find_documents(spark, awkward.path), expected_pages(awkward)
        )
    assert bound_spy.call_count > 2


def test_id_lookups_add_no_extra_scans(spark, awkward, tmp_path):
    store = awkward.rows("raw_inputs")
    rng = random.Random(3)
    ids = [
        *(row["id"].hex() for row in store[:40]),
        store[0]["id"].hex().upper(),
        "00",
        None,
    ]
    sort_orders = [
        None,
        ["-id"],
        ["-created", "text"],
        ["embedding"],
        ["flux_task_id", "-embedding"],
    ]
    filters = [
        *(["eq", "id", rng.choice(ids)] for _ in range(200)),
        *(["in", "id", rng.choices(ids, k=count % 12)] for count in range(400)),
        *(
            ["eq", "id", "xyz"],
            ["in", "id", "ab"],
            ["in", "id", [7]],
            ["ne", "id", ids[0]],
        ),
    ]
    requests = [
        {
            "request_id": request_id,
            "where_json": json.dumps(where),
            "select_fields": rng.choice([None, ["text"], ["id", "title"]]),
            "order_fields": rng.choice(sort_orders) if request_id % 50 else ["score"],
            "row_limit": rng.choice([None, 0, 3]) if request_id % 70 else -1,
            "row_offset": rng.choice([None, -1, 2]),
        }
        for request_id, where in enumerate(filters)
    ]
    data = write_tables(tmp_path, raw_inputs=store, find_requests=requests)
    with mock.patch.object(
        find_operators, "_page_ids", wraps=find_operators._page_ids
    ) as scan_spy:
        assert_rows_equal(
            document_reads.find_documents(spark, data.path), expected_pages(data)
        )
    assert scan_spy.call_count == 1


def test_filter_match_counts_use_three_valued_logic(spark, dataset):
    store, expected = dataset.rows("raw_inputs"), []
    for request in dataset.rows("find_requests"):
        predicate = sequential.compile_filter(request["where_json"])
        counts = (
            Counter(map(predicate, store)) if predicate else dict.fromkeys([1, 0, 0.5])
        )
        count_columns = {
            "n_true": counts[1],
            "n_false": counts[0],
            "n_unknown": counts[0.5],
        }
        expected.append(
            {
                "request_id": request["request_id"],
                "valid": bool(predicate),
                **count_columns,
            }
        )
    assert_rows_equal(document_reads.filter_match_counts(spark, dataset.path), expected)


@pytest.mark.parametrize(
    ("limit", "offset"), [(7, 3), (None, 3), (0, 0), (5, 10**6), (4, -1)]
)
def test_single_request_sorts_by_unselected_columns(awkward, documents, limit, offset):
    sort_order = ["-flux_task_id", "embedding"]
    request_row = {
        "where_json": None,
        "order_fields": sort_order,
        "row_limit": limit,
        "row_offset": offset,
    }
    page = sequential.find(awkward.rows("raw_inputs"), request_row)
    request = FindRequest(["title", "id", "id"], None, sort_order, limit, offset)
    expected = [{"position": n, "id": row["id"]} for n, row in enumerate(page, start=1)]
    assert_rows_equal(find(documents, request, 64), expected)


@pytest.mark.parametrize(
    "request_",
    [
        FindRequest(where=("like", "text", "a")),
        FindRequest(where=("eq", "title", "a")),
        FindRequest(where=("or", (), ("eq", "id", "xyz"))),
        FindRequest(where='["eq", "text", "\\ud800"]'),
        FindRequest(order_by=["-score"]),
        FindRequest(limit=-1),
    ],
)
def test_invalid_requests_are_rejected_before_reading_data(documents, request_):
    with pytest.raises(InvalidRequest):
        find(documents, request_, 64)


def test_filters_nested_beyond_the_recursion_limit(awkward, documents):
    ids = sorted(row["id"] for row in awkward.rows("raw_inputs"))
    where, matching_ids = ["in", "id", []], set()
    for level in range(600):
        doc_id = ids[level * 7 % len(ids)]
        if level % 2:
            where = ["not", ["or", ["eq", "id", doc_id.hex()], ["not", where]]]
            matching_ids.discard(doc_id)
        else:
            where = ["or", where, ["eq", "id", doc_id.hex()]]
            matching_ids.add(doc_id)
    for negate, expected in ((False, matching_ids), (True, set(ids) - matching_ids)):
        filtered_df = documents.where(
            compile_filter(json.dumps(where), 64, negate=negate)
        )
        assert {row["id"] for row in collect_rows(filtered_df)} == expected


def test_json_filters_have_no_depth_limit(documents):
    where = '["not", ' * 50_001 + '["eq", "text", ""]' + "]" * 50_001
    assert (
        documents.where(compile_filter(where, 64)).count()
        == documents.where("text != ''").count()
    )
    with pytest.raises(InvalidRequest, match="unknown filter op"):
        compile_filter("[" * 50_000 + "]" * 50_000, 64)


def build_nested_filter(connectives, predicates):
    """Build a JSON filter with one nesting level per predicate."""
    *outer, innermost = map(json.dumps, predicates)
    prefixes = (
        f'["{op}", {predicate}, '
        for op, predicate in zip(cycle(connectives), outer, strict=False)
    )
    return "".join(prefixes) + innermost + "]" * len(outer)


@pytest.mark.parametrize(("connective", "op"), [("or", "eq"), ("and", "ne")])
def test_deep_comparison_chain_compiles_to_single_lookup(
    documents, awkward, connective, op
):
    stored_ids = sorted(row["id"] for row in awkward.rows("raw_inputs"))
    filter_ids = {*stored_ids[::3], *(n.to_bytes(5) for n in range(50_000))}
    where = build_nested_filter(
        [connective], [[op, "id", doc_id.hex()] for doc_id in sorted(filter_ids)]
    )
    filtered_df = documents.where(compile_filter(where, 64)).select("id")
    assert sorted(row["id"] for row in collect_rows(filtered_df)) == [
        doc_id for doc_id in stored_ids if (doc_id in filter_ids) == (op == "eq")
    ]
    assert "CASE" not in get_executed_plan(filtered_df)


def test_deep_filter_deduplicates_predicates(documents):
    predicates = [["gt", "text", "a"], ["lt", "created", "2025-03-10"]] * 25_000
    filtered_df = documents.where(
        compile_filter(build_nested_filter(["and", "or"], predicates), 64)
    )
    assert (
        filtered_df.count()
        == documents.where("text > 'a' AND created < '2025-03-10'").count()
        > 0
    )


@pytest.mark.parametrize("connective", ["and", "or"])
@pytest.mark.parametrize(("op", "sign"), [("eq", "="), ("ne", "!=")])
def test_comparison_chain_preserves_sql_null_semantics(documents, connective, op, sign):
    where = build_nested_filter(
        [connective], [[op, "text", value] for value in ("", None, "other")]
    )
    sql_predicate = F.expr(
        f" {connective} ".join(f"text {sign} {v}" for v in ("''", "NULL", "'other'"))
    )
    for negate, expected in ((False, sql_predicate), (True, ~sql_predicate)):
        mismatch = compile_filter(where, 64, negate=negate).eqNullSafe(
            True
        ) != expected.eqNullSafe(True)
        assert documents.where(mismatch).count() == 0


def test_shallow_page_uses_predicate_pushdown_without_shuffle(spark, awkward):
    plan = get_executed_plan(document_reads.find_single_page(spark, awkward.path))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(created", plan)
    assert "embedding" not in plan
