import json
import math
import re
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docvec import EXAMPLE
from docvec.functions.filters import InvalidRequest
from docvec.operators.scoring import find_top_k_matches
from docvec.plans import full_flow, search
from docvec.plans.embedding import embed_worker_drain
from docvec.plans.ingest import ingest_texts
from docvec.sources.tables import DOCUMENTS, TASKS
from tests import sequential
from tests.support import (
    assert_rows_equal,
    index_by,
    read_committed_rows,
    collect_rows,
    stopping_at_commit,
    write_tables,
    written_plans,
)


def expected_searches(dataset):
    documents = dataset.rows("raw_inputs")
    for query in dataset.rows("vector_queries"):
        predicate, row = sequential.compile_filter(query["where_json"]), {
            "query_id": query["query_id"]
        }
        if predicate is None or not sequential.is_valid(query["embedding"]):
            null_fields = dict.fromkeys(["score", *sequential.COLUMNS])
            yield row | {"rank": 0, "status": "rejected"} | null_fields
            continue
        ranking = sequential.rank_documents(
            query["embedding"], [d for d in documents if predicate(d) == 1]
        )
        for rank, hit in enumerate(ranking[: sequential.resolve_top_k(query)], start=1):
            projected = sequential.project(hit, query["select_fields"])
            yield row | {
                "rank": rank,
                "status": "ok",
                "score": hit["score"],
            } | projected


def test_saved_searches_filter_before_ranking(spark, dataset):
    assert_rows_equal(
        search.vector_search_requests(spark, dataset.path), expected_searches(dataset)
    )


@pytest.mark.usefixtures("large_plans")
def test_blockwise_search_matches_broadcast_search(spark, awkward):
    assert_rows_equal(
        search.vector_search_requests(spark, awkward.path), expected_searches(awkward)
    )


@pytest.mark.parametrize("seed", range(10))
def test_top_k_is_exact_across_batches_with_tied_scores(seed):
    rng = np.random.default_rng(seed)

    def generate_vectors(count):
        return rng.integers(-1, 2, size=(count, 3)).astype(float).tolist()

    documents = [
        {"id": int(doc_id), "embedding": vector, "groups": [int(doc_id) % 3]}
        for doc_id, vector in zip(
            rng.permutation(300), generate_vectors(300), strict=True
        )
    ]
    queries = [
        {"query": n, "embedding": vector, "k": [1, 4, 25, 400][n % 4], "groups": [0, 2]}
        for n, vector in enumerate([*generate_vectors(11), [0.0] * 3, [math.nan] * 3])
    ]
    expected = []
    for query in queries:
        scored = [
            {
                "id": row["id"],
                "score": sequential.cosine_similarity(
                    query["embedding"], row["embedding"]
                ),
            }
            for row in documents
            if row["groups"] != [1]
        ]
        scored.sort(
            key=lambda hit: (hit["score"] is None, -(hit["score"] or 0), hit["id"])
        )
        query_fields = {"query": query["query"], "k": query["k"]}
        expected += [hit | query_fields for hit in scored[: query["k"]]]
    batches = pa.Table.from_pylist(documents).to_batches(max_chunksize=70)
    actual = pa.Table.from_batches(
        find_top_k_matches(pa.Table.from_pylist(queries), batches)
    )
    assert_rows_equal(actual.to_pylist(), expected)


def test_rejected_searches_report_first_applicable_reason(spark, dataset):
    def get_rejection_reason(vector):
        if vector is not None and len(vector) != 64:
            return "wrong_size", len(vector)
        return (
            "no_vector"
            if vector is None
            else "null_element" if None in vector else None
        ), None

    vectors_by_text = {
        row["text"]: row["embedding"] for row in dataset.rows("text_vectors")
    }
    outages = [
        (row["started_at"], row["ended_at"]) for row in dataset.rows("model_outages")
    ]
    expected = {}
    for row in dataset.rows("search_requests"):
        in_outage = any(start <= row["requested_at"] < end for start, end in outages)
        reason = (
            ("outage", None)
            if in_outage
            else get_rejection_reason(vectors_by_text.get(row["query_text"]))
        )
        expected["text", row["request_id"]] = reason
    for row in dataset.rows("vector_queries"):
        reason, size = get_rejection_reason(row["embedding"])
        if not reason and sequential.compile_filter(row["where_json"]) is None:
            reason = "invalid_filter"
        expected["vector", row["query_id"]] = reason, size

    rejected = collect_rows(search.refused_searches(spark, dataset.path))
    assert all(row.pop("detail") for row in rejected)
    actual = sorted(tuple(row.values()) for row in rejected)
    assert actual == sorted(
        (*key, *rejection) for key, rejection in expected.items() if rejection[0]
    )


def test_corpus_retrieval_ranks_deduplicated_documents(spark, dataset):
    unique_documents = {}
    for row in sorted(dataset.rows("documents"), key=lambda row: row["doc_id"]):
        if any(counts := sequential.count_tokens(row["text"])):
            document = {"id": row["doc_id"], "embedding": counts}
            unique_documents.setdefault(sequential.flat(row["text"]), document)
    expected = [
        {
            "item_id": query["item_id"],
            "rank": rank,
            "doc_id": hit["id"],
            "score": hit["score"],
        }
        for query in dataset.rows("benchmark")
        if any(counts := sequential.count_tokens(query["text"]))
        for rank, hit in enumerate(
            sequential.rank_documents(counts, unique_documents.values())[:5], start=1
        )
    ]
    assert_rows_equal(search.corpus_retrieve(spark, dataset.path), expected)


def test_full_flow_resumes_after_interruption_between_stages(spark, dataset, target):
    vectors = sequential.load_known_vectors(dataset)
    expected_documents = sequential.backfill_embeddings(
        sequential.ingest(dataset)[1], vectors
    )
    with stopping_at_commit(2):
        full_flow.ingest_embed_search(spark, dataset.path, target)
    assert_rows_equal(
        full_flow.ingest_embed_search(spark, dataset.path, target),
        sequential.answer_requests(
            dataset.rows("search_requests"), expected_documents, vectors
        ),
    )
    documents = index_by("id", read_committed_rows(spark, dataset, target, DOCUMENTS))
    tasks = index_by("id", read_committed_rows(spark, dataset, target, TASKS))
    for new_document in (
        row for row in expected_documents if "flux_task_id" not in row
    ):
        status = tasks[documents[new_document["id"]]["flux_task_id"]]["status"]
        assert status == ("completed" if new_document["embedding"] else "failed")


@pytest.fixture
def tangled_store(tmp_path):
    """Write pending documents with duplicate rows and shared, ineligible or missing tasks."""
    now = datetime(2025, 4, 1)

    def make_document(hex_id, text, task_id):
        return {
            "id": bytes.fromhex(hex_id),
            "text": text,
            "created": now,
            "flux_task_id": task_id,
        }

    def make_task(task_id, hex_id, status="pending"):
        payload = {
            "id": hex_id,
            "meta": {"track_id": hex_id},
            "repository": EXAMPLE.repository,
        }
        state = {
            "status": status,
            "attempts": 0,
            "root_id": "root",
            "hook": EXAMPLE.embed_hook,
        }
        return {"id": task_id, "payload_ref": hex_id and json.dumps(payload), **state}

    return write_tables(
        tmp_path / "input",
        raw_inputs=[
            *[make_document("01", "known", "a")] * 2,
            *[make_document(f"02{i:02x}", "known", "b") for i in range(30)],
            make_document("03", None, "c"),
            make_document("04", "known", "d"),
            make_document("05", "known", "e"),
            make_document("06", "known", None),
        ],
        flux_tasks=[
            make_task("a", "01"),
            *[make_task("b", "0207")] * 2,
            make_task("c", "03"),
            make_task("d", "04", "reserved"),
            make_task("e", None),
        ],
        incoming_texts=[],
        text_vectors=[{"text": "known", "embedding": [1.0] * 64}],
        search_requests=[{"request_id": 1, "requested_at": now, "query_text": "known"}],
    )


def test_full_flow_finalizes_only_eligible_tasks_in_one_scan(
    spark, tangled_store, target
):
    with written_plans() as plans:
        full_flow.ingest_embed_search(spark, tangled_store.path, target)
    tasks = read_committed_rows(spark, tangled_store, target, TASKS)
    assert sorted((task["id"], task["status"], task["attempts"]) for task in tasks) == [
        ("a", "completed", 2),
        *[("b", "completed", 2)] * 2,
        ("c", "failed", 1),
        ("d", "reserved", 0),
        ("e", "pending", 0),
    ]
    assert {task["root_id"] for task in tasks} == {"root"}
    assert "".join(plans.values()).count("flux_tasks.parquet") == 1


@pytest.mark.usefixtures("large_plans")
def test_documents_sharing_a_task_are_partitioned_without_salting(
    spark, tangled_store, target
):
    with written_plans() as plans, stopping_at_commit(2):
        full_flow.ingest_embed_search(spark, tangled_store.path, target)
    (join_plan,) = (
        plan for plan in plans.values() if re.search("Join .*own_payload", plan)
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", join_plan)
    assert len(shuffle_keys) == 2 and all(
        "payload" in key and "_salt" not in key for key in shuffle_keys
    )


def test_end_to_end_from_empty_store_with_3d_embeddings(spark, tmp_path, target):
    now = datetime(2025, 4, 1)
    settings = replace(EXAMPLE, embedding_size=3)
    vectors = {"north": [1, 0, 0], "east": [0, 1, 0], "mostly north": [0.9, 0.1, 0]}
    data = write_tables(
        tmp_path,
        incoming_texts=[
            {"submission_id": i, "received_at": now, "text": text}
            for i, text in enumerate(["east", "north", " NORTH"])
        ],
        text_vectors=[
            {"text": text, "embedding": vector} for text, vector in vectors.items()
        ],
        search_requests=[
            {"request_id": 1, "requested_at": now, "query_text": "mostly north"}
        ],
    )
    job_args = (spark, data.path, target, settings)

    ingest_texts(*job_args)
    assert collect_rows(search.search_answers(*job_args))[0]["status"] == "NO_RESULTS"
    assert [row["outcome"] for row in collect_rows(embed_worker_drain(*job_args))] == [
        "embedded"
    ] * 2

    answers_df = search.search_answers(
        *job_args, respond=lambda hits: F.array_join(hits.text, "+")
    )
    assert collect_rows(answers_df)[0]["response"] == "north+east"
    filtered_df = search.vector_topk(
        *job_args, vector=[9, 1, 0], where=["ne", "text", "north"]
    )
    assert [(row["rank"], row["text"]) for row in collect_rows(filtered_df)] == [
        (1, "east")
    ]
    with pytest.raises(InvalidRequest):
        search.vector_topk(*job_args, vector=[1, 0])
