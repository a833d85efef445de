import json
from collections import Counter, defaultdict

import pytest

from docvec.plans import ingest, upkeep
from docvec.sources.tables import DOCUMENTS, MESSAGES, TASKS
from tests import sequential
from tests.sequential import content_id
from tests.support import (
    assert_rows_equal,
    index_by,
    read_committed_rows,
    collect_rows,
    stopping_at_commit,
    written_plans,
)


def assert_one_task_and_message_per_document(spark, dataset, target, documents):
    """Assert that only these documents each gained one linked pending task and queue message."""
    tasks = index_by("id", read_committed_rows(spark, dataset, target, TASKS))
    messages = index_by(
        "message_id", read_committed_rows(spark, dataset, target, MESSAGES)
    )
    assert len(tasks) == len(dataset.rows("flux_tasks")) + len(documents)
    assert len(messages) == len(dataset.rows("queue_messages")) + len(documents)
    for document in documents:
        task = tasks[document["flux_task_id"]]
        hex_id = document["id"].hex()
        payload = {
            "id": hex_id,
            "meta": {"track_id": hex_id},
            "repository": "corpus_raw_inputs",
        }
        assert task["payload_ref"] == json.dumps(payload)
        assert (task["status"], task["attempts"], task["root_id"]) == (
            "pending",
            0,
            task["id"],
        )
        envelope = messages[task["queue_ref"]]["envelope"]
        assert (envelope["task_id"], envelope["hook"]) == (
            task["id"],
            "raw_input_embedder",
        )
        assert envelope["payload_ref"] == task["payload_ref"]


def test_ingest_is_idempotent_across_interruption_and_rerun(spark, dataset, target):
    expected_receipts, store = sequential.ingest(dataset)
    with stopping_at_commit(1):
        ingest.ingest_texts(spark, dataset.path, target)
    assert_rows_equal(
        ingest.ingest_texts(spark, dataset.path, target), expected_receipts
    )
    rerun_receipts = collect_rows(ingest.ingest_texts(spark, dataset.path, target))
    assert all(receipt["outcome"] != "stored" for receipt in rerun_receipts)

    documents = index_by("id", read_committed_rows(spark, dataset, target, DOCUMENTS))
    expected_documents = [
        {"flux_task_id": documents[row["id"]]["flux_task_id"]} | row for row in store
    ]
    assert_rows_equal(list(documents.values()), expected_documents)
    new_documents = [documents[row["id"]] for row in store if "flux_task_id" not in row]
    assert_one_task_and_message_per_document(spark, dataset, target, new_documents)


def test_ingest_shuffles_only_inserted_texts(spark, sample):
    with written_plans() as plans:
        ingest.ingest_texts(spark, sample.path)
    (plan,) = (plan for path, plan in plans.items() if "data/raw_inputs" in path)
    assert "Exchange hashpartitioning" not in plan[plan.index("BroadcastHashJoin") :]


def test_duplicate_check_flags_only_stored_ids(spark, dataset):
    stored_ids = {row["id"] for row in dataset.rows("raw_inputs")}
    expected = []
    for row in sequential.deduplicate_and_sort(dataset.rows("incoming_texts")):
        doc_id = None if row["text"] is None else content_id(row["text"])
        fields = {"id": doc_id and doc_id.hex(), "duplicated": doc_id in stored_ids}
        expected.append({"submission_id": row["submission_id"], **fields})
    assert_rows_equal(ingest.duplicate_check(spark, dataset.path), expected)


def test_text_normalize(spark, dataset):
    expected = []
    for row in sequential.deduplicate_and_sort(dataset.rows("incoming_texts")):
        normalized_text = row["text"] and sequential.flat(row["text"])
        fields = {
            "normalized": normalized_text,
            "changed": normalized_text != row["text"],
        }
        expected.append({"submission_id": row["submission_id"], **fields})
    assert_rows_equal(ingest.text_normalize(spark, dataset.path), expected)


def group_corpus_by_content(dataset):
    rows_by_content = defaultdict(list)
    for row in sorted(dataset.rows("documents"), key=lambda row: row["doc_id"]):
        if row["text"] is not None:
            rows_by_content[content_id(row["text"]).hex()].append(row)
    for hex_id, group in rows_by_content.items():
        yield {
            "id": hex_id,
            "first_doc_id": group[0]["doc_id"],
            "text": group[0]["text"],
        }, group


def test_dedup_keeps_first_document_per_content_id(spark, dataset):
    expected = [
        first | {"copies": len(group), "spellings": len({row["text"] for row in group})}
        for first, group in group_corpus_by_content(dataset)
    ]
    assert_rows_equal(ingest.dedup_documents(spark, dataset.path), expected)


def test_load_corpus_uses_first_valid_vector_among_duplicates(spark, dataset, target):
    vectors = {row["vec_id"]: row["embedding"] for row in dataset.rows("embeddings")}
    expected = []
    for first, group in group_corpus_by_content(dataset):
        candidate_ids = [
            row["doc_id"]
            for row in group
            if sequential.is_valid(vectors.get(row["doc_id"]))
        ]
        vector_doc_id = min(candidate_ids, default=None)
        expected.append(
            first
            | {"embedding": vectors.get(vector_doc_id), "vector_doc_id": vector_doc_id}
        )
    assert_rows_equal(
        ingest.load_corpus_with_vectors(spark, dataset.path, target), expected
    )

    documents = read_committed_rows(spark, dataset, target, DOCUMENTS)
    assert sorted(row["id"].hex() for row in documents) == sorted(
        row["id"] for row in expected
    )
    assert all(row["created"] and row["flux_task_id"] is None for row in documents)
    with pytest.raises(ValueError, match="already holds"):
        ingest.load_corpus_with_vectors(spark, dataset.path, target)


def test_audit_reports_content_id_mismatches(spark, dataset):
    expected_ids = {
        row["id"]: content_id(row["text"]) for row in dataset.rows("raw_inputs")
    }
    content_counts = Counter(expected_ids.values())
    expected = [
        {
            "id": stored_id.hex(),
            "expected_id": expected_id.hex(),
            "expected_id_taken": expected_id in expected_ids,
            "same_content": content_counts[expected_id],
        }
        for stored_id, expected_id in expected_ids.items()
        if stored_id != expected_id
    ]
    assert_rows_equal(upkeep.content_id_audit(spark, dataset.path), expected)


def test_rekeying_merges_duplicate_documents(spark, dataset, target):
    rows_by_content = defaultdict(list)
    id_map = []
    expected_documents = []
    for row in sorted(
        dataset.rows("raw_inputs"), key=lambda row: (row["created"], row["id"])
    ):
        rows_by_content[content_id(row["text"], b"rotated-key")].append(row)
    for new_id, group in rows_by_content.items():
        vector_source = next(
            (row for row in group if row["embedding"] is not None), None
        )
        expected_documents.append(
            group[0]
            | {"id": new_id, "embedding": vector_source and vector_source["embedding"]}
        )
        common_fields = {
            "new_id": new_id.hex(),
            "vector_from": vector_source and vector_source["id"].hex(),
        }
        id_map += [
            common_fields | {"old_id": row["id"].hex(), "kept": row is group[0]}
            for row in group
        ]
    assert_rows_equal(upkeep.rekey_documents(spark, dataset.path, target), id_map)
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, DOCUMENTS), expected_documents
    )
