from datetime import datetime

import pytest

from docvec.plans import document_writes
from docvec.plans.document_writes import REJECTED_REQUESTS, REQUEST_OUTCOMES
from docvec.sources.tables import DOCUMENTS
from docvec.sources.warehouse import open_tables
from tests.sequential import (
    parse_hex_id,
    deduplicate_and_sort,
    replay_requests,
    with_hex_id,
)
from tests.support import (
    assert_rows_equal,
    index_by,
    read_committed_rows,
    collect_rows,
    stopping_at_commit,
    write_tables,
)
from tests.test_ingest import assert_one_task_and_message_per_document


def test_requests_apply_in_order_exactly_once(spark, dataset, target):
    documents = dataset.rows("raw_inputs")
    outcomes, store = replay_requests(documents, dataset.rows("document_requests"))
    with stopping_at_commit(1):
        document_writes.apply_document_requests(spark, dataset.path, target)
    assert_rows_equal(read_committed_rows(spark, dataset, target, DOCUMENTS), documents)

    for _ in range(2):
        result_df = document_writes.apply_document_requests(spark, dataset.path, target)
        assert_rows_equal(result_df, with_hex_id(store))
    assert len(open_tables(spark, dataset.path, target).parts_of(DOCUMENTS)) <= 2
    rejected = index_by(
        "request_id", read_committed_rows(spark, dataset, target, REJECTED_REQUESTS)
    )
    assert {
        row["request_id"] for row in outcomes if row["outcome"] == "invalid"
    } <= rejected.keys()


def test_log_split_across_runs_matches_single_run(spark, awkward, tmp_path, target):
    documents = awkward.rows("raw_inputs")
    requests = awkward.rows("document_requests")
    for run_index in range(5):
        folder = tmp_path / str(run_index)
        data = write_tables(
            folder, raw_inputs=documents, document_requests=requests[run_index::5]
        )
        result_df = document_writes.apply_document_requests(spark, data.path, target)
    assert_rows_equal(result_df, with_hex_id(replay_requests(documents, requests)[1]))


def test_stale_vectors_are_invalidated_and_queued_once(spark, dataset, target):
    store = index_by("id", dataset.rows("raw_inputs"))
    embedded_texts = {doc_id: row["text"] for doc_id, row in store.items()}
    for request in deduplicate_and_sort(dataset.rows("document_requests")):
        doc_id = parse_hex_id(request["doc_id"])
        (outcome_row,), updated_docs = replay_requests(
            [store.pop(doc_id)] if doc_id in store else [], [request]
        )
        store |= index_by("id", updated_docs)
        applied = updated_docs and outcome_row["outcome"] in ("inserted", "applied")
        if applied and "embedding" in (request["field_names"] or ()):
            embedded_texts[doc_id] = store[doc_id]["text"]
    stale_rows = [
        {
            "id": doc_id.hex(),
            "text": row["text"],
            "embedded_text": embedded_texts[doc_id],
        }
        for doc_id, row in store.items()
        if row["embedding"] is not None and row["text"] != embedded_texts[doc_id]
    ]

    queued_df = document_writes.invalidate_stale_vectors(spark, dataset.path, target)
    assert_rows_equal(queued_df.drop("new_task_id"), stale_rows)
    assert (
        collect_rows(
            document_writes.invalidate_stale_vectors(spark, dataset.path, target)
        )
        == []
    )
    invalidated = [
        store.pop(parse_hex_id(row["id"]))
        | {"embedding": None, "flux_task_id": row["new_task_id"]}
        for row in collect_rows(queued_df)
    ]
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, DOCUMENTS),
        [*invalidated, *store.values()],
    )
    assert_one_task_and_message_per_document(spark, dataset, target, invalidated)


def test_outcomes_match_sequential_replay(spark, dataset):
    outcomes, _ = replay_requests(
        dataset.rows("raw_inputs"), dataset.rows("document_requests")
    )
    assert_rows_equal(
        document_writes.document_request_outcomes(spark, dataset.path), outcomes
    )


@pytest.mark.parametrize(
    ("op", "job"),
    [
        ("insert", document_writes.insert_if_absent),
        ("update", document_writes.patch_merge),
    ],
)
def test_single_op_jobs_commit_documents_and_outcomes(spark, dataset, target, op, job):
    requests = [row for row in dataset.rows("document_requests") if row["op"] == op]
    outcomes, store = replay_requests(dataset.rows("raw_inputs"), requests)
    job(spark, dataset.path, target)
    assert_rows_equal(read_committed_rows(spark, dataset, target, DOCUMENTS), store)
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, REQUEST_OUTCOMES), outcomes
    )


def test_deletes_of_unknown_ids_are_reported(spark, tmp_path, target):
    now = datetime(2025, 4, 1)
    data = write_tables(
        tmp_path,
        raw_inputs=[{"id": b"\xab", "text": "", "created": now}],
        document_requests=[
            {
                "request_id": request_id,
                "requested_at": now,
                "op": "delete",
                "doc_id": doc_id,
            }
            for request_id, doc_id in enumerate(["AB", "cd", "xyz"])
        ],
    )
    assert collect_rows(document_writes.delete_by_id(spark, data.path, target)) == []
    outcomes = index_by(
        "request_id", read_committed_rows(spark, data, target, REQUEST_OUTCOMES)
    )
    assert [outcomes[n]["outcome"] for n in range(3)] == [
        "applied",
        "not_found",
        "invalid",
    ]


def test_daily_snapshots_resume_after_failure(spark, dataset, target):
    documents, requests = dataset.rows("raw_inputs"), dataset.rows("document_requests")
    days = sorted({row["requested_at"].date() for row in requests})
    expected = []
    for version, day in enumerate([None, *days]):
        _, documents = replay_requests(
            documents, [r for r in requests if r["requested_at"].date() == day]
        )
        expected.append(
            {
                "version": version,
                "batch_date": day,
                "n_documents": len(documents),
                "n_embedded": sum(row["embedding"] is not None for row in documents),
                "n_chars": sum(len(row["text"]) for row in documents),
            }
        )
    if days:
        with stopping_at_commit(len(days)):
            document_writes.snapshot_commit(spark, dataset.path, target)
    assert_rows_equal(
        document_writes.snapshot_commit(spark, dataset.path, target), expected
    )
    assert open_tables(spark, dataset.path, target).version == len(days)
