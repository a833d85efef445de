import json
import math
from collections import Counter
from dataclasses import dataclass, field, replace
from unittest import mock
from urllib.error import HTTPError, URLError

import numpy as np
import pytest

from docvec import EXAMPLE
from docvec.operators.embedders import (
    EmbedderConfigError,
    ModelEmbedder,
    RemoteEmbedder,
    ServiceUnavailable,
    TokenHashEmbedder,
)
from docvec.plans import embedding, queue
from docvec.sources.store_files import IncompatibleStore
from docvec.sources.tables import DOCUMENTS, QUEUE_EVENTS, TASKS
from docvec.sources.warehouse import open_tables
from tests import sequential
from tests.support import (
    assert_rows_equal,
    index_by,
    read_committed_rows,
    collect_rows,
    stopping_at_commit,
    write_tables,
)
from tests.test_ingest import assert_one_task_and_message_per_document


def test_drain_commits_vectors_tasks_and_acks_atomically(spark, dataset, target):
    with stopping_at_commit(1):
        embedding.embed_worker_drain(spark, dataset.path, target)
    drained = collect_rows(embedding.embed_worker_drain(spark, dataset.path, target))
    drained.sort(key=lambda row: [int(part) for part in row["message_id"].split("-")])
    assert collect_rows(embedding.embed_worker_drain(spark, dataset.path, target)) == []

    original_docs = index_by("id", dataset.rows("raw_inputs"))
    vectors = sequential.load_known_vectors(dataset)
    store = read_committed_rows(spark, dataset, target, DOCUMENTS)
    newly_embedded = [
        row
        for row in store
        if row["embedding"] and original_docs[row["id"]]["embedding"] is None
    ]
    assert len(newly_embedded) == sum(row["outcome"] == "embedded" for row in drained)
    expected = sequential.backfill_embeddings(
        [original_docs.pop(row["id"]) for row in newly_embedded], vectors
    )
    assert_rows_equal(store, [*expected, *original_docs.values()])

    tasks = index_by("id", read_committed_rows(spark, dataset, target, TASKS))
    attempt_counts = Counter(row["task_id"] for row in drained)
    latest_by_task = {row["task_id"]: row for row in drained}
    for old_task in dataset.rows("flux_tasks"):
        new_task = tasks[old_task["id"]]
        assert (
            new_task["attempts"]
            == old_task["attempts"] + attempt_counts[old_task["id"]]
        )
        if old_task["id"] in latest_by_task:
            assert new_task["status"] == latest_by_task[old_task["id"]]["task_status"]
            assert bool(new_task["last_error"]) == (new_task["status"] == "failed")
        else:
            assert new_task == old_task

    states = index_by(
        "message_id",
        collect_rows(queue.delivery_state_fold(spark, dataset.path, target)),
    )
    drained_states = [states[row["message_id"]] for row in drained]
    assert all(
        (row["state"], row["deliveries"]) == ("acked", 1) for row in drained_states
    )
    event_ids = {
        row["event_id"]
        for row in read_committed_rows(spark, dataset, target, QUEUE_EVENTS)
    }
    assert len(event_ids) == len(
        sequential.deduplicate_and_sort(dataset.rows("queue_events"))
    ) + 2 * len(drained)


def test_finished_tasks_are_not_reprocessed(spark, dataset, target):
    finished = collect_rows(
        embedding.embed_unfinished_tasks(spark, dataset.path, target)
    )
    tasks = index_by("id", read_committed_rows(spark, dataset, target, TASKS))
    documents = index_by("id", read_committed_rows(spark, dataset, target, DOCUMENTS))
    for row in finished:
        task = tasks[row["task_id"]]
        assert (task["status"], task["attempts"]) == (row["status"], row["attempts"])
        if row["status"] == "completed":
            assert documents[bytes.fromhex(row["doc_id"])]["embedding"] is not None
    assert (
        collect_rows(embedding.embed_unfinished_tasks(spark, dataset.path, target))
        == []
    )


def test_backfill_and_reembedding_leave_only_valid_vectors(spark, dataset, target):
    vectors = sequential.load_known_vectors(dataset)
    backfilled = sequential.backfill_embeddings(dataset.rows("raw_inputs"), vectors)
    embedding.backfill_embedding(spark, dataset.path, target)
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, DOCUMENTS), backfilled
    )

    cleaned = [
        row if sequential.is_valid(row["embedding"]) else row | {"embedding": None}
        for row in backfilled
    ]
    reembedded = sequential.backfill_embeddings(cleaned, vectors)
    embedding.reembed_store(spark, dataset.path, target)
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, DOCUMENTS), reembedded
    )


def test_orphan_documents_are_requeued_once(spark, dataset, target):
    statuses = {task["id"]: task["status"] for task in dataset.rows("flux_tasks")}
    expected = [
        {
            "id": row["id"].hex(),
            "old_task_id": task_id,
            "reason": (
                "no_task"
                if task_id is None
                else f"task_{statuses.get(task_id, 'missing')}"
            ),
        }
        for row in dataset.rows("raw_inputs")
        if row["embedding"] is None
        and statuses.get(task_id := row["flux_task_id"])
        in (None, "completed", "failed")
    ]
    requeued_df = embedding.requeue_orphan_documents(spark, dataset.path, target)
    assert_rows_equal(requeued_df.drop("new_task_id"), expected)
    assert (
        collect_rows(embedding.requeue_orphan_documents(spark, dataset.path, target))
        == []
    )

    requeued_by_task = index_by("new_task_id", collect_rows(requeued_df))
    store = read_committed_rows(spark, dataset, target, DOCUMENTS)
    relinked = [row for row in store if row["flux_task_id"] in requeued_by_task]
    assert_one_task_and_message_per_document(spark, dataset, target, relinked)


def test_token_hashing_counts_all_tokens(spark, dataset):
    expected = []
    for row in dataset.rows("documents"):
        counts = sequential.count_tokens(row["text"])
        norm = math.hypot(*counts)
        vector = np.float32(np.divide(counts, norm)).tolist() if norm else None
        expected.append(
            {"doc_id": row["doc_id"], "n_tokens": sum(counts), "embedding": vector}
        )
    assert_rows_equal(embedding.embed_documents(spark, dataset.path), expected)


def test_model_failures_are_isolated_per_text(spark, tmp_path):
    class FaultyEmbedder(ModelEmbedder):
        def encode(self, texts):
            responses = {
                "fine": [1, 2],
                "short": [1],
                "junk": ["a", "b"],
                "nested": [[1, 2]],
            }
            return [responses[text] for text in texts]

    texts = ["fine", "raises", "short", "junk", "nested", None, "fine"]
    data = write_tables(
        tmp_path, documents=[{"doc_id": n, "text": t} for n, t in enumerate(texts)]
    )
    settings = replace(EXAMPLE, embedder=FaultyEmbedder(), embedding_size=2)
    rows = collect_rows(
        embedding.embed_documents(spark, data.path, settings=settings).orderBy("doc_id")
    )
    assert [row["embedding"] for row in rows] == [[1, 2], *[None] * 5, [1, 2]]


@dataclass(frozen=True)
class FakeEmbeddingService(RemoteEmbedder):
    """Raise the configured failures, then return text-length embeddings in reverse order."""

    failures: list = field(default_factory=list)

    def post(self, body):
        if self.failures:
            raise self.failures.pop()
        texts = list(enumerate(json.loads(body)["input"]))[::-1]
        return json.dumps(
            {"data": [{"index": n, "embedding": [len(t), 1]} for n, t in texts]}
        )


def make_fake_service(*failures):
    return FakeEmbeddingService(
        "https://model.invalid", "m", pause_seconds=0, failures=list(failures)
    )


def make_http_error(status_code):
    return HTTPError(
        "https://model.invalid", status_code, "made up for the test", None, None
    )


def test_remote_embedder_retries_only_transient_errors_up_to_limit():
    assert make_fake_service(make_http_error(429), URLError("down")).encode(
        ["a", "bc"]
    ) == [[1, 1], [2, 1]]
    with pytest.raises(ServiceUnavailable):
        make_fake_service(*[make_http_error(503)] * 4).encode(["a"])
    with pytest.raises(HTTPError):
        make_fake_service(make_http_error(400)).encode(["a"])
    with pytest.raises(EmbedderConfigError):
        make_fake_service(make_http_error(401)).encode(["a"])


def test_missing_auth_token_fails_drain_without_committing(spark, awkward, target):
    embedder = RemoteEmbedder(
        "https://model.invalid", "m", "A_VARIABLE_THAT_IS_NOT_SET"
    )
    settings = replace(EXAMPLE, embedder=embedder)
    with pytest.raises(Exception, match="have no token"):
        embedding.embed_worker_drain(spark, awkward.path, target, settings)
    assert open_tables(spark, awkward.path, target).version == 0


@pytest.mark.parametrize(
    "job", [embedding.embed_worker_drain, embedding.embed_unfinished_tasks]
)
def test_tasks_are_retried_on_next_run_after_outage(spark, awkward, target, job):
    class UnavailableEmbedder(ModelEmbedder):
        def encode(self, texts):
            raise ServiceUnavailable("made up for the test")

    job(spark, awkward.path, target, replace(EXAMPLE, embedder=UnavailableEmbedder()))
    expected = collect_rows(job(spark, awkward.path).where("outcome = 'embedded'"))
    assert expected
    assert_rows_equal(
        job(spark, awkward.path, target).where("outcome = 'embedded'"), expected
    )


def test_store_rejects_new_embedding_size_until_reembedded(spark, awkward, target):
    resized_settings = replace(EXAMPLE, embedder=TokenHashEmbedder(8), embedding_size=8)
    embedding.backfill_embedding(spark, awkward.path, target)
    with pytest.raises(IncompatibleStore, match="64 elements, not 8"):
        embedding.backfill_embedding(spark, awkward.path, target, resized_settings)
    embedding.reembed_store(spark, awkward.path, target, resized_settings)
    embedding.backfill_embedding(spark, awkward.path, target, resized_settings)


def test_remote_embedder_sends_auth_token_from_environment(monkeypatch):
    # Dummy token, not a real credential.
    monkeypatch.setenv("MODEL_TOKEN", "not-a-real-token")
    with mock.patch(
        "urllib.request.urlopen", mock.mock_open(read_data=b'{"data": []}')
    ) as mock_urlopen:
        assert RemoteEmbedder("https://model.invalid", "m", "MODEL_TOKEN").encode(
            ["a"]
        ) == [None]
    request = mock_urlopen.call_args.args[0]
    assert request.get_header("Authorization") == "Bearer not-a-real-token"
    assert json.loads(request.data) == {"model": "m", "input": ["a"]}


def test_remote_model_embeds_pending_documents(spark, awkward, target):
    class StubRemoteEmbedder(RemoteEmbedder):
        def post(self, body):
            texts = enumerate(json.loads(body)["input"])
            data = [
                {"index": index, "embedding": [len(text)] * 64} for index, text in texts
            ]
            return json.dumps({"data": data})

    with pytest.raises(ValueError, match="no model service"):
        embedding.embed_with_remote_model(spark, awkward.path, target)
    settings = replace(
        EXAMPLE, embedder=StubRemoteEmbedder("https://model.invalid", "m", batch_size=8)
    )
    with stopping_at_commit(2):
        embedding.embed_with_remote_model(
            spark, awkward.path, target, settings, slice_rows=20
        )
    remaining_df = embedding.embed_with_remote_model(
        spark, awkward.path, target, settings, slice_rows=20
    )
    documents = awkward.rows("raw_inputs")
    assert 0 < remaining_df.count() < sum(row["embedding"] is None for row in documents)
    vectors = {row["text"]: [float(len(row["text"]))] * 64 for row in documents}
    expected = sequential.backfill_embeddings(documents, vectors)
    assert_rows_equal(read_committed_rows(spark, awkward, target, DOCUMENTS), expected)
