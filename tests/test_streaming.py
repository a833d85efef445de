"""Streaming tests. Stopping and restarting a stream mid-run must not change its result."""

import os
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from docvec import EXAMPLE
from docvec.operators.embedders import (
    ModelEmbedder,
    ServiceUnavailable,
    TokenHashEmbedder,
)
from docvec.operators.joins import filter_new_records
from docvec.operators.tasks import build_embedding_tasks, with_new_task_id
from docvec.plans import queue, queue_sql, tasks_sql
from docvec.plans.common import create_tasks
from docvec.plans.embedding import backfill_embedding, embed_worker_drain
from docvec.plans.ingest import ingest_texts
from docvec.sources.scratch import materialize
from docvec.sources.tables import DOCUMENTS, MESSAGES, QUEUE_EVENTS, TASKS, Table
from docvec.sources.warehouse import Warehouse
from docvec.streaming import documents, embedding, embedding_sql, ingest, search, state
from docvec.streaming.runner import (
    FeedConfig,
    resolve_batch_rows,
    batch_writer,
    commit_step,
    read_table_stream,
    run_streams,
    running,
)
from tests import sequential
from tests.support import (
    assert_rows_equal,
    index_by,
    read_committed_rows,
    get_executed_plan,
    collect_rows,
    stopping_at_commit,
    write_rows,
    write_tables,
    written_plans,
)
from tests.test_ingest import assert_one_task_and_message_per_document

NOW = datetime(2025, 4, 1)


def run_with_restart(job, spark, dataset, target, *, after):
    """Stop a stream before or after its third commit, then restart it so Spark replays that batch."""
    if dataset.rows("raw_inputs"):
        with stopping_at_commit(3, after=after):
            job(spark, dataset.path, target)
    return collect_rows(job(spark, dataset.path, target))


@pytest.mark.parametrize(
    ("job", "statement", "after"),
    [
        (state.stream_task_state, tasks_sql.TASK_STATES, True),
        (state.stream_tree_progress, tasks_sql.TREE_PROGRESS, False),
        (state.stream_delivery_state, queue_sql.STATES, False),
        (embedding.stream_embed, embedding_sql.VECTORS_OF_QUEUED_DOCUMENTS, True),
    ],
    ids=["task_state", "tree_progress", "delivery_state", "embed"],
)
def test_restarted_stream_matches_batch_result(
    spark, dataset, target, job, statement, after
):
    assert_rows_equal(
        run_with_restart(job, spark, dataset, target, after=after),
        dataset.sql(statement),
    )


def test_late_document_requests_are_applied_in_event_time_order(spark, dataset, target):
    _, store = sequential.replay_requests(
        dataset.rows("raw_inputs"), dataset.rows("document_requests")
    )
    result = run_with_restart(
        documents.stream_document_requests, spark, dataset, target, after=True
    )
    assert_rows_equal(result, sequential.with_hex_id(store))


def new_content_ids(dataset):
    receipts, _ = sequential.ingest(dataset)
    return {
        receipt["track_id"] for receipt in receipts if receipt["outcome"] == "stored"
    }


def test_stream_ingest_deduplicates_by_content(spark, dataset, target):
    stored = index_by(
        "id", run_with_restart(ingest.stream_ingest, spark, dataset, target, after=True)
    )
    assert stored.keys() == new_content_ids(dataset)
    submissions = {row["submission_id"]: row for row in dataset.rows("incoming_texts")}
    for hex_id, row in stored.items():
        submission = submissions[row["submission_id"]]
        assert (row["text"], row["created"]) == (
            submission["text"],
            submission["received_at"],
        )
        assert sequential.content_id(row["text"]).hex() == hex_id
    new_docs = [
        row
        for row in read_committed_rows(spark, dataset, target, DOCUMENTS)
        if row["id"].hex() in stored
    ]
    assert_one_task_and_message_per_document(spark, dataset, target, new_docs)


def test_stream_ingest_embed_processes_every_new_task(spark, dataset, target):
    rows = run_with_restart(
        ingest.stream_ingest_embed, spark, dataset, target, after=False
    )
    assert index_by("id", rows).keys() == new_content_ids(dataset)
    vectors = sequential.load_known_vectors(dataset)
    expected = [
        row
        | {
            "embedding": vectors.get(row["text"]),
            "task_status": "completed" if row["text"] in vectors else "failed",
        }
        for row in rows
    ]
    assert_rows_equal(rows, expected)
    existing_ids = {task["id"] for task in dataset.rows("flux_tasks")}
    new_tasks = [
        t
        for t in read_committed_rows(spark, dataset, target, TASKS)
        if t["id"] not in existing_ids
    ]
    assert [task["attempts"] for task in new_tasks] == [1] * len(rows)


def test_stream_search_processes_requests_exactly_once(spark, dataset, target):
    requests = dataset.rows("search_requests")
    store = dataset.rows("raw_inputs")
    expected = sequential.answer_requests(
        requests, store, sequential.load_known_vectors(dataset)
    )
    assert_rows_equal(
        run_with_restart(search.stream_search, spark, dataset, target, after=True),
        expected,
    )


def test_live_search_results_match_their_snapshot_version(spark, dataset, target):
    requests = {row["request_id"]: row for row in dataset.rows("search_requests")}
    responses = collect_rows(
        search.stream_search_live_store(spark, dataset.path, target)
    )
    assert index_by("request_id", responses).keys() == requests.keys()
    responses_by_version = defaultdict(list)
    for response in responses:
        responses_by_version[response.pop("store_version")].append(response)
    for version, actual in responses_by_version.items():
        store = collect_rows(
            Warehouse(spark, dataset.path, target).snapshot(version).read(DOCUMENTS)
        )
        version_requests = [requests[response["request_id"]] for response in actual]
        assert_rows_equal(
            actual,
            sequential.answer_requests(
                version_requests, store, sequential.load_known_vectors(dataset)
            ),
        )


def test_live_search_finds_newly_ingested_documents(spark, tmp_path, target):
    def write_input_file(table, file_number, **row):
        write_rows(
            tmp_path / f"{table}.parquet" / f"{file_number}.parquet", table, [row]
        )

    job_args = (
        spark,
        str(tmp_path),
        target,
        replace(EXAMPLE, embedder=TokenHashEmbedder()),
    )
    write_input_file(
        "search_requests", 1, request_id=1, requested_at=NOW, query_text="north"
    )
    search.stream_search(*job_args)
    write_input_file(
        "incoming_texts", 1, submission_id=1, received_at=NOW, text="far north"
    )
    search.stream_search_live_store(*job_args)
    write_input_file(
        "search_requests", 2, request_id=2, requested_at=NOW, query_text="north"
    )
    before, after = collect_rows(
        search.stream_search_live_store(*job_args).orderBy("request_id")
    )
    assert (before["status"], after["response"]) == ("NO_RESULTS", "far north")
    assert before["store_version"] < after["store_version"]


def test_streaming_update_preserves_embedding_written_by_another_job(
    spark, tmp_path, target
):
    def apply_request(request_id, op, **values):
        row = {"request_id": request_id, "requested_at": NOW, "op": op, "doc_id": "ab"}
        path = tmp_path / "document_requests.parquet" / f"{request_id}.parquet"
        write_rows(
            path, "document_requests", [row | values | {"field_names": list(values)}]
        )
        return collect_rows(documents.stream_document_requests(*job_args))

    job_args = (
        spark,
        str(tmp_path),
        target,
        replace(EXAMPLE, embedder=TokenHashEmbedder()),
    )
    apply_request(1, "insert", text="one")
    backfill_embedding(*job_args)
    (stored,) = apply_request(2, "update", flux_task_id="t")
    assert (stored["text"], stored["flux_task_id"], len(stored["embedding"])) == (
        "one",
        "t",
        64,
    )


@pytest.mark.parametrize(
    "job", [embedding.stream_embed, embedding.stream_embed_with_retries]
)
def test_embedding_streams_consume_messages_published_by_ingest(
    spark, tmp_path, target, job
):
    settings = replace(EXAMPLE, embedder=TokenHashEmbedder())
    for number, text in enumerate(["one", "two"], start=1):
        submission = {"submission_id": number, "received_at": NOW, "text": text}
        data = write_tables(tmp_path / text, incoming_texts=[submission])
        ingest_texts(spark, data.path, target, settings)
        assert job(spark, data.path, target, settings).count() == number
    assert all(
        row["embedding"] for row in read_committed_rows(spark, data, target, DOCUMENTS)
    )


def test_stream_delivery_state_reflects_commits_from_other_jobs(spark, awkward, target):
    job_args = (spark, awkward.path, target)
    trim = partial(queue.delivery_trim, max_len=99)
    for jobs in ([], [ingest_texts, embed_worker_drain], [trim]):
        for job in jobs:
            job(*job_args)
        states_df = state.stream_delivery_state(*job_args, feed=FeedConfig(batches=1))
        assert_rows_equal(states_df, collect_rows(queue.delivery_state_fold(*job_args)))


def test_filter_new_records_pushes_down_batch_key_range(spark, large_plans):
    existing_df = materialize(spark.range(0, 10_000, 2))
    batch_df = spark.createDataFrame(
        [(n,) for n in (40, 41, 41, None, 43, 44)], "id long"
    )
    new_df = filter_new_records(batch_df, existing_df, ["id"])
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,44)" in get_executed_plan(
        new_df
    )
    assert_rows_equal(new_df, [{"id": 41}, {"id": 43}, {"id": None}])
    assert_rows_equal(
        filter_new_records(batch_df.where("id IS NULL"), existing_df, ["id"]),
        [{"id": None}],
    )
    assert_rows_equal(filter_new_records(batch_df.limit(0), existing_df, ["id"]), [])


def test_max_bytes_splits_batches_without_data_loss(spark, awkward, target):
    feed = FeedConfig(batches=1, max_bytes=1)
    states_df = state.stream_task_state(spark, awkward.path, target, feed=feed)
    assert_rows_equal(states_df, awkward.sql(tasks_sql.TASK_STATES))
    assert Warehouse(spark, None, target).snapshot().marks["task_state"].value == 2


def test_max_commits_limits_commits_per_batch(spark, target):
    warehouse = Warehouse(spark, None, target)
    feed = FeedConfig(max_commits=2)
    batches = []
    table = Table("numbers", spark.range(0).schema)
    for number in range(5):
        warehouse.snapshot().commit(table.append(spark.range(number, number + 1)))

    def record_batch(tables, batch_df):
        batches.append(
            [
                row["id"]
                for row in collect_rows(resolve_batch_rows(warehouse, table, batch_df))
            ]
        )
        return []

    run_streams(
        spark,
        batch_writer(
            warehouse,
            "reader",
            read_table_stream(warehouse, table, feed),
            record_batch,
            feed,
        ),
    )
    assert list(map(len, batches)) == [2, 2, 1]
    assert sorted(number for batch in batches for number in batch) == list(range(5))


def test_file_source_handles_late_rows_and_cross_batch_duplicates(
    spark, tmp_path, target
):
    def make_transition(transition_id, offset_minutes, kind):
        occurred_at = NOW + timedelta(minutes=offset_minutes)
        return {
            "transition_id": transition_id,
            "occurred_at": occurred_at,
            "task_id": "t",
            "kind": kind,
        }

    data = write_tables(
        tmp_path, flux_tasks=[{"id": "t", "status": "pending", "attempts": 5}]
    )
    batches = [
        ([make_transition(1, 10, "reserve"), make_transition(2, 20, "complete")], 6),
        (
            [
                make_transition(1, 10, "reserve"),
                make_transition(3, -(10**6), "reserve"),
            ],
            7,
        ),
    ]
    for file_number, (rows, expected_attempts) in enumerate(batches):
        path = tmp_path / "task_transitions.parquet" / f"{file_number}.parquet"
        write_rows(path, "task_transitions", rows)
        (task,) = collect_rows(state.stream_task_state(spark, data.path, target))
        assert (task["status"], task["attempts"]) == ("completed", expected_attempts)
        assert task["started_at"] == NOW + timedelta(minutes=10)


def test_running_stream_reads_new_files_regardless_of_modification_time(
    spark, tmp_path, target
):
    def write_backdated_file(submission_id, text):
        row = {"submission_id": submission_id, "received_at": NOW, "text": text}
        write_rows(staging_path := tmp_path / "draft", "incoming_texts", [row])
        os.utime(staging_path, times=(0, 10**9 // submission_id))
        staging_path.rename(input_dir / f"{submission_id}.parquet")

    input_dir = tmp_path / "incoming_texts.parquet"
    warehouse = Warehouse(spark, tmp_path, target)
    input_dir.mkdir()
    with running(
        spark, ingest.ingest_writer(warehouse, EXAMPLE, FeedConfig(every_seconds=0.1))
    ) as query:
        for submission_id, text in enumerate(["one", "ONE", "two"], start=1):
            write_backdated_file(submission_id, text)
            query.processAllAvailable()
    assert index_by(
        "text", collect_rows(warehouse.snapshot().read(DOCUMENTS))
    ).keys() == {"one", "two"}


def test_batch_is_retried_on_commit_conflict(spark, target):
    warehouse = Warehouse(spark, None, target)
    table = Table("numbers")
    seen_versions = []

    def process_batch(tables, batch_df):
        seen_versions.append(tables.version)
        if len(seen_versions) == 1:
            tables.commit(table.append(spark.range(1)))
        return [table.append(batch_df)]

    commit_step(warehouse, process_batch, spark.range(1, 2))
    assert seen_versions == [0, 1]
    assert_rows_equal(warehouse.snapshot().read(table), [{"id": 0}, {"id": 1}])


def test_ingest_and_embedding_can_run_independently(spark, tmp_path, target):
    submissions = [{"submission_id": 1, "received_at": NOW, "text": "one"}]
    data = write_tables(tmp_path / "first", incoming_texts=submissions)
    job_args = (
        spark,
        data.path,
        target,
        replace(EXAMPLE, embedder=TokenHashEmbedder()),
    )
    ingest.stream_ingest(*job_args, feed=FeedConfig(batches=1))
    assert [
        task["status"] for task in read_committed_rows(spark, data, target, TASKS)
    ] == ["pending"]
    (document,) = collect_rows(ingest.stream_ingest_embed(*job_args, embed_only=True))
    assert (document["task_status"], len(document["embedding"])) == ("completed", 64)

    other_data = write_tables(tmp_path / "second", incoming_texts=submissions)
    with pytest.raises(ValueError, match="follow"):
        ingest.stream_ingest(spark, other_data.path, target)


@pytest.fixture
def store_in_use(tmp_path):
    return write_tables(
        tmp_path / "input",
        raw_inputs=[{"id": b"old", "text": "old", "created": NOW}],
        flux_tasks=[{"id": "old", "hook": "other", "status": "pending", "attempts": 0}],
        queue_messages=[{"message_id": "9000000000000-0", "envelope": {}}],
        queue_events=[{"event_id": 70, "occurred_at": NOW, "kind": "deliver"}],
    )


def write_submissions(data, file_number, *texts):
    """Write a submissions file with every row duplicated."""
    rows = [
        {"submission_id": 10 * file_number + index, "received_at": NOW, "text": text}
        for index, text in enumerate(texts)
    ]
    path = data.folder / "incoming_texts.parquet" / f"{file_number}.parquet"
    write_rows(path, "incoming_texts", rows * 2)


def test_later_batches_scan_existing_data_only_for_deduplication(
    spark, store_in_use, target
):
    data = store_in_use
    job_args = (
        spark,
        data.path,
        target,
        replace(EXAMPLE, embedder=TokenHashEmbedder()),
    )
    write_submissions(data, 1, "one", None)
    ingest.stream_ingest_embed(*job_args)
    external_event_df = spark.createDataFrame(
        [(500, NOW, None, "ack", None, None)], QUEUE_EVENTS.schema
    )
    Warehouse(spark, data.path, target).snapshot().commit(
        QUEUE_EVENTS.append(external_event_df)
    )
    write_submissions(data, 2, " ONE", "two", "")
    with written_plans() as plans:
        result_df = ingest.stream_ingest_embed(*job_args)

    statuses = [(row["text"], row["task_status"]) for row in collect_rows(result_df)]
    assert sorted(statuses) == [
        ("", "failed"),
        ("one", "completed"),
        ("two", "completed"),
    ]
    events = index_by(
        "event_id", read_committed_rows(spark, data, target, QUEUE_EVENTS)
    )
    assert sorted(events) == [70, 71, 72, 500, 501, 502, 503, 504]
    messages = index_by(
        "message_id", read_committed_rows(spark, data, target, MESSAGES)
    )
    assert sorted(
        int(message_id.split("-")[0]) - 9 * 10**12 for message_id in messages
    ) == [0, 1, 2, 2]
    plan_text = "".join(plans.values())
    input_tables = (DOCUMENTS, TASKS, MESSAGES, QUEUE_EVENTS)
    assert [plan_text.count(f"{table.name}.parquet") for table in input_tables] == [
        1,
        0,
        0,
        0,
    ]
    assert "raw_inputs.parquet" not in get_executed_plan(result_df)


def test_message_ids_stay_monotonic_after_batch_without_new_texts(
    spark, store_in_use, target
):
    for file_number, texts in enumerate([["one"], ["ONE", None], ["two"]]):
        write_submissions(store_in_use, file_number, *texts)
        ingest.stream_ingest(spark, store_in_use.path, target)
    messages = index_by(
        "message_id", read_committed_rows(spark, store_in_use, target, MESSAGES)
    )
    assert sorted(messages) == [f"900000000000{number}-0" for number in range(3)]


@pytest.mark.parametrize("folding", [False, True])
def test_new_task_for_existing_document_is_processed(
    spark, store_in_use, target, request, folding
):
    if folding:
        request.getfixturevalue("large_plans")
    data = store_in_use
    settings = replace(EXAMPLE, embedder=TokenHashEmbedder())
    tables = Warehouse(spark, data.path, target).snapshot()
    tasks_df = build_embedding_tasks(
        with_new_task_id(tables.read(DOCUMENTS), "again"), settings, NOW
    )
    tables.commit(*create_tasks(tables, tasks_df, NOW))
    write_submissions(data, 1, "one")
    (new_doc,) = collect_rows(
        ingest.stream_ingest_embed(spark, data.path, target, settings)
    )

    assert (new_doc["text"], new_doc["task_status"]) == ("one", "completed")
    stored = read_committed_rows(spark, data, target, DOCUMENTS)
    assert sorted(row["text"] for row in stored if row["embedding"]) == ["old", "one"]
    states = [
        (task["status"], task["attempts"])
        for task in read_committed_rows(spark, data, target, TASKS)
    ]
    assert sorted(states) == [("completed", 1), ("completed", 1), ("pending", 0)]


def test_retry_worker_leaves_only_messages_not_yet_due(spark, dataset, target):
    job = embedding.stream_embed_with_retries
    attempts = collect_rows(
        job(spark, dataset.path, target, feed=FeedConfig(batches=2), max_tries=2)
    )
    assert {row["try_number"] for row in attempts if row["outcome"] == "embedded"} == {
        2
    } or not attempts
    states = index_by(
        "message_id",
        collect_rows(queue.delivery_state_fold(spark, dataset.path, target)),
    )
    for row in index_by("message_id", attempts).values():
        retried = row["task_status"] == "retry_scheduled"
        assert states[row["message_id"]]["state"] == (
            "released" if retried else "acked"
        )
        assert row["retry_at"] == (
            row["tried_at"] + timedelta(minutes=5) if retried else None
        )
    retry_count = sum(row["try_number"] == 2 for row in attempts)
    assert retry_count == sum(
        row["task_status"] == "retry_scheduled" for row in attempts
    )
    ready = collect_rows(queue.ready_backlog(spark, dataset.path, target))
    assert all(row["hook"] != "raw_input_embedder" for row in ready)
    waiting = [
        row | {"first_id": row["message_id"]}
        for row in read_committed_rows(spark, dataset, target, MESSAGES)
        if states[row["message_id"]]["state"] == "waiting"
        and row["envelope"].get("hook") == "raw_input_embedder"
    ]
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, embedding.INBOX), waiting
    )
    assert all("try_number" not in row["envelope"] for row in waiting)


@pytest.mark.parametrize("endless", [False, True])
def test_embedding_retry_succeeds_after_outage(spark, tmp_path, target, endless):
    recovery_marker = str(tmp_path / "outage-over")

    class FailOnceEmbedder(ModelEmbedder):
        def encode(self, texts):
            if not Path(recovery_marker).exists():
                Path(recovery_marker).touch()
                raise ServiceUnavailable("made up for the test")
            return [[1.0] * 64 for _ in texts]

    payload = '{"id": "ab", "repository": "corpus_raw_inputs"}'
    envelope = {"task_id": "t", "hook": "raw_input_embedder", "payload_ref": payload}
    data = write_tables(
        tmp_path,
        raw_inputs=[{"id": b"\xab", "text": "text", "created": NOW}],
        flux_tasks=[{"id": "t", "status": "pending", "attempts": 0}],
        queue_messages=[{"message_id": "1-0", "envelope": envelope}],
    )
    settings = replace(EXAMPLE, embedder=FailOnceEmbedder(), now=None)
    job = partial(
        embedding.stream_embed_with_retries, spark, data.path, target, settings
    )
    if endless:
        # Four commits: one registers the log, one populates the inbox, and two record the attempts.
        with stopping_at_commit(4, after=True):
            job(retry_seconds=0.01, feed=FeedConfig(every_seconds=1))
    else:
        job(retry_seconds=0.5)
    attempts = read_committed_rows(spark, data, target, embedding.EMBEDDING_ATTEMPTS)
    first, second = sorted(attempts, key=lambda row: row["try_number"])
    assert (first["task_status"], second["outcome"]) == ("retry_scheduled", "embedded")
    assert second["tried_at"] >= first["retry_at"]
    (task,) = read_committed_rows(spark, data, target, TASKS)
    assert (task["status"], task["attempts"], task["last_error"]) == (
        "completed",
        2,
        None,
    )


def test_replay_batches_delayed_messages_into_few_commits(spark, tmp_path, target):
    def at_minute(offset):
        return NOW + timedelta(minutes=offset)

    def make_message(sequence, doc_id, due_minute):
        payload = f'{{"id": "{doc_id:02x}", "repository": "corpus_raw_inputs"}}'
        envelope = {
            "task_id": f"t{sequence}",
            "hook": "raw_input_embedder",
            "payload_ref": payload,
        }
        schedule = {"available_at": at_minute(due_minute).isoformat()}
        return {"message_id": f"1-{sequence}", "envelope": envelope | schedule}

    # Message 30 is processed during the second outage, but its document is already embedded.
    # Message 31 embeds message 2's document while that message awaits a retry. Message 32 is not yet due.
    # Message 33 references a missing document, so its failure is unrelated to the concurrent outage.
    messages = [make_message(n, n, 5 * n - 1) for n in range(30)]
    messages += [
        make_message(30, 0, 144),
        make_message(31, 2, 19),
        make_message(32, 30, 600),
        make_message(33, 99, 9),
    ]
    data = write_tables(
        tmp_path,
        raw_inputs=[
            {"id": bytes([n]), "text": f"text {n}", "created": NOW} for n in range(31)
        ],
        flux_tasks=[
            {"id": f"t{n}", "status": "pending", "attempts": 0} for n in range(34)
        ],
        queue_messages=messages,
        model_outages=[
            {
                "outage_id": 1,
                "started_at": at_minute(10),
                "ended_at": at_minute(20),
                "error": "busy",
            },
            {"outage_id": 2, "started_at": at_minute(145), "ended_at": at_minute(146)},
        ],
    )
    settings = replace(EXAMPLE, embedder=TokenHashEmbedder())
    job = embedding.stream_embed_with_retries
    attempts = collect_rows(
        job(spark, data.path, target, settings, feed=FeedConfig(batches=1))
    )
    assert Warehouse(spark, data.path, target).snapshot().version <= 4

    busy_error = "no_vector: busy"
    down_error = "no_vector: the model service is down"
    expected = {f"t{n}": [(at_minute(5 * n), "embedded")] for n in range(30)} | {
        "t2": [
            (at_minute(10), busy_error),
            (at_minute(15), busy_error),
            (at_minute(25), "already_present"),
        ],
        "t3": [(at_minute(15), busy_error), (at_minute(20), "embedded")],
        "t29": [(at_minute(145), down_error), (at_minute(150), "embedded")],
        "t30": [(at_minute(145), "already_present")],
        "t31": [(at_minute(20), "embedded")],
        "t33": [(at_minute(10), "not_found")],
    }
    history = defaultdict(list)
    for row in sorted(attempts, key=lambda row: row["try_number"]):
        history[row["task_id"]].append(
            (row["tried_at"], row["error"] or row["outcome"])
        )
    assert history == expected
    tasks = index_by("id", read_committed_rows(spark, data, target, TASKS))
    for task_id, task_history in expected.items():
        assert (tasks[task_id]["attempts"], tasks[task_id]["finished_at"]) == (
            len(task_history),
            task_history[-1][0],
        )
    published = index_by(
        "message_id", read_committed_rows(spark, data, target, MESSAGES)
    )
    assert index_by("message_id", attempts).keys() == published.keys() - {"1-32"}
    assert [
        row["first_id"]
        for row in read_committed_rows(spark, data, target, embedding.INBOX)
    ] == ["1-32"]
