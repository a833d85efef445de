import json

from docvec.plans import queue
from docvec.sources.tables import MESSAGES, Table
from tests import sequential
from tests.support import assert_rows_equal, index_by, read_committed_rows, collect_rows

NOW = "2025-04-01T00:00:00+00:00"
ROUTING_FIELDS = ("root_id", "parent_id", "plugin_id", "hook")


def sort_by_message_id(messages):
    return sorted(
        messages, key=lambda row: [int(part) for part in row["message_id"].split("-")]
    )


def read_appended_envelopes(spark, dataset, target):
    """Assert that existing messages are unchanged and return the envelopes appended after them."""
    existing = sort_by_message_id(dataset.rows("queue_messages"))
    log = sort_by_message_id(
        index_by(
            "message_id", read_committed_rows(spark, dataset, target, MESSAGES)
        ).values()
    )
    assert log[: len(existing)] == existing
    return [row["envelope"] for row in log[len(existing) :]]


def run_and_assert_idempotent(job, spark, dataset, target):
    """Run the job and return its rows, asserting that a second run returns none."""
    rows = collect_rows(job(spark, dataset.path, target))
    assert collect_rows(job(spark, dataset.path, target)) == []
    return rows


def test_requests_are_published_once_as_canonical_strings(spark, dataset, target):
    requests = sequential.deduplicate_and_sort(dataset.rows("task_requests"))
    envelopes = [
        {
            **{key: row[key] or "" for key in ("task_id", *ROUTING_FIELDS)},
            "payload_ref": (
                json.dumps(row["payload"], sort_keys=True) if row["payload"] else ""
            ),
            "queue_ref": "",
            "available_at": f"{(row['available_at'] or row['created_at']).isoformat()}+00:00",
        }
        for row in requests
    ]
    expected = [
        envelope | {"request_id": request["request_id"]}
        for envelope, request in zip(envelopes, requests, strict=True)
    ]
    assert_rows_equal(
        run_and_assert_idempotent(queue.delivery_publish, spark, dataset, target),
        expected,
    )
    assert read_appended_envelopes(spark, dataset, target) == envelopes


def test_unreadable_messages_are_quarantined_with_original_fields(
    spark, dataset, target
):
    messages = index_by("message_id", dataset.rows("queue_messages"))
    decoded = collect_rows(queue.delivery_log_decode(spark, dataset.path, target))
    unreadable = [row for row in decoded if row["problem"]]
    expected = [
        messages[row["message_id"]] | {"problem": row["problem"]} for row in unreadable
    ]
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, queue.UNREADABLE_MESSAGES), expected
    )


def test_released_messages_are_requeued_with_other_fields_preserved(
    spark, dataset, target
):
    messages = index_by("message_id", dataset.rows("queue_messages"))
    released = run_and_assert_idempotent(queue.delivery_release, spark, dataset, target)
    assert read_appended_envelopes(spark, dataset, target) == [
        messages[row["released_id"]]["envelope"]
        | {"queue_ref": row["queue_ref"]}
        | {"available_at": f"{row['available_at'].isoformat()}+00:00"}
        for row in sorted(released, key=lambda row: row["position"])
    ]


def test_stale_messages_of_open_tasks_are_republished(spark, dataset, target):
    stale = sort_by_message_id(
        run_and_assert_idempotent(
            queue.reclaim_stale_deliveries, spark, dataset, target
        )
    )
    envelopes = read_appended_envelopes(spark, dataset, target)
    published = [
        (envelope["task_id"], envelope["available_at"]) for envelope in envelopes
    ]
    assert published == [
        (row["task_id"], NOW) for row in stale if row["action"] == "republish"
    ]


def test_lost_tasks_are_republished_from_stored_task_fields(spark, dataset, target):
    tasks_by_id = index_by("id", dataset.rows("flux_tasks"))
    lost_tasks = run_and_assert_idempotent(
        queue.recover_lost_tasks, spark, dataset, target
    )
    copied_fields = (*ROUTING_FIELDS, "payload_ref", "queue_ref")
    assert read_appended_envelopes(spark, dataset, target) == [
        {key: tasks_by_id[row["task_id"]][key] or "" for key in copied_fields}
        | {"task_id": row["task_id"], "available_at": NOW}
        for row in sorted(lost_tasks, key=lambda row: row["position"])
    ]


def test_trim_retains_latest_messages_unchanged(spark, dataset, target):
    log = sort_by_message_id(dataset.rows("queue_messages"))
    queue.delivery_trim(spark, dataset.path, target, max_len=70, compare_with=[3, 0])
    assert_rows_equal(read_committed_rows(spark, dataset, target, MESSAGES), log[-70:])
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, Table("queue_messages_last_3")),
        log[-3:],
    )
    assert (
        read_committed_rows(spark, dataset, target, Table("queue_messages_last_0"))
        == []
    )
