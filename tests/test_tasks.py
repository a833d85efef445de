import json
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from docvec.plans import tasks, tasks_sql
from docvec.sources.tables import MESSAGES, TASKS
from docvec.streaming.state import stream_task_state
from tests import sequential
from tests.support import (
    assert_rows_equal,
    index_by,
    read_committed_rows,
    collect_rows,
    stopping_at_commit,
    write_tables,
)


def test_enqueued_tasks_inherit_roots_and_are_published_once(spark, dataset, target):
    root_ids = {task["id"]: task["root_id"] for task in dataset.rows("flux_tasks")}
    expected, accepted_requests = [], []
    for request in sequential.deduplicate_and_sort(dataset.rows("task_requests")):
        task_id, parent_id = request["task_id"], request["parent_id"]
        row = {
            "request_id": request["request_id"],
            "task_id": task_id,
            "parent_id": parent_id,
        }
        if task_id in root_ids:
            expected.append(row | {"outcome": "exists", "root_id": None})
            continue
        root_ids[task_id] = (
            root_ids.get(parent_id, request["root_id"]) if parent_id else task_id
        )
        expected.append(row | {"outcome": "created", "root_id": root_ids[task_id]})
        accepted_requests.append(request)

    assert_rows_equal(tasks.enqueue_tasks(spark, dataset.path, target), expected)
    rerun_rows = collect_rows(tasks.enqueue_tasks(spark, dataset.path, target))
    assert all(row["outcome"] == "exists" for row in rerun_rows)

    stored_tasks = index_by("id", read_committed_rows(spark, dataset, target, TASKS))
    messages = index_by(
        "message_id", read_committed_rows(spark, dataset, target, MESSAGES)
    )
    assert {
        task_id: task["root_id"] for task_id, task in stored_tasks.items()
    } == root_ids
    assert len(messages) == len(dataset.rows("queue_messages")) + len(accepted_requests)
    for request in accepted_requests:
        task, payload = stored_tasks[request["task_id"]], request["payload"]
        assert (task["status"], task["attempts"]) == ("pending", 0)
        assert task["payload_ref"] == (payload and json.dumps(payload, sort_keys=True))
        envelope = messages[task["queue_ref"]]["envelope"]
        available_at = request["available_at"] or request["created_at"]
        assert envelope["task_id"] == task["id"]
        assert envelope["available_at"] == f"{available_at.isoformat()}+00:00"


def test_apply_task_transitions_is_idempotent(spark, dataset, target):
    with stopping_at_commit(1, after=True):
        tasks.apply_task_transitions(spark, dataset.path, target)
    expected_states = dataset.sql(tasks_sql.TASK_STATES)
    assert_rows_equal(
        tasks.apply_task_transitions(spark, dataset.path, target), expected_states
    )
    initial_tasks = index_by("id", dataset.rows("flux_tasks"))
    expected_tasks = [initial_tasks[state["id"]] | state for state in expected_states]
    assert_rows_equal(
        read_committed_rows(spark, dataset, target, TASKS), expected_tasks
    )


def test_rerun_on_appended_log_adds_only_new_attempts(spark, tmp_path, target):
    initial_tasks = [{"id": "t", "status": "pending", "attempts": 0}]
    reserve_event = {
        "occurred_at": datetime(2025, 4, 1),
        "task_id": "t",
        "kind": "reserve",
    }
    for log_length in (2, 5):
        log = [
            reserve_event | {"transition_id": transition_id}
            for transition_id in range(log_length)
        ]
        data = write_tables(
            tmp_path / str(log_length), flux_tasks=initial_tasks, task_transitions=log
        )
        (task,) = collect_rows(tasks.apply_task_transitions(spark, data.path, target))
        assert task["attempts"] == log_length


def test_incremental_and_streaming_runs_match_single_batch_run(
    spark, awkward, tmp_path, target
):
    initial_tasks = awkward.rows("flux_tasks")
    log = awkward.rows("task_transitions")
    for run in range(3):
        data = write_tables(
            tmp_path / str(run), flux_tasks=initial_tasks, task_transitions=log[run::3]
        )
        states_df = tasks.apply_task_transitions(spark, data.path, target)
    assert_rows_equal(states_df, awkward.sql(tasks_sql.TASK_STATES))
    assert_rows_equal(
        stream_task_state(spark, awkward.path, target), collect_rows(states_df)
    )


def test_status_lookup_without_descendants_returns_same_rollup(spark, awkward):
    result_df = tasks.task_status_lookup(
        spark, awkward.path, ids="t0", with_descendants=False
    )
    expected = awkward.sql(tasks_sql.CHOSEN_TASK_STATUSES)
    assert_rows_equal(
        result_df,
        [row for row in expected if (row["task_id"], row["position"]) == ("t0", 0)],
    )


def test_latency_percentiles_are_within_rank_tolerance(spark, dataset):
    latencies_by_group = defaultdict(list)
    for task in dataset.rows("flux_tasks"):
        start = task["created_at"]
        end = task["finished_at"]
        if task["status"] == "completed" and end and end >= start:
            latencies_by_group[task["hook"], start.date()].append(
                (end - start).total_seconds()
            )
    report = collect_rows(tasks.task_latency_percentiles(spark, dataset.path))
    assert len(report) == len(latencies_by_group)
    for row in report:
        latencies = sorted(latencies_by_group[row["hook"], row["created_date"]])
        assert (row["tasks"], row["max_seconds"]) == (len(latencies), latencies[-1])
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(latencies)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(latencies))
            assert row[f"p{percentile}_seconds"] in latencies[min_rank - 1 : max_rank]


TREE_JOBS = {
    tasks.task_descendants: tasks_sql.DESCENDANTS,
    tasks.task_root_audit: tasks_sql.RESOLVED_ROOTS,
    tasks.task_status_report: tasks_sql.STATUS_REPORT,
    tasks.task_status_lookup: tasks_sql.CHOSEN_TASK_STATUSES,
}


@pytest.mark.parametrize("job", TREE_JOBS, ids=lambda job: job.__name__)
def test_tree_jobs_handle_long_cycles_and_deep_chains(spark, tmp_path, job):
    rng = random.Random(7)
    parents = {f"ring{n:02}": f"ring{(n + 11) % 37:02}" for n in range(37)}
    parents |= {f"tail{n}": f"tail{n - 1}" if n else "ring05" for n in range(70)}
    parents |= {f"square{n}": f"square{(n + 1) % 8}" for n in range(8)}
    parents |= {f"any{n}": f"any{rng.randrange(120)}" for n in range(120)}
    parents |= {f"leaf{n}": rng.choice(sorted(parents)) for n in range(80)}
    rows = [
        {
            "id": task_id,
            "parent_id": parent_id,
            "status": rng.choice(["completed", "failed"]),
            "attempts": 0,
            "created_at": datetime(2025, 1, 1) + timedelta(hours=rng.randrange(3)),
        }
        for task_id, parent_id in parents.items()
    ]
    lookup_ids = [
        "ring07",
        "ring30",
        "tail40",
        "square3",
        "gone",
        *rng.sample(sorted(parents), 25),
    ]
    requests = [{"parent_id": task_id} for task_id in lookup_ids]
    data = write_tables(
        tmp_path, flux_tasks=rows, raw_inputs=[], task_requests=requests
    )
    assert_rows_equal(job(spark, data.path), data.sql(TREE_JOBS[job]))
