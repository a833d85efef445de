"""Check each job that has a SQL equivalent against the result of that query in DuckDB."""

import pytest

from docvec.plans import (
    document_reads,
    document_reads_sql,
    document_writes,
    document_writes_sql,
    embedding,
    embedding_sql,
    queue,
    queue_sql,
    search,
    search_sql,
    tasks,
    tasks_sql,
)
from tests.support import assert_rows_equal

SQL_EQUIVALENTS = {
    document_writes.insert_if_absent: document_writes_sql.INSERTED_DOCUMENTS,
    document_writes.patch_merge: document_writes_sql.PATCHED_STORE,
    document_writes.delete_by_id: document_writes_sql.STORE_AFTER_DELETES,
    document_reads.batch_get: document_reads_sql.FETCHED_DOCUMENTS,
    document_reads.find_single_page: document_reads_sql.LATEST_DOCUMENTS_IN_PERIOD,
    document_reads.page_all_documents: document_reads_sql.PAGED_STORE,
    document_reads.find_by_task_list: document_reads_sql.DOCUMENTS_OF_FAILED_TASKS,
    document_reads.export_documents: document_reads_sql.EXPORTED_DOCUMENTS,
    embedding.embed_worker_drain: embedding_sql.DRAINED_MESSAGES,
    embedding.embed_unfinished_tasks: embedding_sql.FINISHED_OPEN_TASKS,
    embedding.pending_embeddings: embedding_sql.PENDING_DOCUMENTS,
    embedding.backfill_embedding: embedding_sql.BACKFILLED_VECTORS,
    embedding.reembed_store: embedding_sql.REEMBEDDED_VECTORS,
    embedding.embedding_validate: embedding_sql.VALIDATED_REPLIES,
    embedding.embedding_shape_audit: embedding_sql.VECTOR_SHAPE_COUNTS,
    search.vector_topk: search_sql.NEAREST_TO_ONE_VECTOR,
    search.cosine_scores: search_sql.SCORES_AGAINST_ONE_VECTOR,
    search.vector_topk_batch: search_sql.NEAREST_CORPUS_VECTORS,
    search.vector_search_any_size: search_sql.NEAREST_OF_EQUAL_SIZE,
    search.query_embed: search_sql.EMBEDDED_QUERY_TEXTS,
    search.retrieve_documents: search_sql.RETRIEVED_DOCUMENTS,
    search.search_answers: search_sql.ANSWERS,
    tasks.apply_task_transitions: tasks_sql.TASK_STATES,
    tasks.task_get: tasks_sql.MENTIONED_TASKS,
    tasks.task_unfinished: tasks_sql.UNFINISHED_TASKS,
    tasks.task_children: tasks_sql.CHILDREN,
    tasks.task_descendants: tasks_sql.DESCENDANTS,
    tasks.task_root_audit: tasks_sql.RESOLVED_ROOTS,
    tasks.task_status_report: tasks_sql.STATUS_REPORT,
    tasks.task_status_lookup: tasks_sql.CHOSEN_TASK_STATUSES,
    tasks.task_tree_progress: tasks_sql.TREE_PROGRESS,
    tasks.task_attempt_history: tasks_sql.ATTEMPTS,
    tasks.task_failure_summary: tasks_sql.FAILURE_GROUPS,
    tasks.task_document_link: tasks_sql.DOCUMENT_LINKS,
    tasks.payload_ref_parse: tasks_sql.PARSED_PAYLOADS,
    queue.delivery_log_decode: queue_sql.DECODED_MESSAGES,
    queue.delivery_state_fold: queue_sql.STATES,
    queue.ready_backlog: queue_sql.READY_MESSAGES,
    queue.in_flight_age: queue_sql.IN_FLIGHT_BY_WORKER,
    queue.task_redeliveries: queue_sql.REDELIVERED_TASKS,
    queue.queue_depth_hourly: queue_sql.HOURLY_DEPTH,
    queue.delivery_release: queue_sql.REPUBLISHED_RELEASES,
    queue.reclaim_stale_deliveries: queue_sql.STALE_DELIVERIES,
    queue.recover_lost_tasks: queue_sql.LOST_TASKS,
    queue.delivery_trim: queue_sql.TRIM_REPORT,
}


@pytest.mark.parametrize("job", SQL_EQUIVALENTS, ids=lambda job: job.__name__)
def test_job_matches_sql_equivalent(spark, dataset, job):
    assert_rows_equal(job(spark, dataset.path), dataset.sql(SQL_EQUIVALENTS[job]))
