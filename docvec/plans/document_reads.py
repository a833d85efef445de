"""Jobs that read the document store: id lookups, saved requests, pagination and export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docvec.operators import find, mutations
from docvec.operators.find import FindRequest
from docvec.operators.views import format_documents, with_hex_id
from docvec.settings import EXAMPLE, Settings
from docvec.sources.scratch import new_scratch_path, write_parquet
from docvec.sources.tables import (
    DOCUMENT_COLUMNS,
    DOCUMENT_REQUESTS,
    DOCUMENTS,
    FIND_REQUESTS,
    TASKS,
    Table,
)
from docvec.sources.warehouse import open_tables

REJECTED_FINDS = Table("rejected_find_requests")

MAX_PAGE_SIZE = 10_000

EXAMPLE_PAGE = FindRequest(
    select=["id", "text"],
    where=[
        "and",
        ["and", ["gte", "created", "2025-03-10"], ["lt", "created", "2025-03-31"]],
        ["ne", "flux_task_id", ""],
    ],
    order_by=["-created"],
    limit=100,
    offset=20,
)


def batch_get(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Fetch the document for each get request, projecting the requested columns."""
    tables = open_tables(spark, source, target)
    return mutations.fetch_requested_documents(
        tables.read(DOCUMENT_REQUESTS), tables.read(DOCUMENTS)
    )


def find_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Run all saved find requests (filter, sort, paginate, project) using shared table scans.

    An invalid request yields one `rejected` row; the reason is written to `rejected_find_requests`.
    """
    tables = open_tables(spark, source, target)
    documents = tables.read(DOCUMENTS)
    requests = tables.read(FIND_REQUESTS)
    results = find.find_many(documents, requests, settings.embedding_size)
    rejected = results.where("reason IS NOT NULL").select("request_id", "reason")
    tables.commit(REJECTED_FINDS.replace(rejected))
    status = "if(reason IS NULL, 'ok', 'rejected') AS status"
    return results.selectExpr("request_id", "position", status, *DOCUMENT_COLUMNS)


def find_single_page(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    request: FindRequest | dict = EXAMPLE_PAGE,
) -> DataFrame:
    """Run one find request with predicate pushdown. Shallow pages avoid a global sort."""
    request = FindRequest(**request) if isinstance(request, dict) else request
    documents = open_tables(spark, source, target).read(DOCUMENTS)
    page = find.find(documents, request, settings.embedding_size)
    return with_hex_id(page) if "id" in page.columns else page


def filter_match_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
) -> DataFrame:
    """Count the documents for which each saved filter evaluates to true, false and unknown."""
    tables = open_tables(spark, source, target)
    documents = tables.read(DOCUMENTS)
    requests = tables.read(FIND_REQUESTS)
    return find.count_matches(documents, requests, settings.embedding_size)


def page_all_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    order_by: Sequence[str] = ("text", "-created"),
    page_size: int = MAX_PAGE_SIZE,
) -> DataFrame:
    """Assign every document a position and page number, sorting once rather than per page."""
    documents = open_tables(spark, source, target).read(DOCUMENTS)
    return with_hex_id(find.paginate(documents, order_by, page_size))


def find_by_task_list(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    status: str = "failed",
) -> DataFrame:
    """List documents whose linked task has the given status. Scales to any number of tasks."""
    tables = open_tables(spark, source, target)
    tasks = tables.read(TASKS)
    documents = tables.read(DOCUMENTS).drop("embedding")
    task_ids = tasks.where(tasks["status"] == status).select("id")
    return with_hex_id(find.filter_in_values(documents, "flux_task_id", task_ids))


def export_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export all documents, with hex ids and ISO timestamps, to a new Parquet directory."""
    documents = open_tables(spark, source, target).read(DOCUMENTS)
    return write_parquet(format_documents(documents), folder or new_scratch_path(spark))
