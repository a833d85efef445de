"""Test that skewed keys are balanced across partitions and large-input plans preserve results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docvec.operators.joins import lookup_join
from docvec.operators.ordering import (
    max_before,
    min_after,
    with_row_number,
    sum_before,
    with_running_aggregates,
)
from docvec.plans import document_writes, embedding, ingest, queue, search, tasks
from docvec.sources.scratch import materialize
from docvec.sources.sizes import coalesce_for_top_k
from tests import sequential
from tests.support import assert_rows_equal, get_executed_plan, collect_rows
from tests.test_against_sql import SQL_EQUIVALENTS


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0 and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 90 END AS key"
    )
    return spark.range(1200).selectExpr("id AS row", key_expr, "hash(id) % 50 AS value")


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(80).selectExpr("id DIV 2 AS key", "id AS detail")
    joined_df = lookup_join(skewed, lookup_df, "key", how, row_id="row")
    assert_rows_equal(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))
    assert largest_partition_fraction(joined_df) < 0.45


def test_small_batch_filters_large_lookup_table_before_shuffle(spark):
    lookup_df = spark.range(20_000_000).selectExpr("id AS key", "-id AS detail")
    joined_df = lookup_join(
        materialize(spark.range(-1, 2).toDF("key")), lookup_df, "key"
    )
    assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)
    assert dict(joined_df.collect()) == {-1: None, 0: 0, 1: -1}


def test_only_very_large_scans_are_coalesced_before_top_k(spark):
    assert "Coalesce" in get_executed_plan(
        coalesce_for_top_k(spark.range(10**13, numPartitions=10**6))
    )
    assert "Coalesce" not in get_executed_plan(coalesce_for_top_k(spark.range(10**9)))


@pytest.mark.usefixtures("large_plans")
def test_running_aggregates_match_window_functions_and_balance_partitions(skewed):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("row")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "total": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
            "high": F.max(value).over(preceding_window),
            "low": F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    aggregates = {
        "total": sum_before(value),
        "high": max_before(value),
        "low": min_after(value),
    }
    actual_df = with_running_aggregates(skewed, ["key"], ["row"], **aggregates)
    assert_rows_equal(actual_df, collect_rows(expected_df))
    assert largest_partition_fraction(actual_df) < 0.35


@pytest.mark.usefixtures("large_plans")
def test_row_numbers_follow_sort_order_across_range_partitions(skewed):
    rows = collect_rows(with_row_number(skewed.orderBy(F.desc("row"))))
    pairs = sorted((row["position"], row["row"]) for row in rows)
    assert pairs == list(enumerate(reversed(range(1200)), start=1))


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize(
    "job",
    [
        document_writes.patch_merge,
        embedding.embed_worker_drain,
        queue.delivery_trim,
        search.retrieve_documents,
        search.search_answers,
        tasks.apply_task_transitions,
        tasks.task_attempt_history,
        tasks.task_descendants,
        tasks.task_root_audit,
        tasks.task_status_report,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_match_reference_sql_with_large_input_plans(spark, awkward, job):
    assert_rows_equal(job(spark, awkward.path), awkward.sql(SQL_EQUIVALENTS[job]))


@pytest.mark.usefixtures("large_plans")
def test_ingest_and_requests_match_reference_with_large_input_plans(spark, awkward):
    assert_rows_equal(
        ingest.ingest_texts(spark, awkward.path), sequential.ingest(awkward)[0]
    )
    _, expected = sequential.replay_requests(
        awkward.rows("raw_inputs"), awkward.rows("document_requests")
    )
    actual_df = document_writes.apply_document_requests(spark, awkward.path)
    assert_rows_equal(actual_df, sequential.with_hex_id(expected))
