import threading
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from docvec.plans import document_writes, upkeep
from docvec.plans.document_reads import find_single_page
from docvec.plans.embedding import backfill_embedding
from docvec.plans.search import vector_topk
from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import (
    materialize,
    materialize_measured,
    scratch_scope,
    get_checkpoint_dir,
)
from docvec.sources.sizes import broadcast_threshold
from docvec.sources.store_files import IncompatibleStore
from docvec.sources.tables import (
    BOOLEAN,
    DELETED,
    DOCUMENTS,
    INT,
    STRING,
    SUBMISSIONS,
    Table,
    columns,
)
from docvec.sources.warehouse import ConcurrentCommit, open_tables
from tests.sequential import backfill_embeddings, load_known_vectors, with_hex_id
from tests.support import (
    assert_rows_equal,
    index_by,
    read_committed_rows,
    get_executed_plan,
    collect_rows,
    write_rows,
)

COUNTS = Table("counts", columns(name=STRING, count=INT), key="name", starts_empty=True)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a COUNTS DataFrame from keyword arguments; None marks a delete."""

    def build_counts_df(**counts):
        schema = columns(name=STRING, count=INT, **{DELETED: BOOLEAN})
        return create_local_dataframe(
            spark,
            [(name, count, count is None) for name, count in counts.items()],
            schema,
        )

    return build_counts_df


def read_counts(tables):
    return {
        name: row["count"]
        for name, row in index_by("name", collect_rows(tables.read(COUNTS))).items()
    }


def test_last_write_wins_and_all_versions_remain_readable(spark, target, rows):
    steps = [
        (COUNTS.append(rows(a=1, b=1)), {"a": 1, "b": 1}),
        (COUNTS.update(rows(a=2, b=None)), {"a": 2}),
        (COUNTS.append(rows(b=3)), {"a": 2, "b": 3}),
        (COUNTS.merge(rows(b=4, c=4, d=None)), {"a": 2, "b": 4, "c": 4}),
        (COUNTS.update(rows()), {"a": 2, "b": 4, "c": 4}),
        (COUNTS.replace(rows(b=5)), {"b": 5}),
        (COUNTS.replace(rows()), {}),
    ]
    tables = open_tables(spark, None, target)
    for write, _ in steps:
        tables = tables.commit(write)
    history = [
        read_counts(tables.warehouse.snapshot(version))
        for version in range(tables.version + 1)
    ]
    assert history == [{}, *[expected for _, expected in steps]]


def test_failed_write_aborts_multi_table_commit(spark, target, rows):
    failing_write = Table("other").replace(
        spark.range(1).selectExpr("INT(raise_error('no room')) AS x")
    )
    with pytest.raises(Exception, match="no room"):
        open_tables(spark, None, target).commit(COUNTS.append(rows(a=1)), failing_write)
    assert read_counts(open_tables(spark, None, target)) == {}


def test_concurrent_writes_conflict_except_append_with_update(spark, target, rows):
    base_snapshot = open_tables(spark, None, target).commit(COUNTS.append(rows(a=1)))
    base_snapshot.commit(COUNTS.append(rows(b=1)))
    for conflicting_op in (COUNTS.append, COUNTS.merge, COUNTS.replace):
        with pytest.raises(ConcurrentCommit):
            base_snapshot.commit(conflicting_op(rows(b=2)))
    assert read_counts(base_snapshot.commit(COUNTS.update(rows(a=2)))) == {
        "a": 2,
        "b": 1,
    }
    with pytest.raises(ConcurrentCommit):
        base_snapshot.commit(COUNTS.update(rows(a=3)))


def test_missing_inputs_raise_but_missing_stores_read_as_empty(spark, tmp_path):
    assert collect_rows(open_tables(spark, str(tmp_path)).read(DOCUMENTS)) == []
    with pytest.raises(FileNotFoundError, match="incoming_texts"):
        open_tables(spark, str(tmp_path)).read(SUBMISSIONS)
    with pytest.raises(FileNotFoundError, match="no input folder"):
        open_tables(spark, str(tmp_path / "misspelt")).read(DOCUMENTS)


def test_small_change_set_is_read_without_shuffle(spark, sample, target):
    document_writes.apply_document_requests(spark, sample.path, target)
    tables = open_tables(spark, sample.path, target)
    assert len(tables.parts_of(DOCUMENTS)) == 2
    assert "Exchange hashpartitioning" not in get_executed_plan(tables.read(DOCUMENTS))


@pytest.mark.usefixtures("large_plans")
def test_changes_above_broadcast_threshold_are_compacted_on_commit(
    spark, awkward, target
):
    backfill_embedding(spark, awkward.path, target)
    expected = backfill_embeddings(
        awkward.rows("raw_inputs"), load_known_vectors(awkward)
    )
    assert_rows_equal(read_committed_rows(spark, awkward, target, DOCUMENTS), expected)
    for job in (vector_topk, find_single_page):
        assert "Exchange" not in get_executed_plan(job(spark, awkward.path, target))


@pytest.mark.usefixtures("large_plans")
def test_compaction_preserves_concurrent_appends(spark, target, rows):
    base_snapshot = open_tables(spark, None, target).commit(
        COUNTS.append(rows(a=1, b=1))
    )
    stale_snapshot = base_snapshot.commit(COUNTS.append(rows(c=1)))
    base_snapshot.commit(COUNTS.update(rows(a=2, b=None)))
    latest_snapshot = stale_snapshot.commit(COUNTS.append(rows(d=1)))
    assert read_counts(latest_snapshot) == {"a": 2, "c": 1, "d": 1}
    assert (
        read_counts(latest_snapshot.commit(COUNTS.update(rows(a=None, c=None, d=None))))
        == {}
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
    assert unscoped_file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_metrics_are_recomputed_if_observation_event_is_lost(spark):
    unblock_event = threading.Event()
    with mock.patch.object(
        Observation, "get", property(lambda _: unblock_event.wait(30))
    ):
        _, metrics = materialize_measured(spark.range(3), total=F.sum("id"))
    unblock_event.set()
    assert metrics == {"total": 3}


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(mock_spark)


def test_open_document_store_merges_legacy_and_current_schemas(
    spark, awkward, tmp_path, target
):
    documents = awkward.rows("raw_inputs")
    legacy_path = tmp_path / "old" / "0.parquet"
    current_path = tmp_path / "current" / "0.parquet"
    write_rows(
        legacy_path,
        "raw_inputs",
        [row for row in documents if row["flux_task_id"] is None],
    )
    pq.write_table(pq.read_table(legacy_path).drop_columns("flux_task_id"), legacy_path)
    write_rows(
        current_path,
        "raw_inputs",
        [row for row in documents if row["flux_task_id"] is not None],
    )

    folders = [legacy_path.parent, current_path.parent]
    for _ in range(2):
        store_df = upkeep.open_document_store(spark, None, target, folders=folders)
        assert_rows_equal(store_df, with_hex_id(documents))
    assert_rows_equal(read_committed_rows(spark, awkward, target, DOCUMENTS), documents)
    assert open_tables(spark, None, target).version == 1


def test_missing_store_is_created_empty(spark, tmp_path, target):
    assert collect_rows(upkeep.open_document_store(spark, str(tmp_path), target)) == []
    assert (
        open_tables(spark, None, target).table(DOCUMENTS.name).schema
        == DOCUMENTS.schema
    )


@pytest.mark.parametrize("extra", [{}, {"embedding": [[1.0]]}, {"embedding": ["1.0"]}])
def test_store_with_incompatible_embedding_column_is_rejected(
    spark, tmp_path, target, extra
):
    table = pa.table(
        {"id": [b"a"], "text": [""], "created": [datetime(2025, 1, 1)], **extra}
    )
    pq.write_table(table, tmp_path / "raw_inputs.parquet")
    with pytest.raises(IncompatibleStore, match="embedding"):
        upkeep.open_document_store(spark, str(tmp_path), target)
    assert open_tables(spark, None, target).version == 0


def test_read_versions_matches_individual_snapshots(spark, target, rows):
    tables = open_tables(spark, None, target)
    for write in (
        COUNTS.append(rows(a=1, b=1, c=1)),
        COUNTS.merge(rows(a=2, b=None, d=2)),
        COUNTS.update(rows(a=3, d=None)),
        COUNTS.append(rows(b=4)),
        COUNTS.merge(rows(b=5, c=None)),
        COUNTS.replace(rows(a=6, e=6)),
        COUNTS.update(rows(a=None, e=None)),
    ):
        tables = tables.commit(write)
    assert open_tables(spark, None, target).version == 7
    versions = [0, 1, 3, 4, 5, 6, 7]
    versioned_rows = collect_rows(tables.warehouse.read_versions(COUNTS, versions))
    assert [row["name"] for row in versioned_rows].count("c") == 1
    for index, version in enumerate(versions):
        visible_rows = [
            (r["name"], r["count"])
            for r in versioned_rows
            if r["since"] <= index < r["until"]
        ]
        assert sorted(visible_rows) == sorted(
            read_counts(tables.warehouse.snapshot(version)).items()
        )


@pytest.mark.parametrize(("setting", "size"), [("-1", -1), ("7b", 7), ("3MB", 3 << 20)])
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
    try:
        assert broadcast_threshold(spark) == size
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
