"""Test helpers for building input datasets and comparing results."""

import math
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from docvec.sources import tables
from docvec.sources.files import Location
from docvec.sources.warehouse import open_tables

INPUT_TABLES = {t.name: t for t in vars(tables).values() if isinstance(t, tables.Table)}


@dataclass(frozen=True)
class Dataset:
    folder: Path

    @property
    def path(self):
        return str(self.folder)

    def rows(self, table_name):
        return as_dicts(pq.read_table(self.folder / f"{table_name}.parquet"))

    def sql(self, query):
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
            return as_dicts(pa.table(connection.sql(query)))


def write_rows(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(INPUT_TABLES[table_name].schema)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, files=None, **rows_by_table):
    """Write lists of dicts as Parquet input tables, filling missing columns with null.

    Each table is a single file or, if `files` is set, a directory with that many part files.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in rows_by_table.items():
        path = folder / f"{table_name}.parquet"
        if files is None:
            write_rows(path, table_name, rows)
        for part_index in range(files or 0):
            write_rows(
                path / f"{part_index}.parquet", table_name, rows[part_index::files]
            )
    return Dataset(folder)


def as_dicts(table):
    return table.to_pylist(maps_as_pydicts="strict")


def collect_rows(df):
    return as_dicts(df.toArrow())


def read_committed_rows(spark, dataset, target, table):
    """Return the currently committed rows of a warehouse table."""
    return collect_rows(open_tables(spark, dataset.path, target).read(table))


def index_by(key, rows):
    """Index rows by a key column, asserting that its values are unique."""
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}") + 0.0
    if isinstance(value, dict):
        return {name: comparable(value[name]) for name in sorted(value)}
    if isinstance(value, list):
        return [comparable(item) for item in value]
    return value


def assert_rows_equal(actual, expected):
    """Assert that rows are equal, ignoring order.

    NaN equals NaN, and floats are compared to 12 significant digits.
    """
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual, expected = (
        sorted(map(comparable, rows), key=repr) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row
    assert len(actual) == len(expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of each Parquet write in the block, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_plan_and_write(writer, path, **options):
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


@contextmanager
def stopping_at_commit(number, *, after=False):
    """Inject a failure just before (or after) the n-th commit and assert that the job raises."""
    original_publish = Location.publish_text
    calls = []

    def publish_with_failure(location, text):
        calls.append(text)
        if len(calls) < number or (after and len(calls) == number):
            published = original_publish(location, text)
        if len(calls) >= number:
            raise OSError("stopped for the test")
        return published

    with mock.patch.object(Location, "publish_text", publish_with_failure):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
