"""Atomic multi-table commits over plain Parquet folders.

A job writes its rows to new folders under `data/` and then publishes a numbered JSON manifest
under `commits/` that lists the folders of every table. Readers see only listed folders, so
partial writes are never visible, and documents, tasks and messages are updated atomically.
Files are never overwritten, so every earlier version stays readable.

Updates are merge-on-read: only changed rows are written, and reads drop superseded rows with a
broadcast anti join on the changed keys. A commit that would make those keys too large to broadcast
compacts all changes into a new base instead, so reads never shuffle the base.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docvec.sources.files import Location
from docvec.sources.scratch import new_scratch_path, write_with_metrics
from docvec.sources.sizes import key_bytes, keys_fit_broadcast
from docvec.sources.tables import BOOLEAN, DELETED, LONG, Part, Table, Write

# Prevents the file stream source from skipping files much older than the newest one.
UNLIMITED_FILE_AGE = "36500d"

_VERSION = "_version"

# HDFS refuses to rename onto an existing file; other file systems rely on this lock.
_PUBLISH_LOCK = threading.Lock()


class ConcurrentCommit(RuntimeError):
    """Raised on a conflict with another job's commit. Nothing was committed; retry the job."""


class ProgressMarker(NamedTuple):
    """A job's progress value and the version in which it was committed."""

    value: Any
    version: int


def _to_storage_schema(schema: StructType) -> StructType:
    return StructType([*schema]).add(_VERSION, LONG).add(DELETED, BOOLEAN)


def commit_version() -> Column:
    """Return the commit `version` column for each folder in a `Warehouse.appends` stream."""
    return F.expr(
        "CAST(substring_index(_metadata.file_name, '.', 1) AS BIGINT) AS version"
    )


class Warehouse:
    """Versioned tables under `target`, layered over the input tables `<source>/<name>.parquet`."""

    def __init__(
        self, spark: SparkSession, source: str | None, target: str | None = None
    ) -> None:
        self.spark = spark
        self.source = source
        self.target = str(target or new_scratch_path(spark))
        self.commit_folder = f"{self.target}/commits"
        self._last_seen = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (default: latest). Version 0 is the input data."""
        if version is None:
            version = self._latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {}, {})
        manifest = json.loads(self.commit_file(version).read_text())
        parts = {
            name: [Part(*part) for part in entries]
            for name, entries in manifest["parts"].items()
        }
        marks = {
            name: ProgressMarker(*mark) for name, mark in manifest["marks"].items()
        }
        return Snapshot(self, version, parts, manifest["layouts"], marks)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search from the last one seen.

        Versions are contiguous, so there is no need to list every commit file.
        """
        version, stride = self._last_seen, 1
        while stride:
            if self.commit_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        self._last_seen = version
        return version

    def read_versions(self, table: Table, versions: Sequence[int]) -> DataFrame:
        """Read a table at ascending `versions`. Each row is valid in `versions[since:until]`.

        Folders shared between versions are scanned once rather than once per version.
        """
        segments: list[dict[int, list[Part]]] = []
        prev_parts: list[Part] = []
        for index, version in enumerate(versions):
            parts = self.snapshot(version).parts_of(table)
            if not segments or parts[: len(prev_parts)] != prev_parts:
                segments, prev_parts = [*segments, {}], []
            segments[-1][index], prev_parts = parts[len(prev_parts) :], parts
        return reduce(
            DataFrame.union,
            (self._with_lifespans(table, segment) for segment in segments),
        )

    def _with_lifespans(
        self, table: Table, added_parts: dict[int, list[Part]]
    ) -> DataFrame:
        """Return rows added by consecutive versions, each valid until its key next changes."""

        def scan_parts(*, is_change: bool) -> DataFrame:
            scans = []
            for index, parts in added_parts.items():
                matching_parts = [part for part in parts if part.is_change == is_change]
                df = self.scan(matching_parts, _to_storage_schema(table.schema))
                scans.append(df.withColumn("since", F.lit(index)))
            return reduce(DataFrame.union, scans).fillna({_VERSION: 0})

        changes = scan_parts(is_change=True)
        bounds = changes.selectExpr(
            f"{table.key} AS _key", f"{_VERSION} AS _newer", "since AS until"
        )
        prev_version = F.lag("_newer", default=0).over(
            Window.partitionBy("_key").orderBy("_newer")
        )
        bounds = bounds.withColumn("_older", prev_version)
        if keys_fit_broadcast(
            self.spark, sum(p.key_bytes for ps in added_parts.values() for p in ps)
        ):
            bounds = F.broadcast(bounds)
        is_next_change = F.expr(
            f"{table.key} = _key AND _older <= {_VERSION} AND {_VERSION} < _newer"
        )
        df = scan_parts(is_change=False).union(changes.where(f"{DELETED} IS NOT TRUE"))
        intervals = df.join(bounds, is_next_change, "left").fillna(
            {"until": max(added_parts) + 1}
        )
        return intervals.where("since < until").select(
            *table.schema.names, "since", "until"
        )

    def appends(self, table: Table, commits_per_batch: int) -> DataFrame:
        """Stream the `folder` of each non-empty append to a table, from the first commit on."""
        Location(self.spark, self.commit_folder).make_folder()
        schema = "added array<struct<table: string, kind: string, folder: string, size: long>>"
        reader = self.spark.readStream.options(
            maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=commits_per_batch
        )
        added_parts = reader.json(self.commit_folder, schema).selectExpr(
            "inline(added)"
        )
        table_parts = added_parts.where(F.col("table") == table.name)
        return table_parts.where("kind = 'append' AND size > 0").select("folder")

    def commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.commit_folder}/{version:012d}.json")

    def input_path(self, table: Table) -> str:
        return f"{self.source}/{table.name}.parquet"

    def input_parts(self, table: Table) -> list[Part]:
        """Return the table's input data as its initial part, or an empty list if there is none."""
        if self.source is None:
            return []
        location = Location(self.spark, self.input_path(table))
        if location.exists():
            return [Part("input", location.uri())]
        if not Location(self.spark, str(self.source)).exists():
            raise FileNotFoundError(f"there is no input folder {self.source}")
        return []

    def path(self, part: Part) -> str:
        return part.folder if part.kind == "input" else f"{self.target}/{part.folder}"

    def scan(self, parts: list[Part], schema: StructType) -> DataFrame:
        """Read the raw rows of the given parts without applying updates or deletes."""
        if not parts:
            return self.spark.range(0).select().to(schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(self.path, parts))


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of all tables at one version. `commit` returns a new snapshot."""

    warehouse: Warehouse
    version: int
    parts: dict[str, list[Part]]
    layouts: dict[str, dict]
    marks: dict[str, ProgressMarker]

    def has(self, table: Table) -> bool:
        """Return whether anything has been committed to the table."""
        return table.name in self.parts

    def table(self, name: str) -> Table:
        """Return a committed table's definition, with the schema and key it was written with."""
        layout = self.layouts[name]
        return Table(name, StructType.fromJson(layout["schema"]), layout["key"])

    def parts_of(self, table: Table) -> list[Part]:
        return (
            self.parts[table.name]
            if self.has(table)
            else self.warehouse.input_parts(table)
        )

    def fingerprint(self, table: Table) -> str:
        """Return a hash of the table's folder list, which changes when data is committed to it."""
        return sha256(
            " ".join(part.folder for part in self.parts_of(table)).encode()
        ).hexdigest()

    def read(self, table: Table) -> DataFrame:
        """Read a table as of this snapshot."""
        parts = self.parts_of(table)
        if not parts and not table.starts_empty:
            raise FileNotFoundError(
                f"there is no table {self.warehouse.input_path(table)}"
            )
        return self._combined(
            table, parts, table.schema or self.table(table.name).schema
        )

    def since(self, version: int) -> Snapshot:
        """Return an incremental snapshot whose `read` skips folders that predate `version`.

        Reads return the current state of rows inserted or updated in `version` or later,
        or all rows if the table has been rewritten since.
        """
        baseline = self.warehouse.snapshot(version - 1)
        return _IncrementalSnapshot(
            self.warehouse, self.version, self.parts, self.layouts, self.marks, baseline
        )

    def _combined(
        self, table: Table, parts: list[Part], schema: StructType
    ) -> DataFrame:
        change_parts = [part for part in parts if part.is_change]
        if not change_parts:
            return self.warehouse.scan(parts, schema)

        storage_schema = _to_storage_schema(schema)
        base = self.warehouse.scan(
            [part for part in parts if not part.is_change], storage_schema
        )
        changes = self.warehouse.scan(change_parts, storage_schema)
        changed_keys = changes.selectExpr(
            f"{table.key} AS _key", f"{_VERSION} AS _newer"
        )
        if self._has_few_changes(parts):
            changed_keys = F.broadcast(changed_keys)
        is_superseded = F.expr(
            f"{table.key} = _key AND coalesce({_VERSION}, 0) < _newer"
        )
        unchanged = base.join(changed_keys, is_superseded, "left_anti")
        if len(change_parts) > 1:
            values = F.struct(
                *[name for name in storage_schema.names if name != table.key]
            )
            latest = changes.groupBy(table.key).agg(
                F.max_by(values, _VERSION).alias("latest")
            )
            changes = latest.select(table.key, "latest.*")
        return unchanged.unionByName(changes.where(f"{DELETED} IS NOT TRUE")).drop(
            _VERSION, DELETED
        )

    def _has_few_changes(self, parts: list[Part]) -> bool:
        return keys_fit_broadcast(
            self.warehouse.spark, sum(part.key_bytes for part in parts)
        )

    def stage(self, write: Write) -> Write:
        """Write rows to disk without committing them, so a job can read them back first."""
        if write.part:
            return write
        table = write.table
        metric_exprs = {"size": F.count("*")}
        partition_col = None
        part = Part(write.kind, f"data/{table.name}/{uuid4().hex}")
        schema = table.schema or write.rows.drop(DELETED).schema
        if part.is_change:
            schema = StructType([*schema]).add(DELETED, BOOLEAN)
            metric_exprs["key_bytes"] = key_bytes(table.key)
        df = write.rows.to(schema).selectExpr("*", f"{self.version + 1}L AS {_VERSION}")
        if table.clustering and write.kind == "replace":
            # Rebalancing splits a skewed partition across multiple tasks and files.
            partition_col = table.clustering[0]
            df = df.hint("rebalance", partition_col).sortWithinPartitions(
                *table.clustering
            )
        written, metrics = write_with_metrics(
            df, self.warehouse.path(part), partition_col, **metric_exprs
        )
        return write._replace(
            rows=written.drop(_VERSION), part=part._replace(**metrics)
        )

    def _stage_or_fold(self, write: Write) -> Write:
        """Stage a write, compacting the table if its changed keys are too large to broadcast."""
        staged, table = self.stage(write), write.table
        if not (staged.part.is_change and staged.part.size):
            return staged
        parts = [*self.parts_of(table), staged.part]
        if self._has_few_changes(parts):
            return staged
        compacted = self._combined(table, parts, staged.rows.drop(DELETED).schema)
        base_part = self.stage(table.replace(compacted)).part
        return staged._replace(part=base_part._replace(kind=write.kind, folded=True))

    def commit(self, *writes: Write, marks: dict[str, Any] | None = None) -> Snapshot:
        """Atomically commit the writes (at most one per table) and progress markers."""
        if len({write.table.name for write in writes}) < len(writes):
            raise ValueError("a commit writes to each table at most once")
        stage = inheritable_thread_target(self.warehouse.spark)(self._stage_or_fold)
        with ThreadPoolExecutor() as pool:
            pool_results = pool.map(stage, writes[1:])
            staged = [*map(self._stage_or_fold, writes[:1]), *pool_results]
        added_parts = [
            {"table": write.table.name, **write.part._asdict()} for write in staged
        ]

        with _PUBLISH_LOCK:
            latest = self.warehouse.snapshot()
            for write in staged:
                self._check_still_applies(write, latest)
            updated = latest._extended(staged, marks or {}, self)
            manifest = {
                "parts": updated.parts,
                "layouts": updated.layouts,
                "marks": updated.marks,
            }
            manifest_json = json.dumps({"added": added_parts, **manifest})
            if not self.warehouse.commit_file(updated.version).publish_text(
                manifest_json
            ):
                raise ConcurrentCommit(
                    f"another job committed version {updated.version} first"
                )
        return updated

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace a result table's contents with `df` and return the committed rows."""
        return self.commit(table.replace(df)).read(table)

    def _check_still_applies(self, write: Write, latest: Snapshot) -> None:
        """Raise `ConcurrentCommit` if the write conflicts with a commit made after this snapshot.

        Only an append and an update may run concurrently, because they touch disjoint keys.
        """
        name = write.table.name
        concurrent_parts = set(latest.parts.get(name, ())) - set(
            self.parts.get(name, ())
        )
        kinds = {part.kind for part in concurrent_parts} - {"input"}
        if any({kind, write.kind} != {"append", "update"} for kind in kinds):
            raise ConcurrentCommit(
                f"{name} changed after version {self.version} was read"
            )

    def _extended(
        self, staged: list[Write], marks: dict[str, Any], read_snapshot: Snapshot
    ) -> Snapshot:
        """Build the next snapshot by applying staged writes to this one.

        `read_snapshot` is the snapshot the job read, which may be this one or an earlier one.
        """
        parts = dict(self.parts)
        layouts = dict(self.layouts)
        version = self.version + 1
        for write in staged:
            table, marks = write.table, marks | (write.marks or {})
            existing_parts = [] if write.kind == "replace" else self.parts_of(table)
            if write.part.folded:
                existing_parts = existing_parts[len(read_snapshot.parts_of(table)) :]
            is_noop = existing_parts and write.part.size == 0 and not write.part.folded
            parts[table.name] = (
                existing_parts if is_noop else [*existing_parts, write.part]
            )
            schema = table.schema or write.rows.drop(DELETED).schema
            layouts[table.name] = {"schema": schema.jsonValue(), "key": table.key}
        new_marks = {
            name: ProgressMarker(value, version) for name, value in marks.items()
        }
        return Snapshot(self.warehouse, version, parts, layouts, self.marks | new_marks)


@dataclass(frozen=True)
class _IncrementalSnapshot(Snapshot):
    before: Snapshot

    def read(self, table: Table) -> DataFrame:
        baseline_parts = set(self.before.parts_of(table))
        parts = [part for part in self.parts_of(table) if part not in baseline_parts]
        return self._combined(
            table, parts, table.schema or self.table(table.name).schema
        )


def open_tables(
    spark: SparkSession, source: str | None, target: str | None = None
) -> Snapshot:
    """Return the latest snapshot of the tables in `target`, layered over the inputs in `source`."""
    return Warehouse(spark, source, target).snapshot()
