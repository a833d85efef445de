"""Definitions and schemas of the tables that jobs read and write."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Tombstone flag: in updates and merges, a row with this set deletes its key from the table.
DELETED = "_deleted"

BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()
STRINGS = ArrayType(STRING)
STRING_MAP = MapType(STRING, STRING)
VECTOR = ArrayType(FloatType())


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


class Part(NamedTuple):
    """A data folder of a table and the kind of write that produced it.

    Attributes:
        size: Row count, if known.
        key_bytes: Estimated size of the keys, if the part holds change records.
        folded: Whether the part is compacted, i.e. holds the full table with the write applied
            rather than only the written rows.
    """

    kind: str
    folder: str
    size: int | None = None
    key_bytes: int = 0
    folded: bool = False

    @property
    def is_change(self) -> bool:
        """Whether this part's rows supersede older rows with the same key."""
        return self.kind in ("update", "merge") and not self.folded


class Write(NamedTuple):
    """A pending write to a table. `part` is set once the rows are staged on disk."""

    table: Table
    kind: Literal["append", "update", "merge", "replace"]
    rows: DataFrame
    marks: dict[str, Any] | None = None
    part: Part | None = None

    def marking(self, marks: dict[str, Any]) -> Write:
        """Return a copy of this write that records the given progress markers on commit."""
        return self._replace(marks=marks)


@dataclass(frozen=True)
class Table:
    """A named table.

    Attributes:
        schema: None for result tables, which keep the schema they were written with.
        key: Primary key column. Only tables with a key can be updated.
        starts_empty: Whether a missing table is read as empty instead of raising an error.
        clustering: Sort columns for full-table writes; the first is also the partition column.
    """

    name: str
    schema: StructType | None = None
    key: str | None = None
    starts_empty: bool = False
    clustering: tuple[str, ...] = ()

    def append(self, rows: DataFrame) -> Write:
        """Build a write that inserts rows whose keys are not yet in the table."""
        return Write(self, "append", rows)

    def update(self, rows: DataFrame) -> Write:
        """Build a write that updates or deletes existing rows. Expects one row per key."""
        return Write(self, "update", rows)

    def merge(self, rows: DataFrame) -> Write:
        """Build a write that upserts or deletes rows. Expects one row per key."""
        return Write(self, "merge", rows)

    def replace(self, rows: DataFrame) -> Write:
        """Build a write that replaces the table's entire contents."""
        return Write(self, "replace", rows)


DOCUMENTS = Table(
    "raw_inputs",
    columns(
        id=BINARY, text=STRING, created=TIME, embedding=VECTOR, flux_task_id=STRING
    ),
    key="id",
    starts_empty=True,
)
DOCUMENT_COLUMNS = tuple(DOCUMENTS.schema.names)

TASKS = Table(
    "flux_tasks",
    columns(
        id=STRING,
        root_id=STRING,
        parent_id=STRING,
        plugin_id=STRING,
        hook=STRING,
        payload_ref=STRING,
        status=STRING,
        created_at=TIME,
        started_at=TIME,
        finished_at=TIME,
        attempts=INT,
        worker_id=STRING,
        last_error=STRING,
        queue_ref=STRING,
        reservation_ref=STRING,
    ),
    key="id",
    starts_empty=True,
)

MESSAGES = Table(
    "queue_messages", columns(message_id=STRING, envelope=STRING_MAP), starts_empty=True
)

QUEUE_EVENTS = Table(
    "queue_events",
    columns(
        event_id=LONG,
        occurred_at=TIME,
        message_id=STRING,
        kind=STRING,
        worker_id=STRING,
        retry_at=TIME,
    ),
    starts_empty=True,
)

SUBMISSIONS = Table(
    "incoming_texts", columns(submission_id=LONG, received_at=TIME, text=STRING)
)

DOCUMENT_REQUESTS = Table(
    "document_requests",
    columns(
        request_id=LONG,
        requested_at=TIME,
        op=STRING,
        doc_id=STRING,
        field_names=STRINGS,
        text=STRING,
        created=STRING,
        embedding=VECTOR,
        flux_task_id=STRING,
    ),
)

FIND_REQUESTS = Table(
    "find_requests",
    columns(
        request_id=LONG,
        select_fields=STRINGS,
        where_json=STRING,
        order_fields=STRINGS,
        row_limit=INT,
        row_offset=INT,
    ),
)

SEARCH_REQUESTS = Table(
    "search_requests",
    columns(
        request_id=LONG,
        requested_at=TIME,
        query_text=STRING,
        top_k=INT,
        return_mode=STRING,
    ),
)

VECTOR_QUERIES = Table(
    "vector_queries",
    columns(
        query_id=LONG,
        embedding=VECTOR,
        top_k=INT,
        where_json=STRING,
        select_fields=STRINGS,
    ),
)

TASK_REQUESTS = Table(
    "task_requests",
    columns(
        request_id=LONG,
        created_at=TIME,
        task_id=STRING,
        root_id=STRING,
        parent_id=STRING,
        plugin_id=STRING,
        hook=STRING,
        payload=columns(repository=STRING, id=STRING, meta=STRING_MAP),
        available_at=TIME,
    ),
)

TRANSITIONS = Table(
    "task_transitions",
    columns(
        transition_id=LONG,
        occurred_at=TIME,
        task_id=STRING,
        kind=STRING,
        worker_id=STRING,
        reservation_ref=STRING,
        error_msg=STRING,
    ),
)

TEXT_VECTORS = Table("text_vectors", columns(text=STRING, embedding=VECTOR))

# Time windows during which the model service is unavailable.
OUTAGES = Table(
    "model_outages",
    columns(outage_id=LONG, started_at=TIME, ended_at=TIME, error=STRING),
    starts_empty=True,
)

# External corpus: texts, their precomputed embeddings, and benchmark questions.
CORPUS = Table("documents", columns(doc_id=LONG, text=STRING))
CORPUS_VECTORS = Table("embeddings", columns(vec_id=LONG, embedding=VECTOR))
QUESTIONS = Table("benchmark", columns(item_id=LONG, text=STRING))
