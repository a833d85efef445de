"""Embedding workers that consume the queue as a stream."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from docvec.functions.times import micros_between, time_literal
from docvec.operators.deliveries import waiting_messages
from docvec.operators.embedders import UnavailableEmbedder, Embedder
from docvec.operators.embedding import (
    embedding_messages,
    messages_to_work_items,
    process_work_items,
)
from docvec.operators.joins import lookup_join
from docvec.operators.messages import (
    assign_message_ids,
    due_at,
    field,
    is_due,
    build_consumer_events,
    build_retry_envelope,
)
from docvec.operators.ordering import with_row_number
from docvec.operators.views import with_hex_id
from docvec.plans.common import resolve_embedder, finish_tasks, store_vectors
from docvec.settings import EXAMPLE, Settings
from docvec.sources.literals import create_local_dataframe
from docvec.sources.scratch import materialize, materialize_measured
from docvec.sources.tables import (
    BINARY,
    BOOLEAN,
    DELETED,
    DOCUMENTS,
    INT,
    MESSAGES,
    OUTAGES,
    QUEUE_EVENTS,
    STRING,
    STRING_MAP,
    TIME,
    Table,
    Write,
    columns,
)
from docvec.sources.warehouse import Snapshot, Warehouse
from docvec.streaming.runner import (
    UNTIL_CAUGHT_UP,
    FeedConfig,
    resolve_batch_rows,
    batch_writer,
    read_table_stream,
    run_streams,
    run_until,
)

MESSAGE_OUTCOMES = Table(
    "message_outcomes",
    columns(message_id=STRING, task_id=STRING, id=BINARY, outcome=STRING, error=STRING),
    starts_empty=True,
)

EMBEDDING_ATTEMPTS = Table(
    "embedding_tries",
    columns(
        message_id=STRING,
        task_id=STRING,
        try_number=INT,
        tried_at=TIME,
        outcome=STRING,
        task_status=STRING,
        retry_at=TIME,
        error=STRING,
    ),
    starts_empty=True,
)

# Messages the retrying worker has consumed but not completed. A retry replaces the row of the
# previous attempt, keyed by the original message ID.
INBOX = Table(
    "embedding_inbox",
    columns(first_id=STRING, message_id=STRING, envelope=STRING_MAP),
    key="first_id",
    starts_empty=True,
)

# Maximum number of ticks a replay processes per commit. The rest carry over to the next commit.
TICKS_PER_STEP = 1_024

# Progress marker counting ticks processed without their own trigger, so the replay clock
# survives a restart.
_TICKS_AHEAD_KEY = "retries/ticks_ahead"

# Join key for the retry schedule: messages with the same due tick and attempt number hit the
# same recorded outages.
_START_COLUMNS = ["due_tick", "due_try"]
_RETRY_SCHEDULE_SCHEMA = columns(
    due_tick=INT,
    due_try=INT,
    try_number=INT,
    tried_at=TIME,
    released_at=ArrayType(TIME),
    down=STRING,
    is_last=BOOLEAN,
)

_TICKS_PER_DELAY = 10


def stream_embed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Embed the document of every embedding message, consuming the queue from the beginning.

    This covers the input queue and all messages committed by jobs. Each message's outcome and any
    error are appended to `message_outcomes`. Returns the embeddings stored by the stream.
    """
    warehouse = Warehouse(spark, source, target)

    def process_batch(tables: Snapshot, batch: DataFrame) -> list[Write]:
        if (messages := resolve_batch_rows(warehouse, MESSAGES, batch)) is None:
            return []
        items = messages_to_work_items(embedding_messages(messages, settings))
        result = process_work_items(
            items, tables.read(DOCUMENTS), resolve_embedder(tables, settings), settings
        )
        return [
            store_vectors(result.documents, settings),
            MESSAGE_OUTCOMES.append(result.items),
        ]

    run_streams(
        spark,
        batch_writer(
            warehouse,
            "embed",
            read_table_stream(warehouse, MESSAGES, feed),
            process_batch,
            feed,
        ),
    )
    tables = warehouse.snapshot()
    embedded_ids = (
        tables.read(MESSAGE_OUTCOMES).where("outcome = 'embedded'").select("id")
    )
    vectors = tables.read(DOCUMENTS).select("id", "embedding")
    return with_hex_id(lookup_join(embedded_ids, vectors, "id", "inner"))


def _fill_inbox(tables: Snapshot, batch: DataFrame, settings: Settings) -> list[Write]:
    if (messages := resolve_batch_rows(tables.warehouse, MESSAGES, batch)) is None:
        return []
    new_messages = embedding_messages(messages, settings).where(
        field("try_number").isNull()
    )
    pending = waiting_messages(new_messages, tables.read(QUEUE_EVENTS))
    staged = tables.stage(
        INBOX.append(pending.withColumn("first_id", F.col("message_id")))
    )
    return [staged] if staged.part.size else []


@dataclass(frozen=True)
class _RetryingWorker:
    """Micro-batch handler that processes due messages and requeues those that hit an outage.

    The worker polls its inbox once per tick. A bounded replay does not need to wait, so one step
    processes all ticks known to be busy, timestamping each attempt with its own tick's time.

    Attributes:
        finished: Optional event, set once no message is due and no retry is pending. The worker
            processes nothing after that.
    """

    settings: Settings
    max_tries: int
    retry_seconds: float
    finished: Event | None

    @property
    def _period(self) -> timedelta:
        return timedelta(seconds=self.retry_seconds)

    def __call__(self, tables: Snapshot, trigger: DataFrame) -> list[Write]:
        if self.finished and self.finished.is_set():
            return []
        settings = self.settings
        events = tables.read(QUEUE_EVENTS)
        tick_offset = (
            tables.marks[_TICKS_AHEAD_KEY].value
            if _TICKS_AHEAD_KEY in tables.marks
            else 0
        )
        now = self._time_of(trigger, tick_offset)
        pending, starts = self._in_hand(tables.read(INBOX), now)
        num_ticks = self._busy_ticks(starts)
        if self.finished and not num_ticks:
            self.finished.set()
        if not any(start.due_tick < num_ticks for start in starts):
            return []

        times = [now + tick * self._period for tick in range(num_ticks)]
        outages = _outages_at(tables, times)
        retry_schedule = create_local_dataframe(
            tables.warehouse.spark,
            self._timetable(starts, times, outages),
            _RETRY_SCHEDULE_SCHEMA,
        )
        due_messages = pending.where(F.col("due_tick") < num_ticks)
        items = messages_to_work_items(
            waiting_messages(due_messages, events),
            "first_id",
            "envelope",
            "entry",
            *_START_COLUMNS,
        )
        items = items.join(F.broadcast(retry_schedule), _START_COLUMNS)
        # Order each retry after all messages published before it.
        items = items.withColumn("turn", F.struct("tried_at", "released_at", "turn"))
        embedder = (
            UnavailableEmbedder(outages[0])
            if all(outages)
            else resolve_embedder(tables, settings)
        )
        result = process_work_items(items, tables.read(DOCUMENTS), embedder, settings)
        attempts = self._with_retries(result.items)
        tried_at = F.col("tried_at")

        next_attempt = F.expr("try_number + 1")
        envelope = build_retry_envelope(
            F.col("retry_at"), try_number=next_attempt.cast("string")
        )
        retries = attempts.where("retry_at IS NOT NULL").select(
            "first_id",
            "entry",
            next_attempt.alias("try_number"),
            "is_last",
            "turn",
            tried_at,
            envelope,
        )
        retries = materialize(
            assign_message_ids(retries, ["turn"], tables.read(MESSAGES), tried_at)
        )
        retry_ids = retries.selectExpr("entry", "try_number", "message_id AS retry_id")
        attempts = attempts.join(retry_ids, ["entry", "try_number"], "left")
        attempts = attempts.withColumn(
            "message_id", F.coalesce("retry_id", "message_id")
        )
        inbox_updates = due_messages.select("first_id").join(
            retries.where("is_last"), "first_id", "left"
        )
        inbox_updates = inbox_updates.withColumn(DELETED, F.isnull("message_id"))
        event_kinds = [
            F.lit("deliver"),
            F.expr("if(retry_at IS NULL, 'ack', 'release')"),
        ]
        return [
            store_vectors(result.documents, settings),
            finish_tasks(tables, attempts, tried_at),
            QUEUE_EVENTS.append(
                build_consumer_events(
                    attempts, event_kinds, events, settings.worker_id, tried_at
                )
            ),
            MESSAGES.append(retries),
            INBOX.update(inbox_updates).marking(
                {_TICKS_AHEAD_KEY: tick_offset + num_ticks - 1}
            ),
            EMBEDDING_ATTEMPTS.append(attempts),
        ]

    def _time_of(self, trigger: DataFrame, tick_offset: int) -> datetime:
        if self.settings.now is None:
            return self.settings.clock()
        return (
            self.settings.clock() + (trigger.first().value + tick_offset) * self._period
        )

    def _horizon(self) -> int:
        """Return the maximum number of ticks to process in one step."""
        return (
            TICKS_PER_STEP
            if self.finished and self.settings.now and self._period
            else 1
        )

    def _in_hand(self, inbox: DataFrame, now: datetime) -> tuple[DataFrame, list[Row]]:
        """Materialize all pending retries and the messages due within the horizon.

        Returns those rows and their distinct `_START_COLUMNS` values.
        """
        horizon = self._horizon()
        period_micros = max(self._period // timedelta(microseconds=1), 1)
        wait_micros = micros_between(time_literal(now), due_at())
        ticks_until_due = F.least(F.ceil(wait_micros / period_micros), F.lit(horizon))
        inbox = inbox.withColumns(
            {
                "due_tick": F.when(is_due(now), 0)
                .otherwise(ticks_until_due)
                .cast("int"),
                "due_try": F.coalesce(field("try_number").try_cast("int"), F.lit(1)),
            }
        )
        pending, metrics = materialize_measured(
            inbox.where(f"due_tick < {horizon} OR due_try > 1").withColumn(
                "entry", F.monotonically_increasing_id()
            ),
            starts=F.collect_set(F.struct(*_START_COLUMNS)),
        )
        return pending, metrics["starts"]

    def _busy_ticks(self, starts: list[Row]) -> int:
        """Count consecutive ticks with a due message or a pending retry, up to the horizon."""
        due_ticks = {start.due_tick for start in starts}
        num_ticks = max(
            (start.due_tick for start in starts if start.due_try > 1), default=0
        )
        while num_ticks in due_ticks:
            num_ticks += 1
        return min(num_ticks, self._horizon())

    def _timetable(
        self, starts: list[Row], times: list[datetime], outages: list[str | None]
    ) -> Iterator[tuple]:
        """Yield the exponential backoff schedule within `times` for each of `starts`.

        A schedule ends with the first attempt outside a recorded outage, or at `max_tries`.
        """
        for start in starts:
            (tick, attempt), released_at, is_last = (
                start,
                [],
                start.due_tick >= len(times),
            )
            while not is_last:
                next_tick = tick + 2 ** (attempt - 1)
                is_last = (
                    not outages[tick]
                    or attempt >= self.max_tries
                    or next_tick >= len(times)
                )
                yield *start, attempt, times[tick], released_at, outages[tick], is_last
                tick, attempt, released_at = (
                    next_tick,
                    attempt + 1,
                    [times[tick], *released_at],
                )

    def _with_retries(self, items: DataFrame) -> DataFrame:
        """Return ordered attempts with retry times, dropping any after a terminal outcome."""
        try_number = F.col("try_number")
        backoff = F.make_dt_interval(secs=self.retry_seconds * F.pow(2, try_number - 1))
        should_retry = F.col("outage") & (try_number < self.max_tries)
        outage_status = F.when(should_retry, "retry_scheduled").otherwise("failed")
        attempts = items.drop("embedding").withColumns(
            {
                "retry_at": F.when(should_retry, F.col("tried_at") + backoff),
                "task_status": F.coalesce("task_status", outage_status),
                "settled_by": F.min(F.when(~should_retry, try_number)).over(
                    Window.partitionBy("entry")
                ),
            }
        )
        attempts = attempts.where("settled_by IS NULL OR try_number <= settled_by")
        return with_row_number(attempts.orderBy("turn"), "item")


def _outages_at(tables: Snapshot, times: list[datetime]) -> list[str | None]:
    """Return the error of the first recorded outage active at each timestamp, or None."""
    tick_times = create_local_dataframe(
        tables.warehouse.spark, enumerate(times), columns(tick=INT, moment=TIME)
    )
    is_active = F.expr("started_at <= moment AND moment < ended_at")
    active_outages = tables.read(OUTAGES).join(F.broadcast(tick_times), is_active)
    errors = (
        active_outages.groupBy("tick").agg(F.min_by("error", "outage_id")).collect()
    )
    errors = {tick: error or "the model service is down" for tick, error in errors}
    return [errors.get(tick) for tick in range(len(times))]


def stream_embed_with_retries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = EXAMPLE,
    *,
    feed: FeedConfig = UNTIL_CAUGHT_UP,
    max_tries: int = 6,
    retry_seconds: float = 300,
) -> DataFrame:
    """Embed queued documents, retrying on model service outages. Returns one row per attempt.

    A message that hits an outage is released and republished with exponential backoff, and fails
    after `max_tries` attempts. An outage is an unresponsive service or a time window recorded in
    `model_outages`. Invalid payloads and invalid responses fail immediately.

    One stream ingests the queue into `embedding_inbox`. A delay can expire while no new messages
    arrive, so a second, time-triggered stream processes due messages. With a bounded feed, the job
    stops once no retries are pending, leaving messages that are not yet due in the inbox. Setting
    `settings.now` runs a replay: the clock starts at that time and advances by `retry_seconds`
    per tick.
    """
    warehouse = Warehouse(spark, source, target)
    fill_inbox = partial(_fill_inbox, settings=settings)
    inbox_writer = batch_writer(
        warehouse,
        "inbox",
        read_table_stream(warehouse, MESSAGES, feed),
        fill_inbox,
        feed,
    )

    finished = Event() if feed.every_seconds is None else None
    worker = _RetryingWorker(settings, max_tries, retry_seconds, finished)
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    trigger_seconds = feed.every_seconds or (
        0 if settings.now else retry_seconds / _TICKS_PER_DELAY
    )
    retry_writer = batch_writer(
        warehouse,
        "retries",
        ticks,
        worker,
        replace(feed, every_seconds=trigger_seconds),
    )
    if finished:
        run_streams(spark, inbox_writer)
        run_until(spark, retry_writer, finished)
    else:
        run_streams(spark, inbox_writer, retry_writer)
    return warehouse.snapshot().read(EMBEDDING_ATTEMPTS)
