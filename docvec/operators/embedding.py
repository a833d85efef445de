"""Compute document embeddings. Failures to embed a text are recorded per row, never raised."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.functions.ids import from_hex
from docvec.functions.payloads import with_payload_fields
from docvec.functions.vectors import is_finite_nonzero, is_valid, vector_status
from docvec.operators.embedders import Embedder
from docvec.operators.joins import lookup_join
from docvec.operators.messages import field, message_sort_key
from docvec.operators.ordering import with_row_number
from docvec.settings import Settings
from docvec.sources.scratch import materialize


def embed(
    df: DataFrame, embedder: Embedder, size: int | None, row_id: str
) -> DataFrame:
    """Set `embedding` to the vector for each row's `text`, or null if no valid one is returned.

    Also adds the validation status as `verdict`, and the embedder's `failure` and `outage`.
    """
    responses = embedder.with_replies(df.drop("embedding"), row_id)
    return (
        responses.withColumn("verdict", vector_status(F.col("reply"), size))
        .withColumn("embedding", F.expr("if(verdict = 'ok', reply, NULL)"))
        .drop("reply")
    )


def filter_pending(documents: DataFrame) -> DataFrame:
    """Return the documents that have no embedding, regardless of their linked task."""
    return documents.where("embedding IS NULL")


def embed_pending(
    documents: DataFrame, embedder: Embedder, size: int | None
) -> DataFrame:
    """Try to embed each pending document once, adding `outcome`, `error` and `outage`.

    The outcome is `embedded`, `no_vector`, or `discarded` if the returned vector is malformed.
    """
    return materialize(
        embed(filter_pending(documents), embedder, size, "id").selectExpr(
            "* EXCEPT (verdict, failure)",
            """CASE verdict WHEN 'ok' THEN 'embedded' WHEN 'no_vector' THEN 'no_vector'
               ELSE 'discarded' END AS outcome""",
            "coalesce(failure, nullif(verdict, 'ok')) AS error",
        )
    )


def reembed_invalid(
    documents: DataFrame, embedder: Embedder, size: int | None
) -> DataFrame:
    """Re-embed the documents whose stored vector is invalid; `embedding` is null on failure."""
    vector = F.col("embedding")
    invalid = documents.where(vector.isNotNull() & ~is_valid(vector, size))
    with_old_size = invalid.withColumn("old_size", F.size(vector))
    return materialize(embed(with_old_size, embedder, size, "id"))


def count_vectors_by_status(documents: DataFrame, size: int | None) -> DataFrame:
    """Return a single row counting the stored vectors by validation status."""
    vector = F.col("embedding")
    statuses = documents.select(
        vector_status(vector, size).alias("verdict"),
        is_finite_nonzero(vector).alias("scorable"),
    )
    return statuses.selectExpr(
        "count(*) AS n_documents",
        "count_if(verdict = 'no_vector') AS n_null",
        "count_if(verdict = 'wrong_size') AS n_wrong_size",
        "count_if(verdict = 'null_element') AS n_null_element",
        "count_if(verdict = 'ok') AS n_ok",
        "count_if(verdict = 'ok' AND NOT scorable) AS n_unscorable",
    )


def embedding_messages(messages: DataFrame, settings: Settings) -> DataFrame:
    """Return the messages that request an embedding."""
    return messages.where(F.col("envelope.hook") == settings.embed_hook)


def messages_to_work_items(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert messages to items for `process_work_items`, with `turn` giving the queue order."""
    sort_key = message_sort_key().alias("turn")
    return messages.select(
        "message_id",
        field("task_id"),
        "envelope.payload_ref",
        sort_key,
        *passthrough_cols,
    )


def tasks_to_work_items(tasks: DataFrame, settings: Settings) -> DataFrame:
    """Convert embedding tasks to items for `process_work_items`.

    `turn` orders them oldest first, and `message_id` is the task's first message.
    """
    return tasks.where(F.col("hook") == settings.embed_hook).selectExpr(
        "id AS task_id",
        "queue_ref AS message_id",
        "payload_ref",
        "status",
        "attempts",
        "struct(created_at, id) AS turn",
    )


class WorkResult(NamedTuple):
    """The result of `process_work_items`.

    Attributes:
        items: The work items with `item` (a 1-based row number), the stored document's `id`,
            `outcome`, `task_status`, `error`, an `outage` flag, and the `embedding` if this item
            produced it. After an outage `task_status` is null, so the task stays unfinished.
        documents: The newly embedded documents.
    """

    items: DataFrame
    documents: DataFrame


def process_work_items(
    items: DataFrame, documents: DataFrame, embedder: Embedder, settings: Settings
) -> WorkResult:
    """Embed each referenced document once, however many work items reference it.

    Items are messages or tasks: rows with a `payload_ref` and a unique sort key, `turn`.
    A document's first item is reported as `embedded`, and later ones as `already_present`.

    An optional `down` column holds the error of an outage known to be ongoing when the item is
    processed. Such an item skips the embedder, and sees a new vector only if an earlier item
    produced it.
    """
    outage_error = "down" if "down" in items.columns else "NULL"
    rejection_reason = (
        F.when(F.expr("(repository != '' AND ref_id != '') IS NOT TRUE"), "bad_payload")
        .when(F.col("repository") != settings.repository, "unknown_repository")
        .alias("refusal")
    )
    passthrough_cols = [name for name in items.columns if name != "payload_ref"]
    document_id = F.when(
        F.col("repository") == settings.repository, from_hex(F.col("ref_id"))
    )
    parsed = with_payload_fields(items, F.col("payload_ref"))
    numbered_items = with_row_number(
        parsed.select(*passthrough_cols, rejection_reason, document_id.alias("id")),
        "item",
    )

    first_turn = F.expr(f"min(if({outage_error} IS NULL, turn, NULL)) AS first_turn")
    first_requests = (
        numbered_items.where("id IS NOT NULL").groupBy("id").agg(first_turn)
    )
    stored = documents.selectExpr(
        "* EXCEPT (text, embedding)",
        "embedding IS NOT NULL AS had_vector",
        "if(embedding IS NULL, text, NULL) AS text",
    )
    matched = lookup_join(first_requests, stored, "id", "inner")
    matched = matched.withColumn("text", F.expr("if(first_turn IS NULL, NULL, text)"))
    embed_results = materialize(embed(matched, embedder, settings.embedding_size, "id"))

    result_cols = "embedding", "verdict", "failure", "outage"
    attempts = embed_results.select("id", "first_turn", "had_vector", *result_cols)
    outcome = f"""CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN had_vector IS NULL THEN 'not_found'
        WHEN had_vector OR (embedding IS NOT NULL AND turn > first_turn) THEN 'already_present'
        WHEN embedding IS NULL OR {outage_error} IS NOT NULL THEN 'no_vector'
        ELSE 'embedded'
    END"""
    is_outage = f"{outage_error} IS NOT NULL OR outage IS TRUE"
    cause = f"coalesce({outage_error}, failure, nullif(verdict, outcome))"
    processed_items = (
        lookup_join(numbered_items, attempts, "id", row_id="item")
        .withColumn("outcome", F.expr(outcome))
        .withColumn("outage", F.expr(f"outcome = 'no_vector' AND ({is_outage})"))
        .withColumn("cause", F.expr(f"if(outcome = 'no_vector', {cause}, NULL)"))
        .withColumn("succeeded", F.expr("outcome IN ('embedded', 'already_present')"))
        .selectExpr(
            *passthrough_cols,
            "item",
            "if(had_vector IS NULL, NULL, id) AS id",
            "outcome",
            "if(succeeded, 'completed', if(outage, NULL, 'failed')) AS task_status",
            "if(succeeded, NULL, concat_ws(': ', outcome, cause)) AS error",
            "outage",
            "if(outcome = 'embedded', embedding, NULL) AS embedding",
        )
    )
    return WorkResult(
        processed_items,
        embed_results.where("embedding IS NOT NULL").select(*documents.columns),
    )
