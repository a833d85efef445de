"""Apply logs of get, insert, update and delete requests to the document store.

The result matches sequential execution, without replaying a document's requests in a single task.
A document's state depends only on the last delete, the first insert after it, and the last update
of each field. All three are plain aggregates. They are persisted as the document's *history*, so
later batches can apply late-arriving requests in the correct order.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.functions.ids import from_hex, to_hex
from docvec.functions.times import parse_iso
from docvec.functions.vectors import is_valid
from docvec.operators.joins import lookup_join
from docvec.operators.ordering import max_before, with_running_aggregates
from docvec.operators.views import selected_columns
from docvec.sources.scratch import materialize, materialize_measured
from docvec.sources.tables import DELETED

FIELDS = ("text", "created", "embedding", "flux_task_id")
OPS = ("get", "insert", "update", "delete")


def _has_field(field: str) -> Column:
    return F.expr(f"array_contains(field_names, '{field}') IS TRUE")


def _has_any_field() -> Column:
    return F.arrays_overlap("field_names", F.lit(list(FIELDS))).eqNullSafe(True)


def _request_sort_key() -> Column:
    return F.expr("struct(requested_at, request_id)")


def validate_requests(requests: DataFrame, embedding_size: int | None) -> DataFrame:
    """Add a binary `id`, convert `created` to UTC and record any validation error in `problem`."""
    parsed_df = requests.withColumns(
        {"id": from_hex(F.col("doc_id")), "created": parse_iso(F.col("created"))}
    )
    vector, op = F.col("embedding"), F.col("op")
    is_invalid_vector = vector.isNotNull() & ~is_valid(vector, embedding_size)
    validation_error = (
        F.when(F.isnull("id"), "malformed_id")
        .when(~op.isin(*OPS), "unknown_op")
        .when(op.isin("get", "delete"), None)
        .when(_has_field("text") & F.isnull("text"), "null_text")
        .when(_has_field("created") & F.isnull("created"), "bad_created")
        .when(_has_field("embedding") & is_invalid_vector, "bad_embedding")
    )
    return parsed_df.withColumn("problem", validation_error)


def filter_valid_requests(requests: DataFrame, *ops: str) -> DataFrame:
    """Return the requests for the given operations that passed validation."""
    return requests.where(F.col("op").isin(*ops) & F.isnull("problem"))


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that failed validation, with the reason."""
    rejected_df = requests.where("problem IS NOT NULL")
    return rejected_df.selectExpr(
        "request_id", "op", "doc_id", "problem AS reason"
    ).distinct()


def _first_insert() -> Column:
    """Aggregate to the earliest insert's sort key (`turn`) and fields, defaulting missing ones."""
    defaults = {"text": F.lit(""), "created": F.col("requested_at")}
    values = [
        F.when(_has_field(f), F.col(f)).otherwise(defaults.get(f)).alias(f)
        for f in FIELDS
    ]
    sort_key = F.when(F.col("op") == "insert", _request_sort_key())
    return F.min_by(F.struct(sort_key.alias("turn"), *values), sort_key).alias(
        "inserted"
    )


def _last_updates() -> list[Column]:
    """Build `new_<field>` aggregates with the sort key and value of each field's last update."""

    def get_last_update(field: str) -> Column:
        sort_key = F.when(
            (F.col("op") == "update") & _has_field(field), _request_sort_key()
        )
        return F.max_by(F.struct(sort_key.alias("turn"), field), sort_key).alias(
            f"new_{field}"
        )

    return [get_last_update(field) for field in FIELDS]


class MutationHistory(NamedTuple):
    """State persisted from earlier request batches.

    Attributes:
        history: One row per targeted document, as returned by `MutationEffects.history`.
        inserts: Earlier inserts. An ignored one can still apply if a late delete precedes it.
    """

    history: DataFrame
    inserts: DataFrame


class MutationEffects(NamedTuple):
    """The net effect of a batch of requests.

    Attributes:
        named: One materialized row per document targeted by the batch, with its new values.
        inserts: The batch's inserts that are not followed by a known delete.
    """

    named: DataFrame
    inserts: DataFrame

    def changes(self) -> DataFrame:
        """Return the rows to merge into the store, with a deletion flag."""
        affected_df = self.named.where(f"stored IS NOT NULL OR NOT {DELETED}")
        return affected_df.select("id", *FIELDS, DELETED)

    def history(self) -> DataFrame:
        """Return whether each `id` `existed` initially and the sort keys of its relevant writes."""
        sort_key_columns = "deleted_at", "inserted_at", "last_insert_at"
        return self.named.select(
            "id", "existed", *sort_key_columns, *[f"new_{field}" for field in FIELDS]
        )


def compute_effects(
    requests: DataFrame,
    documents: DataFrame,
    prior_state: MutationHistory | None = None,
) -> MutationEffects:
    """Compute the effects of validated requests as if all requests so far had run in order.

    A field is written only if the request that determines its value is in this batch, which
    preserves intervening writes by other jobs. If another job has inserted or deleted the document
    itself, its history is reset.
    """
    writes = filter_valid_requests(requests, "insert", "update", "delete")
    latest_writes = writes.groupBy("id").agg(
        F.max(F.when(F.col("op") == "delete", _request_sort_key())).alias("deleted_at"),
        F.max(F.when(F.col("op") == "insert", _request_sort_key())).alias(
            "last_insert_at"
        ),
        *_last_updates(),
    )
    stored = documents.select("id", F.struct(*FIELDS).alias("stored"))
    state_df = _with_history(
        lookup_join(latest_writes, stored, "id", costly=True), prior_state
    )
    deletes, reopened_count = latest_writes, 0
    if prior_state is not None:
        state_df, metrics = materialize_measured(
            state_df, reopened=F.count_if("reopened")
        )
        deletes = state_df
        reopened_count = metrics["reopened"]

    def filter_after_last_delete(
        inserts: DataFrame, last_deletes: DataFrame
    ) -> DataFrame:
        joined_df = lookup_join(
            inserts,
            last_deletes.select("id", "deleted_at"),
            "id",
            "inner",
            row_id="request_id",
        )
        remaining_inserts = joined_df.where(
            F.isnull("deleted_at") | (_request_sort_key() > F.col("deleted_at"))
        )
        return remaining_inserts.drop("deleted_at")

    unique_inserts = filter_valid_requests(requests, "insert").dropDuplicates(
        ["request_id"]
    )
    candidate_inserts = inserts = filter_after_last_delete(unique_inserts, deletes)
    if reopened_count:
        candidate_inserts = inserts.unionByName(
            filter_after_last_delete(prior_state.inserts, state_df.where("reopened"))
        )
    joined_df = state_df.join(
        candidate_inserts.groupBy("id").agg(_first_insert()), "id", "left"
    )
    return MutationEffects(materialize(_with_new_values(joined_df)), inserts)


def _with_history(
    state_df: DataFrame, prior_state: MutationHistory | None
) -> DataFrame:
    """Merge the batch's latest writes with the prior history, which is kept in the `old` struct.

    A document is `reopened` if a late-arriving delete lets a previously ignored insert apply.
    """
    merge_columns = [
        "deleted_at",
        "last_insert_at",
        *[f"new_{field}" for field in FIELDS],
    ]
    if prior_state is None:
        history_struct = F.expr(
            f"struct(true AS existed, deleted_at AS inserted_at, {', '.join(merge_columns)})"
        )
        state_df = state_df.withColumn("old", F.when(F.lit(False), history_struct))
    else:
        was_present = (
            "old.existed AND old.deleted_at IS NULL OR old.inserted_at IS NOT NULL"
        )
        history = prior_state.history.selectExpr("id", "struct(*) AS old")
        state_df = lookup_join(state_df, history, "id", costly=True).withColumn(
            "old", F.expr(f"if(({was_present}) = isnotnull(stored), old, NULL)")
        )
    return state_df.withColumns(
        {name: F.greatest(name, f"old.{name}") for name in merge_columns}
    ).selectExpr(
        "*",
        "coalesce(old.existed, stored IS NOT NULL) AS existed",
        "if(old.inserted_at < deleted_at, NULL, old.inserted_at) AS standing_insert",
        "standing_insert IS NULL AND deleted_at < old.last_insert_at AS reopened",
    )


def _with_new_values(state_df: DataFrame) -> DataFrame:
    """Apply updates to the original document if it `survives`, otherwise to its first insert."""
    resolved_df = state_df.selectExpr(
        "*",
        "existed AND deleted_at IS NULL AS survives",
        "if(survives, NULL, least(inserted.turn, standing_insert)) AS inserted_at",
    ).selectExpr(
        "*", "NOT survives AND NOT inserted_at <=> old.inserted_at AS replaced"
    )
    update_flags = [
        f"""(new_{f} IS NOT NULL AND (survives OR new_{f}.turn > inserted_at)
            AND (replaced OR NOT new_{f}.turn <=> old.new_{f}.turn)) IS TRUE AS updates_{f}"""
        for f in FIELDS
    ]
    values = [
        f"if(updates_{f}, new_{f}.{f}, if(replaced, inserted.{f}, stored.{f})) AS {f}"
        for f in FIELDS
    ]
    deleted_flag = f"NOT survives AND inserted_at IS NULL AS {DELETED}"
    return resolved_df.selectExpr("*", *update_flags).selectExpr(
        "* EXCEPT (old)", *values, deleted_flag
    )


def find_stale_vectors(requests: DataFrame, effects: MutationEffects) -> DataFrame:
    """Return the `id` and `embedded_text` of documents whose text no longer matches their vector.

    A vector corresponds to the document's text at the time the vector was set. If this batch sets
    no vector, it corresponds to the text it was stored with.
    """
    embedded_df = effects.named.where(
        f"embedding IS NOT NULL AND NOT {DELETED}"
    ).selectExpr(
        "id",
        "text",
        "if(replaced, inserted.text, stored.text) AS first_text",
        "if(survives, NULL, inserted_at) AS begun_at",
        "if(updates_embedding, new_embedding.turn, NULL) AS embedded_at",
    )
    text_updates = filter_valid_requests(requests, "update").where(_has_field("text"))
    text_updates = text_updates.select(
        "id", "request_id", "text", _request_sort_key().alias("turn")
    )
    intervals = embedded_df.select("id", "begun_at", "embedded_at")
    text_at_embedding = (
        lookup_join(text_updates, intervals, "id", "inner", row_id="request_id")
        .where("turn <= embedded_at AND (begun_at IS NULL OR turn > begun_at)")
        .groupBy("id")
        .agg(F.max_by("text", "turn").alias("edited_text"))
    )
    return (
        embedded_df.join(text_at_embedding, "id", "left")
        .withColumn("embedded_text", F.coalesce("edited_text", "first_text"))
        .where("text != embedded_text")
        .select("id", "embedded_text")
    )


def get_inserted_documents(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return documents added by applying only the inserts, with the first insert's `request_id`."""
    first_inserts = (
        filter_valid_requests(requests, "insert").groupBy("id").agg(_first_insert())
    )
    new_documents = lookup_join(
        first_inserts, documents.select("id"), "id", "left_anti"
    )
    return new_documents.select(
        "id", "inserted.turn.request_id", *[f"inserted.{f}" for f in FIELDS]
    )


def get_updated_documents(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return stored documents changed by applying only the updates, with a count of `patches`."""
    updates = (
        filter_valid_requests(requests, "update")
        .where(_has_any_field())
        .dropDuplicates(["request_id"])
    )
    patches = updates.groupBy("id").agg(F.count("*").alias("patches"), *_last_updates())
    values = [f"if(new_{f} IS NULL, {f}, new_{f}.{f}) AS {f}" for f in FIELDS]
    return lookup_join(patches, documents, "id", "inner").selectExpr(
        "id", *values, "patches"
    )


def get_deleted_documents(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return stored ids removed by applying only the deletes, flagged as deleted."""
    requested_ids = filter_valid_requests(requests, "delete").select("id").distinct()
    return lookup_join(
        requested_ids, documents.select("id"), "id", "left_semi"
    ).withColumn(DELETED, F.lit(True))


def _with_stored_flag(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Deduplicate validated requests, drop their field values and flag ids that are `stored`."""
    unique_requests = requests.select(
        "request_id",
        "requested_at",
        "op",
        "id",
        "problem",
        _has_any_field().alias("gives_any"),
    ).distinct()
    return lookup_join(
        unique_requests,
        documents.selectExpr("id", "true AS stored"),
        "id",
        row_id="request_id",
    )


def _classify_outcomes(requests: DataFrame, exists_expr: str) -> DataFrame:
    """Classify each request's outcome, given a SQL expression for whether its document exists."""
    outcome = f"""CASE
        WHEN problem IN ('malformed_id', 'unknown_op') THEN 'invalid'
        WHEN op != 'insert' AND ({exists_expr}) IS NOT TRUE THEN 'not_found'
        WHEN problem IS NOT NULL THEN 'invalid'
        WHEN op = 'insert' THEN if({exists_expr}, 'exists', 'inserted')
        WHEN op = 'get' THEN 'found'
        WHEN op = 'update' AND NOT gives_any THEN 'no_op'
        ELSE 'applied'
    END AS outcome"""
    return requests.select(
        "request_id", "op", to_hex("id").alias("id"), F.expr(outcome)
    )


def get_sequential_outcomes(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each validated request's outcome when the whole log is applied in order.

    A document exists after any valid insert and is absent after any delete, so each request only
    depends on the most recent preceding insert or delete.
    """
    presence = F.expr("""if(problem IS NULL AND op IN ('insert', 'delete'),
              struct(requested_at, request_id, op = 'insert' AS present), NULL)""")
    order_by = ["requested_at", "request_id"]
    request_states = with_running_aggregates(
        _with_stored_flag(requests, documents),
        ["id"],
        order_by,
        last=max_before(presence),
    )
    return _classify_outcomes(request_states, "coalesce(last.present, stored)")


def get_snapshot_outcomes(
    requests: DataFrame, documents: DataFrame, op: str
) -> DataFrame:
    """Return the outcome of each `op` request (update or delete) against the pre-batch snapshot."""
    return _classify_outcomes(
        _with_stored_flag(requests.where(F.col("op") == op), documents), "stored"
    )


def get_insert_outcomes(
    requests: DataFrame, inserted_documents: DataFrame
) -> DataFrame:
    """Return each insert's outcome, given the documents that were added."""
    inserts = (
        requests.where("op = 'insert'")
        .select("request_id", "op", "id", "problem")
        .distinct()
    )
    applied_inserts = inserted_documents.selectExpr("request_id", "true AS won")
    inserts = inserts.join(applied_inserts, "request_id", "left").withColumn(
        "gives_any", F.lit(True)
    )
    return _classify_outcomes(inserts, "won IS NULL")


def fetch_requested_documents(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Look up the document for each get request and return the requested columns."""
    get_requests = (
        requests.where("op = 'get'")
        .select("request_id", from_hex(F.col("doc_id")).alias("id"), "field_names")
        .distinct()
    )
    outcome = "CASE WHEN id IS NULL THEN 'invalid' WHEN stored THEN 'found' ELSE 'not_found' END"
    return (
        lookup_join(
            get_requests,
            documents.withColumn("stored", F.lit(True)),
            "id",
            row_id="request_id",
        )
        .withColumns({"outcome": F.expr(outcome), "id": F.expr("if(stored, id, NULL)")})
        .select("request_id", "outcome", *selected_columns("field_names"))
    )
