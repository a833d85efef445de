"""Report rejected search requests with actionable error messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docvec.functions.filters import filter_validation_error
from docvec.functions.text import exact_text_hash
from docvec.functions.vectors import vector_status
from docvec.operators.embedders import Embedder
from docvec.operators.joins import lookup_join
from docvec.operators.ordering import max_before, with_running_aggregates
from docvec.sources.scratch import materialize


def get_rejected_text_queries(
    requests: DataFrame, outages: DataFrame, embedder: Embedder, size: int | None
) -> DataFrame:
    """Return `request_id` and reason for text queries that hit an outage or lack a valid vector."""
    texts = (
        requests.selectExpr("query_text AS text").where("text IS NOT NULL").distinct()
    )
    responses = embedder.with_replies(
        texts.withColumn("query", exact_text_hash("text")), "query"
    )
    validated = materialize(
        responses.select(
            "query", "failure", "outage", *_vector_validation_columns("reply", size)
        )
    )
    keyed_requests = requests.select(
        "request_id", "requested_at", exact_text_hash("query_text").alias("query")
    )
    joined = lookup_join(
        _with_outage(keyed_requests.distinct(), outages),
        validated,
        "query",
        row_id="request_id",
    )
    is_outage = "outage OR requested_at < down.ended_at"
    outage_error = "if(outage, failure, nullif(down.error, ''))"
    detail = f"if({is_outage}, concat_ws(': ', 'the model service was down', {outage_error}), failure)"
    reason = f"if({is_outage}, 'outage', coalesce(verdict, 'no_vector'))"
    return _format_rejections(joined, F.expr(reason), F.expr(detail), size)


def get_rejected_vector_queries(queries: DataFrame, size: int | None) -> DataFrame:
    """Return `request_id` and reason for saved searches with an invalid vector or filter."""
    filter_error = filter_validation_error(F.col("where_json"), size).alias("problem")
    request_id = F.col("query_id").alias("request_id")
    validated = queries.select(
        request_id, filter_error, *_vector_validation_columns("embedding", size)
    )
    reason = "if(verdict = 'ok' AND problem IS NOT NULL, 'invalid_filter', verdict)"
    return _format_rejections(
        validated, F.expr(reason), F.expr("if(verdict = 'ok', problem, NULL)"), size
    )


def _vector_validation_columns(vector_col: str, size: int | None) -> list[Column]:
    return [
        vector_status(F.col(vector_col), size).alias("verdict"),
        F.array_size(vector_col).alias("size"),
    ]


def _with_outage(requests: DataFrame, outages: DataFrame) -> DataFrame:
    """Add `down`, the latest-ending outage started by the request time, without a range join."""
    outage_starts = outages.selectExpr(
        "started_at AS requested_at", "struct(ended_at, error) AS period"
    )
    events = requests.unionByName(outage_starts, allowMissingColumns=True)
    order = ["requested_at", "request_id"]
    return with_running_aggregates(
        events, [], order, down=max_before(F.col("period"))
    ).where("period IS NULL")


def _format_rejections(
    rows: DataFrame, reason: Column, detail: Column, size: int | None
) -> DataFrame:
    default_detail = f"""CASE reason WHEN 'null_element' THEN 'the vector has a null element'
        WHEN 'wrong_size' THEN concat('the vector has ', size, ' elements, not {size or "some"}')
        ELSE 'there is no vector' END"""
    rejected = rows.withColumns({"reason": reason, "detail": detail}).where(
        "reason != 'ok'"
    )
    return rejected.selectExpr(
        "request_id",
        "reason",
        "if(reason = 'wrong_size', size, NULL) AS size",
        f"coalesce(detail, {default_detail}) AS detail",
    )
