"""Content id operations: ingestion, duplicate checks, deduplication, audits and key rotation.

Texts pass through Python once, for hashing. Partial aggregation then reduces duplicates before
the shuffle, so frequently repeated boilerplate costs no more than any other text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.functions.ids import to_hex
from docvec.functions.text import content_id, exact_text_hash
from docvec.functions.vectors import is_valid
from docvec.operators.joins import lookup_join
from docvec.sources.scratch import materialize
from docvec.sources.sizes import ensure_parallelism


def with_content_id(df: DataFrame, key: bytes, output_col: str = "id") -> DataFrame:
    """Add the content id of each row's `text`; null for null text."""
    return ensure_parallelism(df).withColumn(output_col, content_id("text", key))


def submitted_ids(submissions: DataFrame, key: bytes) -> DataFrame:
    """Replace each submission's text with its content `id`."""
    return with_content_id(submissions, key).drop("text")


def get_first_submissions(
    hashed_submissions: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the earliest submission per content id: `id, submission_id, is_new, created`.

    `created` is the creation time of the existing or new document with that id.
    """
    earliest = F.min(F.struct("received_at", "submission_id"))
    first_submissions = hashed_submissions.groupBy("id").agg(earliest.alias("first"))
    stored = documents.selectExpr("id", "created AS stored_at")
    return lookup_join(first_submissions, stored, "id", costly=True).selectExpr(
        "id",
        "first.submission_id",
        "id IS NOT NULL AND stored_at IS NULL AS is_new",
        "coalesce(stored_at, first.received_at) AS created",
    )


def with_submitted_text(
    first_submissions: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Join the text back onto `first_submissions`. No other ingestion step shuffles text.

    The log is filtered before the deduplication shuffle, so only texts that will be stored are
    shuffled.
    """
    texts = submissions.select("submission_id", "text")
    return lookup_join(
        first_submissions, texts, "submission_id", "inner"
    ).dropDuplicates(["submission_id"])


def build_receipts(
    hashed_submissions: DataFrame, first_submissions: DataFrame
) -> DataFrame:
    """Return each submission's `track_id` and outcome: `stored`, `duplicate` or `invalid`."""
    submissions = hashed_submissions.select("submission_id", "id").distinct()
    stored = first_submissions.selectExpr(
        "id", "created", "if(is_new, submission_id, NULL) AS stored_by"
    )
    outcome = (
        F.when(F.col("id").isNull(), "invalid")
        .when(F.col("stored_by") == F.col("submission_id"), "stored")
        .otherwise("duplicate")
    )
    return lookup_join(submissions, stored, "id", row_id="submission_id").select(
        "submission_id",
        to_hex("id").alias("track_id"),
        outcome.alias("outcome"),
        "created",
    )


def flag_duplicates(
    submissions: DataFrame, documents: DataFrame, key: bytes
) -> DataFrame:
    """Return each submission's content id and whether it already exists in the store."""
    ids = with_content_id(submissions, key).select("submission_id", "id").distinct()
    stored = documents.selectExpr("id", "true AS stored")
    return lookup_join(ids, stored, "id", row_id="submission_id", costly=True).select(
        "submission_id",
        to_hex("id").alias("id"),
        F.col("stored").isNotNull().alias("duplicated"),
    )


def _with_first_text(contents: DataFrame, corpus: DataFrame) -> DataFrame:
    texts = corpus.selectExpr("doc_id AS first_doc_id", "text")
    return lookup_join(contents, texts, "first_doc_id", "inner", costly=True)


def deduplicate_contents(corpus: DataFrame, key: bytes) -> DataFrame:
    """Return one row per content id: `id, first_doc_id, text, copies, spellings`.

    The aggregation runs on hashes; only the retained text is joined back.
    """
    contents = (
        with_content_id(corpus.where("text IS NOT NULL"), key)
        .groupBy("id")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.count("*").alias("copies"),
            F.count_distinct(exact_text_hash("text")).alias("spellings"),
        )
    )
    deduplicated_df = _with_first_text(contents, corpus)
    return deduplicated_df.select("id", "first_doc_id", "text", "copies", "spellings")


def contents_with_vectors(
    corpus: DataFrame, vectors: DataFrame, key: bytes, embedding_size: int | None
) -> DataFrame:
    """Deduplicate by content id, keeping the first text and the first valid vector of each."""
    ids = with_content_id(corpus.where("text IS NOT NULL"), key).drop("text")
    valid_vectors = vectors.where(is_valid(F.col("embedding"), embedding_size))
    contents = (
        ids.join(valid_vectors, F.col("doc_id") == F.col("vec_id"), "left")
        .groupBy("id")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.min_by("embedding", "vec_id").alias("embedding"),
            F.min("vec_id").alias("vector_doc_id"),
        )
    )
    deduplicated_df = _with_first_text(contents, corpus)
    return deduplicated_df.select(
        "id", "first_doc_id", "text", "embedding", "vector_doc_id"
    )


def find_mismatched_ids(documents: DataFrame, key: bytes) -> DataFrame:
    """Find documents not stored under their content id, with id conflicts and duplicate counts."""
    ids = materialize(
        with_content_id(documents.select("id", "text"), key, "expected_id").drop("text")
    )
    expected_ids = ids.selectExpr(
        "expected_id", "1 AS copies", "id != expected_id AS wanted"
    )
    stored_ids = ids.selectExpr("id AS expected_id", "0 AS copies", "false AS wanted")
    id_usage = (
        expected_ids.union(stored_ids)
        .groupBy("expected_id")
        .agg(
            F.bool_or(F.col("copies") == 0).alias("expected_id_taken"),
            F.sum("copies").alias("same_content"),
            F.bool_or("wanted").alias("wanted"),
        )
        .where("wanted")
    )
    return lookup_join(
        ids.where("id != expected_id"), id_usage, "expected_id", row_id="id"
    ).select(
        to_hex("id").alias("id"),
        to_hex("expected_id").alias("expected_id"),
        "expected_id_taken",
        "same_content",
    )


def build_id_map(documents: DataFrame, new_key: bytes) -> DataFrame:
    """Return `old_id, new_id, kept, vector_from` per document. The oldest per new id is kept."""
    ids = materialize(
        with_content_id(documents, new_key, "new_id").selectExpr(
            "id AS old_id", "new_id", "created", "embedding IS NOT NULL AS has_vector"
        )
    )
    sort_key = F.struct("created", "old_id")
    contents = ids.groupBy("new_id").agg(
        F.min(sort_key)["old_id"].alias("kept_id"),
        F.min(F.when(F.col("has_vector"), sort_key))["old_id"].alias("vector_from"),
    )
    return lookup_join(ids, contents, "new_id", row_id="old_id").selectExpr(
        "old_id", "new_id", "old_id = kept_id AS kept", "vector_from"
    )


def rekeyed(documents: DataFrame, id_map: DataFrame) -> DataFrame:
    """Return retained documents under their new ids, filling missing vectors from duplicates."""
    retained_ids = id_map.where("kept")
    vectors = documents.selectExpr("id AS vector_from", "embedding AS borrowed")
    fallback_vectors = lookup_join(
        retained_ids.where("vector_from != old_id"), vectors, "vector_from"
    )
    return (
        documents.withColumnRenamed("id", "old_id")
        .join(retained_ids.select("old_id", "new_id"), "old_id")
        .join(fallback_vectors.select("old_id", "borrowed"), "old_id", "left")
        .selectExpr(
            "new_id AS id",
            "text",
            "created",
            "coalesce(embedding, borrowed) AS embedding",
            "flux_task_id",
        )
    )
