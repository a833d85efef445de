"""Queries that run each corpus operator on a full table and omit the large text columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docvec.llm import recipe
from docvec.llm.chat import TaggedTemplate
from docvec.llm.chat_audit import formatted_digests
from docvec.llm.exact_dedup import mark_exact_duplicates
from docvec.llm.frames import materialize_to_scratch, text_or_empty
from docvec.llm.jaccard_join import similarity_components
from docvec.llm.mixing import mix_sources
from docvec.llm.neighbours import nearest_by_inner_product
from docvec.llm.packing import pack_documents
from docvec.llm.quality import co_train
from docvec.llm.sharding import assign_hilbert_shards
from docvec.llm.substring_dedup import remove_repeats
from docvec.llm.url_filter import apply_url_rules
from docvec.sources.literals import create_local_dataframe
from docvec.sources.sizes import ensure_parallelism
from docvec.sources.tables import STRING, columns


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from the source directory."""
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at Jaccard 0.75."""
    return similarity_components(
        ensure_parallelism(read_table(spark, source, "documents"))
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's score per co-trained view, its combined score and a `kept` flag."""
    docs = ensure_parallelism(read_table(spark, source, "documents"))
    scored = co_train(docs, read_table(spark, source, "labels")).score(docs)
    return scored.selectExpr(
        "doc_id",
        "content_score",
        "metadata_score",
        "quality_score",
        "quality_score >= 0.5 AS kept",
    )


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mixture of at most two epochs."""
    mixed = mix_sources(
        read_table(spark, source, "documents"),
        recipe.build_mixture_levels(),
        max_epochs=2,
    )
    return mixed.selectExpr(
        "doc_id", "mix_path[0] AS domain", "lang", "source", "epoch", "draw", "n_tokens"
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = ensure_parallelism(read_table(spark, source, "documents"))
    return with_checksums(
        pack_documents(docs, recipe.load_vocabulary(), recipe.CONTEXT_LENGTH)
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    placement_columns = "doc_tokens", "sequence_id", "offset"
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_columns, "score", "ids"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document statistics from removing repeated substrings of at least 100 bytes."""
    deduplicated = remove_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed_spans, 0L, (n, s) -> n + s.end - s.start)").alias(
            "n_removed"
        ),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_placement(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    metadata = read_table(spark, source, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    sharded = assign_hilbert_shards(
        materialize_to_scratch(metadata), recipe.SHARD_DIMENSIONS, recipe.NUM_SHARDS
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's matching URL rule and verdict. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, recipe.URL_RULES, columns(host=STRING, path=STRING, verdict=STRING)
    )
    pages = read_table(spark, source, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def inner_product_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.where(F.col("vec_id") % recipe.QUERY_ID_STRIDE == 0)
    return nearest_by_inner_product(queries, vectors, recipe.NUM_NEIGHBOURS)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and hash the turns and loss mask parsed back from the output."""
    return formatted_digests(turns, TaggedTemplate())


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    marked = mark_exact_duplicates(read_table(spark, source, "documents"))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
