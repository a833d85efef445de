"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the document schema. Each stage's output is materialized as Parquet in shared
storage, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from docvec.llm import recipe
from docvec.llm.exact_dedup import drop_exact_duplicates
from docvec.llm.frames import nest_columns, unnest_columns, materialize_to_scratch
from docvec.llm.jaccard_join import drop_near_duplicates
from docvec.llm.mixing import mix_sources
from docvec.llm.packing import pack_documents
from docvec.llm.quality import co_train
from docvec.llm.queries import read_table, with_checksums
from docvec.sources.sizes import ensure_parallelism

# Fraction of the cleaned tokens used for training. Downsampling lets the mixture approach its
# target weights without repeating any document.
TRAIN_FRACTION = 0.8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on the documents and `labels` table, then filter with it."""
    docs = ensure_parallelism(docs)
    return co_train(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard 0.75 on five-word shingles)."""
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to approximate the domain and language weights."""
    nested_df = nest_columns(
        docs, **{name: docs[name] for name in ("doc_id", "text", "lang", "source")}
    )
    return unnest_columns(
        mix_sources(
            nested_df, recipe.build_mixture_levels(), corpus_share=TRAIN_FRACTION
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into sequences: one row per chunk, with its position and token ids."""
    return with_checksums(
        pack_documents(
            ensure_parallelism(docs), recipe.load_vocabulary(), recipe.CONTEXT_LENGTH
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
