"""Pack documents into training sequences, grouping related documents together.

The corpus is partitioned into shards of bounded size, co-locating documents with the same rarest
token. Each shard builds a BM25 index that scores with corpus-wide statistics. A sequence starts
with a seed document and is filled with its highest-scoring unused neighbours. The document that
overflows is split and its remainder seeds the next sequence, so only the last sequence of a shard
needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from docvec.llm.arrays import to_binary_column, lengths_to_offsets, concat_ranges
from docvec.llm.bm25 import (
    InvertedIndex,
    CorpusStatistics,
    compute_corpus_statistics,
    unpack_token_ids,
)
from docvec.llm.frames import group_by_partition, materialize_with_metrics
from docvec.llm.tokens import Vocabulary, tokenize

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " score double, ids binary"
)
_PLACEMENT_DTYPE = np.dtype(
    [("document", "i8"), ("start", "i8"), ("length", "i8"), ("score", "f8")]
)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    *,
    shard_tokens: int = 2_000_000,
    query_terms: int = 32,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`; its `start` and `length` within the document's `doc_tokens`
    tokens; its `sequence_id` and `offset` within that sequence; its BM25 `score` against the seed
    document (null for the seed itself); and its token `ids` encoded as little-endian uint32.

    Null or empty text produces only the end-of-document token. Every row is packed, even if its
    `doc_id` is null or duplicated. Score ties are broken by lowest id, other columns are ignored,
    and empty input produces an empty result. The output is independent of input partitioning.

    Args:
        shard_tokens: Approximate number of tokens per shard index.
        query_terms: Number of seed document terms to use as the BM25 query. Term weights are
            computed over the full document.
    """
    if min(window, shard_tokens, query_terms) < 1:
        raise ValueError("window, shard_tokens and query_terms must be positive")
    vocab_size = vocabulary.size()
    tokenized_df, metrics = materialize_with_metrics(
        tokenize(docs, vocabulary), documents=F.count("*"), tokens=F.sum("length")
    )
    total_tokens = metrics["tokens"] or 0
    statistics = compute_corpus_statistics(
        tokenized_df, vocab_size, metrics["documents"], total_tokens
    )
    num_shards = max(1, -(-total_tokens // shard_tokens))
    return group_by_partition(
        _shard_by_topic(tokenized_df, total_tokens // num_shards + 1), num_shards
    ).applyInArrow(
        lambda shard: _pack_shard(shard, statistics, window, query_terms), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return the `input_ids` and piece boundary `offsets` for each `sequence_id`.

    Sequences are padded to `window` tokens unless their length is a power of two.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        token_arrays = [
            np.frombuffer(b"".join(parts), "<i4") for parts in sequences.to_pylist()
        ]
        pad_lengths = [
            0 if len(ids).bit_count() == 1 else window - len(ids)
            for ids in token_arrays
        ]
        padded = [
            np.append(ids, [pad_id] * pad_length)
            for ids, pad_length in zip(token_arrays, pad_lengths, strict=True)
        ]
        return pa.array([ids.astype(np.int32) for ids in padded], pa.list_(pa.int32()))

    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences_df.select(
        "sequence_id",
        concat_and_pad("pieces.ids").alias("input_ids"),
        F.array_append("pieces.offset", F.col("length")).alias("offsets"),
    )


def _shard_by_topic(tokenized_df: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign each topic a contiguous range sized by token count, then split the ranges into shards.

    Documents are hashed to a position in their topic's range, so large topics span multiple shards.
    There is at most one topic per vocabulary id, which bounds the size of the broadcast table.
    """
    topic_sizes = (
        tokenized_df.groupBy("topic")
        .agg(F.sum("length").alias("span"))
        .toArrow()
        .sort_by("topic")
    )
    topic_ranges = topic_sizes.append_column(
        "first", pa.array(lengths_to_offsets(topic_sizes["span"].to_numpy())[:-1])
    )
    joined_df = tokenized_df.join(
        F.broadcast(tokenized_df.sparkSession.createDataFrame(topic_ranges)), "topic"
    )
    shard_expr = (
        f"int((first + pmod(xxhash64(doc_id, ids), span)) DIV {shard_tokens}) AS part"
    )
    return joined_df.selectExpr(shard_expr, "doc_id", "ids")


def _pack_shard(
    shard: pa.Table, statistics: CorpusStatistics, window: int, query_terms: int
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    token_ids, doc_lengths = unpack_token_ids(shard["ids"], len(statistics.idf))
    index = InvertedIndex(token_ids, doc_lengths, statistics)
    pieces = np.fromiter(
        _fill_windows(index, token_ids, doc_lengths, window, query_terms),
        _PLACEMENT_DTYPE,
    )
    doc_indices, starts, piece_lengths, scores = (
        pieces[field] for field in _PLACEMENT_DTYPE.names
    )
    sequence_indices, offsets = np.divmod(
        lengths_to_offsets(piece_lengths)[:-1], window
    )
    packed_ids = token_ids[
        concat_ranges(
            lengths_to_offsets(doc_lengths)[doc_indices] + starts, piece_lengths
        )
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts,
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_indices + (shard["part"][0].as_py() << 32),
            "offset": offsets,
            "score": pa.array(scores, mask=np.isnan(scores)),
            "ids": to_binary_column(packed_ids.astype("<u4"), piece_lengths),
        }
    )


def _fill_windows(
    index: InvertedIndex,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    window: int,
    query_terms: int,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (document index, start, length, score) for each piece in packing order."""
    offsets = lengths_to_offsets(doc_lengths)
    lengths = doc_lengths.tolist()
    min_cumulative_lengths = lengths_to_offsets(np.sort(doc_lengths))
    unused = np.ones(len(lengths), bool)
    carryover = None
    while carryover or unused.any():
        seed_doc, start = carryover or (int(unused.argmax()), 0)
        unused[seed_doc] = False
        piece_length = min(window, lengths[seed_doc] - start)
        yield seed_doc, start, piece_length, np.nan
        carryover = (
            (seed_doc, start + piece_length)
            if start + piece_length < lengths[seed_doc]
            else None
        )
        remaining_tokens = window - piece_length
        if not remaining_tokens or not unused.any():
            continue
        scores = index.scores(
            index.query_from(
                token_ids[offsets[seed_doc] : offsets[seed_doc + 1]], query_terms
            )
        )
        candidates = np.flatnonzero(unused)
        # The number of shortest documents needed to fill the window bounds the neighbours required.
        max_neighbours = min(
            min_cumulative_lengths.searchsorted(remaining_tokens), len(candidates)
        )
        for neighbour in candidates[
            _top_k_indices(scores[candidates], max_neighbours)
        ].tolist():
            piece_length = min(remaining_tokens, lengths[neighbour])
            yield neighbour, 0, piece_length, scores[neighbour]
            unused[neighbour] = False
            carryover = (
                (neighbour, piece_length) if piece_length < lengths[neighbour] else None
            )
            remaining_tokens -= piece_length
            if not remaining_tokens:
                break


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first, breaking ties by lowest index."""
    kth_score = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > kth_score)
    tied = np.flatnonzero(scores == kth_score)
    return np.append(
        above[np.argsort(-scores[above], kind="stable")], tied[: k - len(above)]
    )
