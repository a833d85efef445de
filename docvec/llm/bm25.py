"""BM25 scoring over token ids, using corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    slice_by_bytes,
)
from docvec.llm.tokens import token_id_dtype
from docvec.sources.sizes import MIB

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75


class CorpusStatistics(NamedTuple):
    """Corpus-wide statistics for BM25 scoring. Memory use is proportional to vocabulary size."""

    idf: np.ndarray
    mean_length: float


def unpack_token_ids(
    column: pa.Array | pa.ChunkedArray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of token ids and the token count per row."""
    data, offsets = get_bytes_and_offsets(column)
    ids = data.view(token_id_dtype(vocab_size))
    return ids, np.diff(offsets) // ids.itemsize


def compute_corpus_statistics(
    encoded_df: DataFrame, vocab_size: int, num_docs: int, num_tokens: int
) -> CorpusStatistics:
    """Compute the IDF of each token id and the mean document length across the corpus."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch, "ids", MIB):
                terms, _, _ = _build_postings(
                    *unpack_token_ids(chunk["ids"], vocab_size)
                )
                doc_freqs += np.bincount(terms, minlength=vocab_size)
        terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": terms, "holders": doc_freqs[terms]})

    partial_counts = encoded_df.select("ids").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(vocab_size)
    doc_freqs[total_counts["term"].to_numpy()] = total_counts["holders"].to_numpy()
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return CorpusStatistics(idf, num_tokens / max(num_docs, 1))


def _build_postings(
    ids: np.ndarray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return postings as parallel term, document and term frequency arrays, sorted by term."""
    pairs = ids.astype(np.int64) << 32 | segment_ids(doc_lengths)
    pairs.sort()
    starts, term_freqs = find_runs(pairs)
    pairs = pairs[starts]
    return pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


class InvertedIndex:
    """Posting lists for one shard, with a precomputed BM25 weight per posting."""

    def __init__(
        self, ids: np.ndarray, doc_lengths: np.ndarray, statistics: CorpusStatistics
    ) -> None:
        terms, self._documents, term_freqs = _build_postings(ids, doc_lengths)
        length_norm = K1 * (1 - B + B * doc_lengths / statistics.mean_length)
        saturated_tf = (
            term_freqs * (K1 + 1) / (term_freqs + length_norm[self._documents])
        )
        self._weights = statistics.idf[terms] * saturated_tf
        self._counts = np.bincount(terms, minlength=len(statistics.idf))
        self._starts = lengths_to_offsets(self._counts)
        self._idf = statistics.idf
        self._size = len(doc_lengths)

    def query_from(self, ids: np.ndarray, max_terms: int) -> np.ndarray:
        """Select an indexed document's top-weighted terms. Terms unique to it get zero weight."""
        terms, term_freqs = np.unique(ids, return_counts=True)
        weights = (
            self._idf[terms]
            * term_freqs
            / (term_freqs + K1)
            * (self._counts[terms] > 1)
        )
        return terms[np.argsort(-weights, kind="stable")[:max_terms]]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return the BM25 score of every document in the shard for the query terms."""
        postings = concat_ranges(self._starts[terms], self._counts[terms])
        return np.bincount(
            self._documents[postings], self._weights[postings], self._size
        )
