"""Feature extraction for the quality classifier's two views. Features range from 0 to about 1.

The *content* view covers character and word distributions and repetition.
The *metadata* view covers categorical columns, such as source and language, along with document
size and layout. It never includes which characters or words the text uses.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from docvec.llm.arrays import (
    is_run_start,
    to_binary_column,
    get_bytes_and_offsets,
    segment_ids,
    slice_by_bytes,
)
from docvec.llm.frames import text_or_empty
from docvec.llm.words import Words, hash_shingles, split_words

VIEWS = ("content", "metadata")

_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(char.encode() for char in string.punctuation),
]
_CLASS_OF_BYTE = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_REPEAT_WIDTHS = (1, 2, 5)
_CATEGORY_BUCKETS, _OCTAVES = 64, 16
_SLICE_BYTES = 256 * 1024

FEATURE_DIMS = {
    "content": len(_BYTE_CLASSES)
    + _WORD_LENGTHS
    + _WORD_BUCKETS
    + len(_REPEAT_WIDTHS)
    + 1,
    "metadata": _CATEGORY_BUCKETS + 4 * _OCTAVES,
}

_FEATURE_SCHEMA = StructType(
    [
        *(StructField(view, BinaryType()) for view in VIEWS),
        StructField("words", LongType()),
    ]
)


def extract_features(categories: Sequence[str]) -> Column:
    """Return a struct of both feature views (packed floats) and the `words` count of the full `text`."""
    buckets = [
        F.pmod(F.hash(F.lit(name), name), F.lit(_CATEGORY_BUCKETS))
        for name in categories
    ]
    return _extract_batch_features(
        text_or_empty(), F.array(*buckets).cast("array<int>")
    )


def to_feature_matrix(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Decode one view's packed feature column into a matrix with one row per document."""
    return (
        get_bytes_and_offsets(column)[0]
        .view(np.float16)
        .reshape(-1, FEATURE_DIMS[view])
        .astype(np.float32)
    )


@F.arrow_udf(_FEATURE_SCHEMA)
def _extract_batch_features(texts: pa.Array, buckets: pa.Array) -> pa.Array:
    feature_batches = []
    for batch in slice_by_bytes(
        pa.record_batch({"text": texts, "buckets": buckets}), "text", _SLICE_BYTES
    ):
        words = split_words(batch["text"])
        bytes_by_doc = np.split(
            words.data, get_bytes_and_offsets(batch["text"])[1][1:-1]
        )
        byte_counts = np.array(
            [np.bincount(doc_bytes, minlength=256) for doc_bytes in bytes_by_doc], float
        )
        view_matrices = _content_features(words, byte_counts), _metadata_features(
            words, byte_counts, batch["buckets"]
        )
        packed_views = [
            to_binary_column(
                matrix.astype(np.float16).ravel(), np.full(len(batch), matrix.shape[1])
            )
            for matrix in view_matrices
        ]
        feature_batches.append(
            pa.StructArray.from_arrays(
                [*packed_views, words.counts], _FEATURE_SCHEMA.names
            )
        )
    return pa.concat_arrays(feature_batches)


def _content_features(words: Words, byte_counts: np.ndarray) -> np.ndarray:
    num_docs = len(words.counts)
    doc_indices = segment_ids(words.counts)
    length_bins = np.minimum(words.lengths, _WORD_LENGTHS) - 1
    buckets = words.hashes.view(np.int64) & (_WORD_BUCKETS - 1)
    consecutive_repeats = np.bincount(
        doc_indices, ~(is_run_start(words.hashes) | is_run_start(doc_indices)), num_docs
    )
    return np.column_stack(
        [
            _sqrt_normalize(byte_counts @ _CLASS_OF_BYTE),
            _sqrt_normalize(
                _bincount_2d(doc_indices, length_bins, num_docs, _WORD_LENGTHS)
            ),
            _sqrt_normalize(
                _bincount_2d(doc_indices, buckets, num_docs, _WORD_BUCKETS)
            ),
            *(_repeated_ngram_fraction(words, width) for width in _REPEAT_WIDTHS),
            consecutive_repeats / np.maximum(words.counts, 1),
        ]
    )


def _metadata_features(
    words: Words, byte_counts: np.ndarray, buckets: pa.ListArray
) -> np.ndarray:
    doc_sizes = byte_counts.sum(axis=1)
    line_counts = byte_counts[:, ord("\n")] + 1
    doc_indices = segment_ids(buckets.value_lengths().to_numpy())
    # Bytes per word has a narrow range, so raise it to a power to spread it across the log2 bins.
    scaled_bytes_per_word = (doc_sizes / np.maximum(words.counts, 1)) ** 4
    return np.column_stack(
        [
            _bincount_2d(
                doc_indices,
                buckets.flatten().to_numpy(),
                len(doc_sizes),
                _CATEGORY_BUCKETS,
            ),
            *map(
                _soft_log2_bins,
                (
                    doc_sizes,
                    line_counts,
                    words.counts / line_counts,
                    scaled_bytes_per_word,
                ),
            ),
        ]
    )


def _bincount_2d(
    row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int, num_cols: int
) -> np.ndarray:
    return np.bincount(
        row_indices * num_cols + col_indices, minlength=num_rows * num_cols
    ).reshape(num_rows, num_cols)


def _sqrt_normalize(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _soft_log2_bins(values: np.ndarray) -> np.ndarray:
    """Encode each value by interpolating between its two nearest log2 bins."""
    position = np.minimum(np.log2(1 + values), _OCTAVES - 1)
    return np.maximum(0, 1 - np.abs(position[:, None] - np.arange(_OCTAVES)))


def _repeated_ngram_fraction(words: Words, width: int) -> np.ndarray:
    """Return the fraction of each document's `width`-word n-grams that repeat an earlier one."""
    shingles, doc_indices = hash_shingles(words, width)
    keys = doc_indices << 40 | (shingles >> 24).view(np.int64)
    keys.sort()
    num_docs = len(words.counts)
    return np.bincount(doc_indices, ~is_run_start(keys), num_docs) / np.bincount(
        doc_indices, minlength=num_docs
    ).clip(1)
