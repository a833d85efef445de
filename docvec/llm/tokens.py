"""Tokenize documents using a `tokenizers` vocabulary file."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from string import ascii_letters

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from docvec.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from docvec.llm.frames import compute_num_partitions, total_text_bytes, text_or_empty
from docvec.llm.words import Words, split_words
from docvec.sources.sizes import MIB

# A task clears its word cache once it exceeds this many entries (about 35 bytes each).
KNOWN_WORDS = 2_500_000

# Large tasks see most words many times, which gives a high cache hit rate.
TASK_TEXT_BYTES = 512 * MIB

_SLICE_BYTES = MIB
_WORDS_PER_CALL = 4096
_WORDS_PER_LINE = 32
_PLAIN_WORD_PATTERN = r"^\pL*[A-Za-z][.,]?$"
_WHITE_SPACE_PROBE = " It's\ta  naïve\n\nprobe,\x0b42\x0cwords\r\nlong. "


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration.

    Attributes:
        path: A `tokenizers` JSON file. It only needs to be readable on the driver.
        end_id: The end-of-document token id, appended to every document.
        special_strings_as_text: Whether to encode special token strings as ordinary text.
    """

    path: str
    end_id: int
    special_strings_as_text: bool = False

    def size(self) -> int:
        """Return the largest token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values()) + 1
        )


def token_id_dtype(size: int) -> str:
    """Return the little-endian dtype used to store and shuffle ids for this vocabulary size."""
    return "<u2" if size <= 2**16 else "<u4"


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `ids`, `length` and `topic`.

    `ids` includes the end id and is packed as `token_id_dtype`. `topic` is the largest id.
    Vocabularies order tokens from common to rare, so this is the document's rarest token, which
    documents with similar words tend to share.
    """
    tokenizer_json = Tokenizer.from_file(vocabulary.path).to_str()
    dtype = token_id_dtype(vocabulary.size())

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task per core, so the tokenizer should not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = vocabulary.special_strings_as_text
        encoder = (CachedWordEncoder if _drops_white_space(tokenizer) else TextEncoder)(
            tokenizer, dtype
        )
        for batch in batches:
            for batch_slice in slice_by_bytes(batch, "text", _SLICE_BYTES):
                ids, counts = encoder.encode(batch_slice["text"])
                ids = np.insert(ids, np.cumsum(counts), vocabulary.end_id)
                counts = counts + 1
                topics = np.maximum.reduceat(
                    ids, lengths_to_offsets(counts)[:-1]
                ).astype(np.int64)
                columns = [
                    batch_slice["doc_id"],
                    to_binary_column(ids, counts),
                    counts,
                    topics,
                ]
                yield pa.record_batch(columns, ["doc_id", "ids", "length", "topic"])

    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    num_partitions = compute_num_partitions(
        texts, total_text_bytes(texts), TASK_TEXT_BYTES
    )
    schema = "doc_id long, ids binary, length long, topic long"
    return texts.coalesce(num_partitions).mapInArrow(encode_batches, schema)


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether a probe text encodes to the same ids as its words encoded separately."""
    texts = [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
    text_encoding, *word_encodings = tokenizer.encode_batch_fast(
        texts, add_special_tokens=False
    )
    return text_encoding.ids == [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]


class TextEncoder:
    """Encodes whole texts directly with the tokenizer."""

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self._tokenizer, self._dtype = tokenizer, dtype

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text."""
        ids, counts = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts.slice(start, _WORDS_PER_CALL).to_numpy(False).tolist()
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return np.array(ids, self._dtype), np.array(counts, np.int64)


class LineEncoder:
    """Batches plain words into lines to amortize the tokenizer's per-input overhead.

    Splitting the ids back into words requires an end-of-word suffix on tokens that end a run of
    letters, and on full stops and commas. Falls back to encoding words individually if the
    vocabulary lacks this suffix or the number of end-of-word tokens is not as expected.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab() if suffix else {}
        self._closing = np.array(
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)],
            int,
        )
        self._texts = TextEncoder(tokenizer, dtype)
        probe = [
            letter + punctuation for letter in ascii_letters for punctuation in ".,"
        ]
        ids, counts = self._texts.encode(pa.array(probe))
        self._can_cut = (counts == 2).all() and np.isin(ids, self._closing).all()

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word."""
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
            & self._can_cut
        )
        plain_words = words.filter(is_plain)
        lines = [
            " ".join(batch)
            for batch in batched(plain_words.to_numpy(False), _WORDS_PER_LINE)
        ]
        plain_ids, _ = self._texts.encode(pa.array(lines, pa.string()))
        ends = np.flatnonzero(np.isin(plain_ids, self._closing)) + 1
        expected_end_counts = 1 + pc.match_substring_regex(
            plain_words, "[.,]$"
        ).to_numpy(False)
        if len(ends) != expected_end_counts.sum():
            return self._texts.encode(words)

        counts = np.empty(len(words), np.int64)
        counts[is_plain] = np.diff(ends[expected_end_counts.cumsum() - 1], prepend=0)
        other_ids, counts[~is_plain] = self._texts.encode(words.filter(~is_plain))
        ids = np.empty(counts.sum(), plain_ids.dtype)
        is_plain_token = np.repeat(is_plain, counts)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
        return ids, counts


class CachedWordEncoder:
    """Caches token ids by word hash. Requires a tokenizer that drops whitespace."""

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self._lines = LineEncoder(tokenizer, dtype)
        self._dtype = dtype
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text."""
        if len(self._hashes) > KNOWN_WORDS:
            self._forget()
        words = split_words(texts)
        codes, unique_hashes = pd.factorize(words.hashes, sort=True)
        word_idx = np.empty(len(unique_hashes), np.int64)
        word_idx[codes] = np.arange(len(codes))
        cache_idx = self._learn(words, unique_hashes, word_idx)
        starts = self._starts[cache_idx][codes]
        counts = self._counts[cache_idx][codes]
        tokens_per_text = np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(words.counts)]
        )
        return self._ids[concat_ranges(starts, counts)], tokens_per_text

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, self._dtype)
        self._starts, self._counts = np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(
        self, words: Words, hashes: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Encode and cache unseen words, then return the cache index of each sorted hash."""
        cache_idx = np.searchsorted(self._hashes, hashes)
        is_miss = cache_idx == len(self._hashes)
        is_miss[~is_miss] = self._hashes[cache_idx[~is_miss]] != hashes[~is_miss]
        starts = words.starts[word_idx[is_miss]]
        lengths = words.lengths[word_idx[is_miss]]
        new_words = to_binary_column(
            words.data[concat_ranges(starts, lengths)], lengths
        ).cast(pa.string())
        ids, counts = self._lines.encode(new_words)
        id_offsets = len(self._ids) + lengths_to_offsets(counts)[:-1]
        self._hashes = np.insert(self._hashes, cache_idx[is_miss], hashes[is_miss])
        self._starts = np.insert(self._starts, cache_idx[is_miss], id_offsets)
        self._counts = np.insert(self._counts, cache_idx[is_miss], counts)
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx + lengths_to_offsets(is_miss)[:-1]
