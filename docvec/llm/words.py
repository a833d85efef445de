"""Vectorized word tokenization. A word is a run of bytes other than ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from docvec.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)


class Words(NamedTuple):
    """The words in `data`, in text order: `counts` is per text, the remaining arrays per word."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Locate the words in the concatenated bytes of non-null texts, and hash each to 64 bits."""
    data, offsets = get_bytes_and_offsets(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(data, starts, lengths, _hashes(data, starts, lengths), counts)


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each 8-byte lane with its distance from the word's end, and sum the hashes per word."""
    lanes = sliding_uint64(data)

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        content_hashes = mix64(lanes[positions] << excess_bits)
        return mix64(content_hashes + remaining_bytes.view(np.uint64))

    hashes = hash_lanes(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_lanes)
    lane_offsets = 8 * concat_ranges(np.ones_like(long_word_idx), extra_lanes)
    np.add.at(
        hashes,
        word_idx,
        hash_lanes(starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets),
    )
    return hashes


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle of `width` consecutive words.

    A shorter text yields one shingle of all its words. A text with no words yields none.
    """
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[step : step + len(window_hashes)]
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return mix64(
        window_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    ), segment_ids(shingle_counts)
