"""Suffix array (SA-IS) and longest common prefix (LCP) construction for a single shard.

SA-IS is from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009). The LCP array follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from docvec.llm.arrays import (
    is_run_start,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

# Below this many suffixes, a scalar loop is faster than vectorized operations.
_SMALL_STEP = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order."""
    return _sa_is(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`, in text order.

    If both suffixes are preceded by the same byte, the value is that of the previous position minus
    one. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    irreducible = (
        (previous == 0) | (previous == size) | (np.roll(data, 1) != data[previous - 1])
    )
    irreducible[:1] = True
    words = sliding_uint64(data)
    match_ends = np.zeros(size, np.int64)
    starts = pos = np.flatnonzero(irreducible)
    prev_pos = previous[pos]
    while len(starts):
        diff_bits = words[pos] ^ words[prev_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        match_lengths = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + match_lengths
        active = match_lengths == 8
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sa_is(text: np.ndarray) -> np.ndarray:
    """Build a suffix array with SA-IS. `text` must end with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    approx_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions])]
    )
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    order = lms_indices[approx_order]
    order = order[order >= 0]
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks[order[-1]] + 1 < len(ranks):
        order = _sa_is(ranks)
    return _induced_sort(text, is_s_type, lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next suffix).

    Every position in a run of equal symbols has the type of the run's last position.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the sorted leftmost S-type (LMS) substrings and return the ranks in text order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=len(text) - 1)[order] + 1
    is_new_rank = is_run_start(lengths)
    ties = np.flatnonzero(~is_new_rank)
    pos = concat_ranges(starts[ties], lengths[ties])
    prev_pos = pos + np.repeat(starts[ties - 1] - starts[ties], lengths[ties])
    mismatches = lengths_to_offsets(text[pos] != text[prev_pos])[
        lengths_to_offsets(lengths[ties])
    ]
    is_new_rank[ties] = np.diff(mismatches) > 0
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS seeds, then S-type suffixes in a reverse pass."""
    forward_order = _induce_pass(text, ~is_s_type, seeds)
    sentinel_pos = len(text) - 1
    induce_mask = is_s_type.copy()
    induce_mask[sentinel_pos] = False
    reverse_seeds = np.append(
        forward_order[~is_s_type[forward_order]][::-1], sentinel_pos
    )
    return _induce_pass(text.max() - text, induce_mask, reverse_seeds)[::-1]


def _induce_pass(
    buckets: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan the suffixes, inserting each predecessor in `induce_mask` at the head of its bucket.

    Entries before the first empty slot are final, so they can be processed as one batch.
    """
    target_buckets = np.append(np.int32(-1), (buckets + 1) * induce_mask - 1)
    seed_buckets = buckets[seeds]
    num_buckets = buckets.max() + 1
    offsets = lengths_to_offsets(
        np.bincount(target_buckets + 1, minlength=num_buckets + 1)[1:]
    )
    heads = (
        offsets + lengths_to_offsets(np.bincount(seed_buckets, minlength=num_buckets))
    )[:-1]
    queue = np.full(offsets[-1] + len(seeds), -1)
    queue[np.arange(len(seeds)) + offsets[seed_buckets + 1]] = seeds

    indices = np.arange(len(queue))
    cursor = 0
    lookahead = 4 * _SMALL_STEP
    queue_view, targets_view, heads_view = map(
        memoryview, (queue, target_buckets, heads)
    )
    while cursor < len(queue):
        batch = queue[cursor : cursor + lookahead]
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        lookahead = 2 * len(batch) + 4 * _SMALL_STEP
        if len(batch) < _SMALL_STEP:
            for suffix in queue_view[cursor : cursor + _SMALL_STEP]:
                if (bucket := targets_view[suffix]) >= 0:
                    queue_view[heads_view[bucket]] = suffix - 1
                    heads_view[bucket] += 1
            cursor += _SMALL_STEP
            continue
        cursor += len(batch)
        sort_keys = (
            target_buckets.take(batch).astype(np.int64) << 32 | indices[: len(batch)]
        )
        sort_keys.sort()
        sort_keys = sort_keys[sort_keys.searchsorted(0) :]
        bucket_ids = sort_keys >> 32
        ranks = indices[: len(sort_keys)]
        slots = (
            heads.take(bucket_ids)
            + ranks
            - np.maximum.accumulate(ranks * is_run_start(bucket_ids))
        )
        queue[slots] = batch.take(sort_keys & 0xFFFFFFFF) - 1
        heads[bucket_ids] = slots + 1
    return queue
