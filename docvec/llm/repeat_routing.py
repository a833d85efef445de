"""Find candidate duplicate regions and assign routing keys that co-locate their copies.

A *window* is a substring of the length being deduplicated. Its *anchor* is its minimizer, the
shorter substring with the smallest hash. Equal windows have equal anchors, and adjacent windows
usually share one. A window whose anchor is unique in the corpus cannot be a duplicate. Every other
anchor gets a routing key, its *home*: the id of one of the regions that contain it. A duplicated
passage is therefore routed intact to one home, regardless of the surrounding text. Hashes are only
used for routing, so a collision adds work but does not affect the result.

A region is a row with the document key, a `start` byte offset in the document, and `data`. It
represents the windows that it fully contains.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docvec.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    to_binary_column,
    get_bytes_and_offsets,
    sliding_uint64,
    pack_by_partition,
    concat_ranges,
    find_runs,
    mix64,
    slice_by_bytes,
    unpack_column,
)
from docvec.llm.frames import DOCUMENT_KEY, group_by_partition, compute_num_partitions
from docvec.sources.sizes import MIB

# Sentinel home for anchors too frequent for one shard. All other homes are non-negative.
HOT_ANCHOR = -1

BLOCK_BYTES = 4 * MIB
ANCHORS_PER_BLOCK = 500_000

_BLOCKS_PER_COUNT = 4
_SLICE_BYTES = 48 * 1024


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. `first` and `stop` are offsets within the region."""

    region: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def route_candidate_regions(
    regions: DataFrame,
    size: int,
    window_length: int,
    anchor_length: int,
    max_copies: float = float("inf"),
) -> DataFrame:
    """Trim regions to their candidate duplicate windows and assign each result a `home`.

    Regions are hash-partitioned into blocks. Each block pre-aggregates its anchors before the
    shuffle, then receives the homes of those that occur more than once in the corpus.

    Args:
        size: Approximate total size of the regions in bytes.
        anchor_length: Anchor length in bytes. Shorter lengths yield fewer anchors; longer ones
            yield fewer false positives.
        max_copies: Anchors with more occurrences than this get the home `HOT_ANCHOR`.
    """
    num_blocks = compute_num_partitions(
        regions,
        size,
        min(BLOCK_BYTES, ANCHORS_PER_BLOCK * (window_length - anchor_length + 2) / 2),
    )
    num_reducers = compute_num_partitions(regions, num_blocks, _BLOCKS_PER_COUNT)
    region_id = F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEY, "start"), 1)
    keyed_regions = regions.select(
        *DOCUMENT_KEY, "start", "data", region_id.alias("name")
    )
    blocks = group_by_partition(
        keyed_regions.withColumn("part", F.expr(f"int(name % {num_blocks})")),
        num_blocks,
    )

    anchor_summaries = blocks.applyInArrow(
        lambda block: _summarize_anchors(
            block, window_length, anchor_length, num_reducers
        ),
        "part int, anchors binary, homes binary, counts binary, block int",
    )
    anchor_homes = group_by_partition(anchor_summaries, num_reducers).applyInArrow(
        lambda summaries: _answer(summaries, max_copies),
        "part int, anchors binary, homes binary",
    )
    return blocks.cogroup(group_by_partition(anchor_homes, num_blocks)).applyInArrow(
        lambda block, homes: _merge_runs_into_regions(
            block, homes, window_length, anchor_length
        ),
        "id long, variant long, start long, data binary, home long",
    )


def _summarize_anchors(
    block: pa.Table, window_length: int, anchor_length: int, counters: int
) -> pa.Table:
    """Compute a block's count and minimum region id per anchor, packed for `counters` reducers."""
    runs = _find_anchor_runs(block, window_length, anchor_length)
    order = np.argsort(runs.anchor)
    starts, counts = find_runs(runs.anchor[order])
    anchors = runs.anchor[order[starts]]
    region_ids, ranks = np.unique(block["name"].to_numpy(), return_inverse=True)
    home_ranks = np.minimum.reduceat(ranks[runs.region[order]], starts)
    partition_ids = (anchors % np.uint64(counters)).view(np.int64)
    # Sort by home within each partition to improve compression.
    order = np.argsort(partition_ids << 32 | home_ranks)
    columns = {
        "anchors": anchors,
        "homes": region_ids[home_ranks],
        "counts": counts.astype(np.int32),
    }
    summary = pa.table(
        pack_by_partition(
            partition_ids[order],
            **{name: values[order] for name, values in columns.items()},
        )
    )
    return summary.append_column("block", pa.repeat(block["part"][0], len(summary)))


def _answer(summaries: pa.Table, max_copies: float) -> pa.Table:
    """Merge anchor summaries and return, per block, the homes of anchors repeated in the corpus."""
    packed, offsets = get_bytes_and_offsets(summaries["anchors"])
    anchors = packed.view(np.uint64)
    order = np.argsort(anchors)
    starts, lengths = find_runs(anchors[order])
    total_counts = np.add.reduceat(
        unpack_column(summaries["counts"], np.int32)[order], starts, dtype=np.int64
    )
    homes = np.minimum.reduceat(
        unpack_column(summaries["homes"], np.int64)[order], starts
    )
    homes[total_counts > max_copies] = HOT_ANCHOR
    is_repeated = total_counts > 1
    repeated_idx = order[concat_ranges(starts[is_repeated], lengths[is_repeated])]
    homes = np.repeat(homes[is_repeated], lengths[is_repeated])
    block_ids = np.repeat(
        summaries["block"].to_numpy(), np.diff(offsets) // anchors.itemsize
    )[repeated_idx]
    order = np.argsort(block_ids.astype(np.int64) << 32 | homes & 0xFFFFFFFF)
    return pa.table(
        pack_by_partition(
            block_ids[order], anchors=anchors[repeated_idx[order]], homes=homes[order]
        )
    )


def _merge_runs_into_regions(
    block: pa.Table, anchor_homes: pa.Table, window_length: int, anchor_length: int
) -> pa.Table:
    """Merge adjacent anchor runs with the same home into regions, dropping runs without one."""
    repeated_anchors = unpack_column(anchor_homes["anchors"], np.uint64)
    region_idx, starts, stops, anchors = _find_anchor_runs(
        block, window_length, anchor_length
    )
    match_idx = pd.Index(repeated_anchors).get_indexer(anchors)
    region_idx, starts, stops, match_idx = (
        values[match_idx >= 0] for values in (region_idx, starts, stops, match_idx)
    )
    homes = unpack_column(anchor_homes["homes"], np.int64)[match_idx]

    is_region_start = (
        is_run_start(homes) | is_run_start(region_idx) | (starts != np.roll(stops, 1))
    )
    region_idx, starts, stops = (
        region_idx[is_region_start],
        starts[is_region_start],
        stops[np.roll(is_region_start, -1)],
    )
    lengths = stops - starts + window_length - 1
    data, offsets = get_bytes_and_offsets(block["data"])
    return pa.table(
        {
            **{name: block[name].take(region_idx) for name in DOCUMENT_KEY},
            "start": block["start"].to_numpy()[region_idx] + starts,
            "data": to_binary_column(
                data[concat_ranges(offsets[region_idx] + starts, lengths)], lengths
            ),
            "home": homes[is_region_start],
        }
    )


def _find_anchor_runs(
    block: pa.Table, window_length: int, anchor_length: int
) -> _AnchorRuns:
    runs, row_offset = [], 0
    for block_slice in slice_by_bytes(block.select(["data"]), "data", _SLICE_BYTES):
        data, offsets = get_bytes_and_offsets(block_slice["data"])
        hashes = _substring_hashes(data, anchor_length)
        anchor_positions = _sliding_argmin(hashes, window_length - anchor_length + 1)
        region_stops = offsets[1:] - window_length + 1
        is_boundary = np.append(is_run_start(anchor_positions), True)
        is_boundary[offsets[:-1]] = is_boundary[region_stops] = True
        edges = np.flatnonzero(is_boundary)
        region_idx = np.searchsorted(offsets, edges[:-1], side="right") - 1
        in_bounds = edges[:-1] < region_stops[region_idx]
        region_idx = region_idx[in_bounds]
        starts = edges[:-1][in_bounds]
        stops = edges[1:][in_bounds]
        anchors = mix64(hashes[anchor_positions[starts]])
        runs.append(
            (
                region_idx + row_offset,
                starts - offsets[region_idx],
                stops - offsets[region_idx],
                anchors,
            )
        )
        row_offset += len(block_slice)
    return _AnchorRuns(*map(np.concatenate, zip(*runs, strict=True)))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining hashes of shorter ones."""
    hashed_length = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - hashed_length + 1] << np.uint64(
        64 - 8 * hashed_length
    )
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return hashes * GOLDEN_GAMMA


def _sliding_argmin(hashes: np.ndarray, window_length: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 hash bits, taking the first on ties."""
    minima = hashes & np.uint64(0xFFFFFFFF00000000)
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_length = 1
    while current_length < window_length:
        step = min(current_length, window_length - current_length)
        minima = np.minimum(minima[:-step], minima[step:])
        current_length = current_length + step
    return minima.astype(np.uint32)
