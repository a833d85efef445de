"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of `length` bytes within one document. A byte is removed if it belongs to
a window that also occurs earlier, either in a document with a smaller id or at a lower offset in
the same one. Windows are compared on the original input, so overlapping duplicates count.

`repeat_routing` sends all copies of a window to the same shard and filters out text that cannot
repeat. Each shard's suffix array and longest common prefix (LCP) array then identify the first
occurrences. All other routed windows are duplicates. The result is exact across the corpus.

Texts are processed as UTF-8 bytes, with null treated as empty. Null ids sort last, and different
texts with the same id are ordered by hash. Rows with the same id and text count as one document and
get the same result. Empty input returns an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from docvec.llm.arrays import (
    is_run_start,
    get_bytes_and_offsets,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from docvec.llm.frames import (
    DOCUMENT_KEY,
    group_by_partition,
    document_key,
    nest_columns,
    unnest_columns,
    hash_partition_id,
    compute_num_partitions,
    materialize_to_scratch,
    materialize_with_metrics,
    total_text_bytes,
    text_or_empty,
)
from docvec.llm.induced_sort import compute_permuted_lcp, build_suffix_array
from docvec.llm.repeat_routing import HOT_ANCHOR, route_candidate_regions

MIN_REPEAT_BYTES = 100

# Maximum windows per routed document chunk, and maximum copies of an anchor routed to its home.
# Together they bound the worst-case size of a shard.
PIECE_WINDOWS = 8192
MOST_COPIES = 256

SHARD_BYTES = 768 * 1024


def remove_repeats(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Deduplicate substrings, adding `removed_spans`, `kept_bytes` and valid UTF-8 `kept_text`.

    A span is a maximal range [`start`, `end`) of removed bytes. A span boundary may split a
    multi-byte character, whose remaining bytes appear as U+FFFD in `kept_text`.
    """
    df = nest_columns(docs, **document_key()).join(
        find_repeated_spans(docs, length), DOCUMENT_KEY, "left"
    )
    data = text_or_empty("row.text").cast("binary")
    spans = F.coalesce("spans", F.array())
    kept_bytes = F.coalesce(_remove_spans(F.when(F.size(spans) > 0, data), spans), data)
    df = df.withColumns({"removed_spans": spans, "kept_bytes": kept_bytes})
    df = df.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return unnest_columns(df, "removed_spans", "kept_bytes", "kept_text")


def find_repeated_spans(docs: DataFrame, length: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Return the `spans` to remove by document key. Documents with none may be omitted."""
    if length < 1:
        raise ValueError("the length of a repeat must be positive")
    regions, total_bytes = _route_regions(docs, length)
    # Deduplicate identical regions, since only the earliest can contain first occurrences.
    distinct_regions = regions.groupBy("home", "data").agg(
        F.min(F.struct(*DOCUMENT_KEY, "start")).alias("earliest")
    )
    num_shards = compute_num_partitions(regions, total_bytes, SHARD_BYTES)
    sharded = distinct_regions.select(
        hash_partition_id(num_shards, "home").alias("part"), "earliest.*", "data"
    )
    first_occurrences = group_by_partition(sharded, num_shards).applyInArrow(
        lambda shard: _find_first_occurrences(shard, length),
        "id long, variant long, start long, stop long",
    )
    routed_runs = regions.selectExpr(
        *DOCUMENT_KEY, "start", f"start + length(data) - {length - 1}"
    )
    runs = first_occurrences.selectExpr("*", "true AS is_first").union(
        routed_runs.selectExpr("*", "false")
    )
    # Use collect_set because duplicate input rows are routed more than once.
    distinct_runs = F.collect_set(F.struct("start", "stop", "is_first"))
    edges = F.sort_array(
        F.flatten(F.transform(distinct_runs, lambda run: F.array(run.start, run.stop)))
    )
    document_edges = runs.groupBy(*DOCUMENT_KEY).agg(edges.alias("edges"))

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def compute_spans(edges: pa.Array) -> pa.Array:
        return _edges_to_spans(edges, length)

    return materialize_to_scratch(
        document_edges.select(*DOCUMENT_KEY, compute_spans("edges").alias("spans"))
    )


@F.arrow_udf(BinaryType())
def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(starts, ends, strict=True)
        )

    rows = zip(texts, spans, strict=True)
    cleaned_texts = (
        remove_from_text(text.as_py(), text_spans.as_py()) if text.is_valid else None
        for text, text_spans in rows
    )
    return pa.array(cleaned_texts, pa.binary())


def _route_regions(docs: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return the candidate regions with their `home` routing keys, and their total size in bytes.

    Boilerplate causes skew because many distinct windows share one hot anchor. A second pass uses
    each such window as its own anchor, which redistributes them and keeps only those that repeat.
    """
    last_start = F.octet_length("text").cast("long") - length
    starts = F.sequence(F.lit(0), last_start, F.lit(PIECE_WINDOWS))
    chunk = F.substring(
        "text", F.col("start").cast("int") + 1, PIECE_WINDOWS + length - 1
    )
    chunks = (
        nest_columns(docs, text=text_or_empty().cast("binary"), **document_key())
        .withColumn("start", F.explode(F.when(last_start >= 0, starts)))
        .withColumn("data", chunk)
    )
    is_hot = F.col("home") == HOT_ANCHOR
    region_bytes = F.length("data")
    candidates, metrics = materialize_with_metrics(
        route_candidate_regions(
            chunks, total_text_bytes(docs), length, (length + 1) // 2, MOST_COPIES
        ),
        crowded=F.sum(F.when(is_hot, region_bytes)),
        settled=F.sum(F.when(~is_hot, region_bytes)),
    )
    routed = candidates.where(~is_hot)
    routed_bytes = metrics["settled"] or 0
    if not metrics["crowded"]:
        return routed, routed_bytes
    rerouted = route_candidate_regions(
        candidates.where(is_hot), metrics["crowded"], length, length
    )
    rerouted, metrics = materialize_with_metrics(rerouted, settled=F.sum(region_bytes))
    return routed.unionByName(rerouted), routed_bytes + (metrics["settled"] or 0)


def _find_first_occurrences(shard: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows that are first occurrences within the shard."""
    shard = shard.sort_by([(name, "ascending") for name in [*DOCUMENT_KEY, "start"]])
    data, offsets = get_bytes_and_offsets(shard["data"])
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(data, suffix_array) < length)[suffix_array]
    )

    # Exclude windows that cross a region boundary, since they are not real occurrences.
    positions = np.arange(len(data))
    positions[
        concat_ranges(offsets[1:] - length + 1, np.full(len(shard), length - 1))
    ] = len(data)
    is_first = np.zeros(len(data) + 1, bool)
    is_first[np.minimum.reduceat(positions[suffix_array], group_starts)] = True

    is_boundary = is_run_start(is_first)
    is_boundary[offsets] = True
    edges = np.flatnonzero(is_boundary)
    starts, stops = (bounds[is_first[edges[:-1]]] for bounds in (edges[:-1], edges[1:]))
    region_idx = np.searchsorted(offsets, starts, side="right") - 1
    shift = shard["start"].to_numpy()[region_idx] - offsets[region_idx]
    key_columns = {name: shard[name].take(region_idx) for name in DOCUMENT_KEY}
    return pa.table({**key_columns, "start": starts + shift, "stop": stops + shift})


def _edges_to_spans(edges: pa.ListArray, length: int) -> pa.ListArray:
    """Convert the sorted edges of routed and first-occurrence runs into byte spans to remove.

    Taken in pairs, the edges delimit the routed windows that are not first occurrences.
    """
    starts, stops = edges.flatten().to_numpy().reshape(-1, 2).T
    row_idx = segment_ids(edges.value_lengths().to_numpy() // 2)
    row_idx, starts, ends = (
        values[starts < stops] for values in (row_idx, starts, stops + length - 1)
    )
    is_span_start = is_run_start(row_idx) | (starts > np.roll(ends, 1))
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    offsets = lengths_to_offsets(
        np.bincount(row_idx[is_span_start], minlength=len(edges))
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)
