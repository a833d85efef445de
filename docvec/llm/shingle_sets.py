"""Build compressed shingle sets that preserve intersection sizes across a corpus.

Most shingles occur in a single document and only contribute to its set size. The rest form groups
that occur in exactly the same documents, such as a copied passage or a licence line. Each group
becomes one *token*, weighted by its shingle count. A document is thus reduced to its set size and a
few weighted tokens without changing the size of any intersection.

Grouping takes one shuffle. A set's id is a hash of its shingles, and a collection of sets is
identified by the sum of their ids. A task emits each shingle once per slice of its texts, with the
id of its *holder*: the collection of sets in that slice that contain it. A shingle's token id is
the sum of its holder ids. Even a shingle in a third of all documents costs one record per slice.

Shingles, sets and tokens are identified by 64-bit hashes (pairwise collision probability 2^-64).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docvec.llm.arrays import (
    is_run_start,
    segment_ids,
    pack_by_partition,
    concat_ranges,
    find_runs,
    mix64,
    slice_by_bytes,
    unpack_column,
)
from docvec.llm.frames import (
    group_by_partition,
    document_key,
    compute_num_partitions,
    materialize_to_scratch,
    total_text_bytes,
    text_or_empty,
)
from docvec.llm.words import hash_shingles, split_words
from docvec.sources.sizes import MIB

SLICE_BYTES = 2 * MIB

# Target text bytes per partition. Each partition's shingles are counted in memory.
PART_TEXT_BYTES = 12 * MIB

_MEMBER_COLUMNS = ["doc_id", "id", "variant", "holder", "set", "size"]
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        *((name, pa.int64()) for name in _MEMBER_COLUMNS),
        *((name, pa.binary()) for name in ("shingles", "holders", "counts")),
    ]
)
_COUNT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in [*_MEMBER_COLUMNS, "token", "frequency", "weight"]]
)


class ShingleSets(NamedTuple):
    """The compressed shingle sets of a corpus.

    Attributes:
        documents: One row per input row: `doc_id`, the document key, the `set` id and its `size`.
        tokens: One row per distinct set and potentially shared token: `set`, `size`, `token`,
            `weight`, and the token's `frequency` in the corpus.
    """

    documents: DataFrame
    tokens: DataFrame


def build_shingle_sets(docs: DataFrame, width: int) -> ShingleSets:
    """Build each document's set of `width`-word shingles after ASCII lowercasing."""
    key_columns = [column.alias(name) for name, column in document_key().items()]
    texts = docs.select(
        F.col("doc_id").cast("long"), *key_columns, text_or_empty().alias("text")
    )
    num_partitions = compute_num_partitions(
        texts, total_text_bytes(texts), PART_TEXT_BYTES
    )
    # Sorting makes duplicates adjacent and keeps slices deterministic across task retries.
    shingled = texts.sortWithinPartitions("variant", "id").mapInArrow(
        partial(
            _shingle_batches, width=width, parts=num_partitions, slice_bytes=SLICE_BYTES
        ),
        from_arrow_schema(_SHUFFLE_SCHEMA),
    )
    aggregated = materialize_to_scratch(
        group_by_partition(shingled, num_partitions).applyInArrow(
            _count, from_arrow_schema(_COUNT_SCHEMA)
        )
    )

    members = aggregated.where("size > 0").select("holder", "set", "size").distinct()
    holder_tokens = (
        aggregated.where("token IS NOT NULL")
        .groupBy("holder", "token", "frequency")
        .agg(F.sum("weight").alias("weight"))
    )
    return ShingleSets(
        aggregated.where("id IS NOT NULL").select(
            "doc_id", "id", "variant", "set", "size"
        ),
        members.join(holder_tokens, "holder").drop("holder").distinct(),
    )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int, parts: int, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slice_by_bytes(batch, "text", slice_bytes):
            yield from _shingle_slice(texts, width, parts)


def _shingle_slice(
    texts: pa.RecordBatch, width: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's document rows, membership rows for shared holders, and packed shingles."""
    shingles, text_idx = _distinct_shingles(texts["text"], width)
    sizes = np.bincount(text_idx, minlength=len(texts))
    hash_sums = np.zeros(len(texts), np.uint64)
    np.add.at(hash_sums, text_idx, shingles)
    set_ids = mix64(hash_sums).view(np.int64)
    id_columns = {name: texts[name] for name in ("doc_id", "id", "variant")}
    round_robin_partitions = (np.arange(len(texts)) + set_ids[0] % parts) % parts
    yield _rows(
        _SHUFFLE_SCHEMA,
        part=round_robin_partitions,
        holder=set_ids,
        set=set_ids,
        size=sizes,
        **id_columns
    )

    is_first_copy = np.zeros(len(texts), bool)
    is_first_copy[np.unique(set_ids, return_index=True)[1]] = True
    keep_mask = is_first_copy[text_idx]
    shingles = shingles[keep_mask]
    text_idx = text_idx[keep_mask]
    starts, counts = find_runs(shingles)
    holders = np.add.reduceat(set_ids[text_idx], starts)

    shared_idx = np.flatnonzero(counts > 1)
    shared_idx = shared_idx[np.unique(holders[shared_idx], return_index=True)[1]]
    member_holders = np.repeat(holders[shared_idx], counts[shared_idx])
    member_idx = text_idx[concat_ranges(starts[shared_idx], counts[shared_idx])]
    yield _rows(
        _SHUFFLE_SCHEMA,
        part=member_holders % parts,
        holder=member_holders,
        set=set_ids[member_idx],
        size=sizes[member_idx],
    )

    # Sort by text within each partition so that the holder ids compress well.
    shingles = shingles[starts]
    partition_ids = ((shingles >> 32) * np.uint64(parts) >> 32).view(np.int64)
    order = np.argsort(partition_ids << 32 | text_idx[starts])
    columns = {
        "shingles": shingles,
        "holders": holders,
        "counts": counts.astype(np.int32),
    }
    yield _rows(
        _SHUFFLE_SCHEMA,
        **pack_by_partition(
            partition_ids[order],
            **{name: values[order] for name, values in columns.items()}
        )
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, text index) pairs as two arrays, sorted by shingle."""
    shingles, text_idx = hash_shingles(split_words(pc.ascii_lower(texts)), width)
    order = np.argsort(shingles)
    shingles = shingles[order]
    pairs = np.cumsum(is_run_start(shingles)) << 32 | text_idx[order]
    pairs.sort()
    is_first = is_run_start(pairs)
    return shingles[is_first], pairs[is_first] & 0xFFFFFFFF


def _count(received: pa.Table) -> pa.Table:
    """Aggregate a partition's repeated shingles into weighted tokens per holder.

    Document and membership rows are passed through.
    """
    shingles = unpack_column(received["shingles"], np.uint64)
    counts = unpack_column(received["counts"], np.int32)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    in_one_slice = is_first & np.roll(is_first, -1)
    repeated_idx = order[~in_one_slice | (counts > 1)[order]]
    holders = unpack_column(received["holders"], np.int64)[repeated_idx]

    starts, lengths = find_runs(shingles[repeated_idx])
    tokens, first_idx, weights = np.unique(
        np.add.reduceat(holders, starts), return_index=True, return_counts=True
    )
    frequencies = np.add.reduceat(counts[repeated_idx], starts, dtype=np.int64)[
        first_idx
    ]
    pairs = [
        segment_ids(lengths[first_idx]),
        holders[concat_ranges(starts[first_idx], lengths[first_idx])],
    ]
    # Deduplicate the pairs, since identical texts in different slices can emit the same holder.
    token_idx, token_holders = np.unique(np.stack(pairs), axis=1)
    token_columns = {
        "token": tokens[token_idx],
        "frequency": frequencies[token_idx],
        "weight": weights[token_idx],
    }

    members = received.select(_MEMBER_COLUMNS).filter(received["set"].is_valid())
    passthrough_columns = {
        name: members[name].combine_chunks() for name in _MEMBER_COLUMNS
    }
    batches = [
        _rows(_COUNT_SCHEMA, **passthrough_columns),
        _rows(_COUNT_SCHEMA, holder=token_holders, **token_columns),
    ]
    return pa.Table.from_batches(batches)


def _rows(schema: pa.Schema, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)
