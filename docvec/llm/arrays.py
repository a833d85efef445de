"""Small numpy and Arrow helpers for work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Multipliers of the SplitMix64 generator, whose output function scrambles 64 bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For items laid end to end, the number of the item at each position."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position up to the end, the next eight bytes as one little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column laid end to end, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive stretches of a numeric array, each as one binary value."""
    offsets = lengths_to_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def pack_by_partition(parts: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack numeric records into one row per part, so that a shuffle moves few, large rows.

    The records must be sorted by part.
    """
    starts, lengths = find_runs(parts)
    packed = {
        name: to_binary_column(values, lengths) for name, values in columns.items()
    }
    return {"part": pa.array(parts[starts], pa.int32()), **packed}


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The values of all `parcels` in a column."""
    return get_bytes_and_offsets(column)[0].view(dtype)


def slice_by_bytes[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows, column: str, size: int
) -> Iterator[Rows]:
    """Cut rows into runs with about `size` bytes in one column. No value is ever cut."""
    lengths = pc.binary_length(rows[column]).to_numpy()
    for start, length in zip(
        *find_runs(lengths_to_offsets(lengths)[:-1] // size), strict=True
    ):
        yield rows.slice(start, length)
