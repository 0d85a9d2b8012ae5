"""Helpers for converting between flat NumPy arrays and Arrow columns inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Processing this much text at a time limits a task's arrays to about 150 MB.
BLOCK_BYTES = 6_000_000

ArrowColumn = pa.Array | pa.ChunkedArray


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``block_bytes`` of text; a larger text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + block_bytes, "right") - 1
        stop = max(start + 1, int(max_stop))
        yield slice(start, stop)
        start = stop


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in block_slices(batch["text"]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integer ``values``. Unsigned 64-bit sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list column with one row per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(lengths)


def to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the segments of ``values`` into a binary column, which Spark treats as opaque bytes."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * values.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary_array(
    column: ArrowColumn, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column that has no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``to_bytes``, but encode mostly small counts as varints (unsigned LEB128)."""
    values = values.astype(np.int64)
    byte_offsets = lengths_to_offsets(
        np.searchsorted(1 << np.arange(7, 63, 7), values, "right") + 1
    )
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        encoded[positions] = (values & 0x7F) | (has_more * 0x80)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_bytes(encoded, byte_offsets[offsets])


def from_varints(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``to_varints`` into values and offsets."""
    encoded, offsets = from_binary_array(column)
    end_positions = np.flatnonzero(encoded < 0x80)
    values = encoded[end_positions].astype(np.int64)
    pending = np.arange(len(end_positions))
    positions = end_positions
    while (has_more := encoded[positions - 1] >= 0x80).any():
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = (values[pending] << 7) | (encoded[positions] & 0x7F)
    return values, np.searchsorted(end_positions, offsets)
