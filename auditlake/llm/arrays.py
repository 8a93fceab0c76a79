"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20

RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one flat array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first position and each position where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def deduplicate_within_rows(values: np.ndarray, offsets: np.ndarray) -> RaggedArray:
    """Sort and deduplicate the values within each row."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[:-1][np.diff(offsets) > 0]] = True
    return select(values, offsets, is_first)


def select(values: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> RaggedArray:
    """Filter the values by ``mask`` and recompute the row offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def from_binary(rows: pa.Array, dtype: np.typing.DTypeLike = np.uint8) -> RaggedArray:
    """View binary or string values as a ragged array of ``dtype``. Nulls become empty rows."""
    rows = rows.cast(pa.large_binary())
    if rows.null_count:
        rows = rows.fill_null(b"")
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per row."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(rows: pa.Array) -> RaggedArray:
    """Convert an Arrow list array to a ragged array. Nulls become empty rows."""
    lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
    return rows.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))


def balanced_slices(sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into slices of total size near ``limit``, exceeding it by at most one row."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes, dtype=np.int64) // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each binary or string value, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def balanced_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches, which are sized by row count, by the byte size of ``column``."""
    for batch in batches:
        for row_slice in balanced_slices(byte_lengths(batch[column]) + 1, limit):
            yield batch[row_slice]
