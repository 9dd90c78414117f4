"""Executor-side utilities for Arrow batches and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pelage.settings import MB

Batches = Iterator[pa.RecordBatch]

# Fixed overhead added to each row's text size, so that batches of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 256


def row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy() + np.int64(
        ROW_OVERHEAD_BYTES
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 * MB
) -> Batches:
    """Rebatch rows by ``text`` size, ending each batch with the row that reaches or exceeds ``max_bytes``."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(row_sizes(batch))
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
            start = stop
    if buffered:
        yield pa.concat_batches(buffered)


def group_batches(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Yield one batch per group of consecutive rows with equal values in the integer columns ``keys``."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries, batch.num_rows]):
                yield key_values[start].tolist(), batch.slice(start, stop - start)

    for _, group in groupby(iter_keyed_slices(), lambda keyed_slice: keyed_slice[0]):
        yield pa.concat_batches([batch for _, batch in group])


def as_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose rows are the slices of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the equal-length ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a non-empty sorted array for ``keys``. Return in-bounds indices and a match mask."""
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys


def iter_slices(total: int, size: int) -> Iterator[slice]:
    size = max(size, 1)
    return (slice(start, min(start + size, total)) for start in range(0, total, size))
