"""Varint encoding for counts, with 7 bits per byte. Most counts are small and need one byte instead of eight.

The encoding is big-endian, and the high bit is a continuation bit, set on every byte of a value except the last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pelage.llm.batches import flatten_bytes, lengths_to_offsets, to_binary_array

_VARINT_THRESHOLDS = 1 << 7 * np.arange(1, 9)


def encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ``counts`` as a binary column in which row ``i`` holds ``counts[offsets[i]:offsets[i + 1]]``."""
    lengths = np.ones(len(counts), np.int64)
    multibyte = np.flatnonzero(counts > 0x7F)
    lengths[multibyte] += np.searchsorted(
        _VARINT_THRESHOLDS, counts[multibyte], "right"
    )
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = counts & 0x7F
    for byte_index in range(1, lengths.max(initial=0)):
        multibyte = multibyte[lengths[multibyte] > byte_index]
        data[byte_offsets[multibyte + 1] - 1 - byte_index] = (
            counts[multibyte] >> 7 * byte_index & 0x7F | 0x80
        )
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(column: pa.Array) -> np.ndarray:
    """Decode the varints of all rows into one flat array of counts."""
    data, _ = flatten_bytes(column)
    ends = np.flatnonzero(data < 0x80)
    counts = data[ends].astype(np.int64)
    continuations = np.flatnonzero(data >= 0x80)
    value_ids = continuations - np.arange(len(continuations))
    np.add.at(
        counts,
        value_ids,
        (data[continuations] & 0x7F).astype(np.int64)
        << 7 * (ends[value_ids] - continuations),
    )
    return counts
