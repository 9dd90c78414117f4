"""Vectorized 64-bit hashing of words and word n-grams over a batch of texts.

Texts are tokenized on ASCII whitespace, and only the letters A to Z are lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pelage.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_TEXT_START = np.uint64(1)
_TEXT_END = np.uint64(2)


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        data, byte_offsets = flatten_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_spans(data.tobytes().lower(), starts, lengths),
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def terminated(self) -> HashedWords:
        """Return a copy with an end-of-text token appended to each text."""
        hashes = np.insert(self.hashes, self.offsets[1:], _TEXT_END)
        return HashedWords(hashes, self.offsets + np.arange(len(self.offsets)))

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one word within each text, using ``fill_value`` for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.lengths > 0]] = fill_value
        return shifted

    def ngrams(self, n: int) -> HashedWords:
        """Hash the n-gram ending at each word, left-padding each text with start-of-text tokens."""
        hashes = self.hashes
        for _ in range(n - 1):
            hashes = self.previous(hashes, _TEXT_START) * _GOLDEN_RATIO_64 + self.hashes
        return HashedWords(hashes, self.offsets)

    def grouping_order(self) -> np.ndarray:
        """Return the word positions, sorted by the high bits of their hash and then by position.

        Sorting packed integer keys is several times faster than ``argsort``. Two hashes that differ only in
        the low bits may interleave, about once in millions, which splits each into several runs.
        """
        index_mask = np.uint64((1 << len(self.hashes).bit_length()) - 1)
        keys = self.hashes & ~index_mask | np.arange(len(self.hashes), dtype=np.uint64)
        keys.sort()
        return (keys & index_mask).view(np.int64)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (term, text index, term frequency) arrays, sorted by term, then text. A term is a hash's high bits."""
        row_mask = np.uint64((1 << len(self.offsets).bit_length()) - 1)
        keys = self.hashes & ~row_mask | self.rows.astype(np.uint64)
        keys.sort()
        starts = run_starts(keys)
        unique_keys = keys[starts]
        return (
            unique_keys & ~row_mask,
            (unique_keys & row_mask).view(np.int64),
            np.diff(starts, append=len(keys)),
        )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values ^ values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = _mix_bits(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * _GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        windows[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    tail_chunks = _mix_bits(_mix_bits(tail_chunks) + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return _mix_bits(hashes)
