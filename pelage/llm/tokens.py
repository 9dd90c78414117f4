"""Batch tokenization using a Hugging Face ``tokenizers`` JSON definition."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from pelage.llm.batches import (
    as_numpy,
    flatten_bytes,
    lengths_to_offsets,
    to_binary_array,
)
from pelage.settings import MB

_CHUNKS_PER_BATCH = 256
_MAX_CACHE_BYTES = 40 * MB
_ID_LIST_TYPE = pa.large_list(pa.uint32())
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class Encoder:
    """Tokenizes full texts without adding special tokens. Special tokens in the input are treated as plain text.

    A byte-level tokenizer never merges across word boundaries, so texts are split at word ends and each
    distinct chunk is encoded once, which produces the same ids much faster. Chunks are cached across batches
    until the cache is full. Frequent chunks tend to appear early, so they end up cached.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _token_byte_lengths(self.tokenizer)
        self.known_chunks = pa.array([], pa.binary())
        self.known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Texts must be valid UTF-8; nulls are treated as empty."""
        data, offsets = flatten_bytes(texts)
        if self.token_bytes is None:
            ids = self._encode_each(to_binary_array(data, offsets))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of_distinct(chunks.dictionary).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
        )

    def _ids_of_distinct(self, chunks: pa.Array) -> pa.LargeListArray:
        """Return token ids for distinct chunks, encoding only the cache misses.

        The lookup builds its hash table from ``chunks``, which is much smaller than the cache.
        """
        match_idx = pc.index_in(self.known_chunks, value_set=chunks)
        cache_idx = np.full(len(chunks), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = np.flatnonzero(
            as_numpy(match_idx.is_valid())
        )
        cache_misses = chunks.filter(cache_idx < 0)
        ids = self.known_ids
        if len(cache_misses):
            cache_idx[cache_idx < 0] = len(ids) + np.arange(len(cache_misses))
            ids = pa.concat_arrays([ids, self._encode_chunks(cache_misses)])
            if (
                self.known_chunks.nbytes + cache_misses.nbytes + ids.nbytes
                <= _MAX_CACHE_BYTES
            ):
                self.known_chunks, self.known_ids = (
                    pa.concat_arrays([self.known_chunks, cache_misses]),
                    ids,
                )
        return ids.take(cache_idx)

    def _encode_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        """Encode chunks, concatenating those separated by a word boundary to amortize per-call overhead."""
        data, offsets = flatten_bytes(chunks)
        is_batch_boundary = ~_word_end_mask(data)[offsets]
        is_batch_boundary[::_CHUNKS_PER_BATCH] = True
        ids = self._encode_each(
            to_binary_array(data, offsets[is_batch_boundary])
        ).values.to_numpy()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self.tokenizer.encode_batch_fast
        ids = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, _ID_LIST_TYPE)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return (
        np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
            np.int32
        )
        if is_plain_bpe
        else None
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark word ends: spaces after definite non-whitespace, and non-alphanumeric ASCII after a letter or digit."""
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    is_word_end[2:] &= data[:-1] != 0xC2
    is_word_end[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_alphanumeric = _IS_ALPHANUMERIC[data]
    is_word_end[1:-1] |= is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    return is_word_end
