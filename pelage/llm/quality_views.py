"""Feature extraction for the two views used to co-train the document quality classifier.

``content`` holds word, character and repetition features. ``metadata`` holds the supplied metadata
columns and page size and layout features. Each view is stored as a compact float16 vector, so the
text is scanned only once.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.arrays import to_matrix
from pelage.llm.batches import (
    Batches,
    flatten_bytes,
    to_binary_array,
    rebatch_by_text_size,
)
from pelage.llm.frames import id_and_text_columns, map_batches
from pelage.llm.words import HashedWords

VIEWS = ("content", "metadata")

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    bytes(range(0x80, 0x100)),
    bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    *(char.encode() for char in string.punctuation),
]
_REPEAT_ORDERS = (1, 2, 4)
_WORD_SLOTS = 64
_FIELD_SLOTS = 48
_NUM_LAYOUT_FEATURES = 6
_VIEW_DIMENSIONS = {
    "content": len(_BYTE_CLASSES) + 2 * len(_REPEAT_ORDERS) + _WORD_SLOTS,
    "metadata": _FIELD_SLOTS + 2 * _NUM_LAYOUT_FEATURES,
}


def extract_document_features(
    docs: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``has_words`` and both feature views for each document. Metadata columns are feature-hashed."""
    hashes = [
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in categorical_cols
    ]
    values = [F.lit(1.0) for _ in categorical_cols]
    for name in numeric_cols:
        value = F.col(name).cast("double")
        is_finite = F.coalesce(F.abs(value) < float("inf"), F.lit(False))
        hashes.append(F.xxhash64(F.lit(name), is_finite))
        values.append(F.when(is_finite, F.asinh(value)).otherwise(1.0))
    input_df = docs.select(
        *id_and_text_columns(id_col, text_col),
        F.array(*hashes).cast("array<long>").alias("slots"),
        F.array(*values).cast("array<double>").alias("values"),
    )
    return map_batches(
        input_df,
        _extract_features,
        "id long, has_words boolean, content binary, metadata binary",
    )


def view_matrix(features: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    column = (
        features[view].combine_chunks()
        if isinstance(features, pa.Table)
        else features[view]
    )
    values = flatten_bytes(column)[0].view(np.float16) if len(column) else np.empty(0)
    return values.reshape(len(column), _VIEW_DIMENSIONS[view]).astype(np.float64)


def _extract_features(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = HashedWords.of(batch["text"])
        data, offsets = flatten_bytes(batch["text"])
        byte_counts = np.array(
            [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
        )
        views = _content_features(words, byte_counts), _metadata_features(
            batch, words.lengths, byte_counts
        )
        packed_views = [
            to_binary_array(
                view.astype(np.float16), 2 * view.shape[1] * np.arange(len(view) + 1)
            )
            for view in views
        ]
        yield pa.record_batch(
            [batch["id"], words.lengths > 0, *packed_views], ["id", "has_words", *VIEWS]
        )


def _content_features(words: HashedWords, byte_counts: np.ndarray) -> np.ndarray:
    n_docs = len(words.lengths)
    n_words = np.maximum(words.lengths, 1)[:, None]
    class_counts = np.column_stack(
        [byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )
    repeat_counts = []
    for order in _REPEAT_ORDERS:
        _, doc_idx, occurrences = words.ngrams(order).postings()
        max_repeats = np.zeros(n_docs, np.int64)
        np.maximum.at(max_repeats, doc_idx, occurrences - 1)
        repeat_counts += [
            words.lengths - np.bincount(doc_idx, minlength=n_docs),
            max_repeats,
        ]
    flat_idx = words.rows * _WORD_SLOTS + (words.hashes % _WORD_SLOTS).view(np.int64)
    bag_of_words = np.bincount(flat_idx, minlength=n_docs * _WORD_SLOTS).reshape(
        n_docs, -1
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.hstack(
            [
                class_counts / n_bytes,
                np.column_stack(repeat_counts) / n_words,
                bag_of_words / n_words,
            ]
        )
    )


def _metadata_features(
    batch: pa.RecordBatch, n_words: np.ndarray, byte_counts: np.ndarray
) -> np.ndarray:
    hashed_features = np.zeros((batch.num_rows, _FIELD_SLOTS))
    indices = (
        np.arange(batch.num_rows)[:, None],
        to_matrix(batch["slots"]) % _FIELD_SLOTS,
    )
    np.add.at(hashed_features, indices, to_matrix(batch["values"]))
    log_size, log_words, log_lines = np.log1p(
        [byte_counts.sum(axis=1), n_words, byte_counts[:, ord("\n")]]
    )
    layout = np.column_stack(
        [
            log_size,
            log_words,
            log_lines,
            log_size - log_words,
            log_size - log_lines,
            log_words - log_lines,
        ]
    )
    return np.hstack([hashed_features, layout, np.square(layout)])
