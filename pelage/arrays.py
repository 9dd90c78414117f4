"""Executor-side conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch, np.ndarray)


def iter_row_slices(batches: Iterable[Rows], max_rows: int) -> Iterator[Rows]:
    """Yield zero-copy slices of at most ``max_rows`` rows, preserving row order."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch[start : start + max_rows]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """View a column of equal-length vectors without nulls as a matrix with one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(
    matrix: np.ndarray, element_type: pa.DataType | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), element_type))


def group_indices_by_label(labels: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Return a ``(label, row indices)`` pair for each distinct label."""
    encoded = labels.dictionary_encode()
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), groups)


def deterministic_dot(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``vectors @ weights.T`` with bitwise-identical results for identical inputs.

    BLAS rounding depends on a row's position in the batch, which would break ties between
    duplicate vectors or models nondeterministically.
    """
    return np.einsum(
        "id,md->im", np.ascontiguousarray(vectors), np.ascontiguousarray(weights)
    )
