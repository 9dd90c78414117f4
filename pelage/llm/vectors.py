"""Load and validate embedding tables for the vector indexes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.arrays import to_matrix
from pelage.llm.batches import iter_slices

VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Embeddings:
    """Rows of ``id`` and ``vector``, split into usable and unusable rows.

    A usable row has a non-null id and a finite, nonzero vector. Only vectors of the same dimension are comparable.
    """

    usable: DataFrame
    unusable: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, id_col: str, vector_col: str, *extra_cols: Column
    ) -> Embeddings:
        rows = df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).alias("vector"),
            *extra_cols,
        )
        # NaN sorts above infinity, and array_contains returns null if there is no match and the array has a null.
        max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
        has_no_nulls = F.array_contains(
            "vector", F.lit(float("inf")).cast("float")
        ).isNotNull()
        is_valid = (
            F.col("id").isNotNull()
            & has_no_nulls
            & (max_abs > 0)
            & (max_abs < float("inf"))
        )
        is_usable = F.coalesce(is_valid, F.lit(False))
        return cls(rows.where(is_usable), rows.where(~is_usable))

    @property
    def vector_type(self) -> str:
        return self.usable.schema["vector"].dataType.simpleString()


def group_by_dimension(df: DataFrame, *aggregates: Column) -> Iterator[tuple]:
    """Yield ``(rows, dimension, row count, *aggregates)`` for each vector dimension with more than one row."""
    dimension_stats = df.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), *aggregates
    )
    for stats in sorted(dimension_stats.where("n > 1").collect()):
        yield df.where(F.size("vector") == stats.length), *stats


def vector_fingerprint() -> Column:
    """Return a 128-bit hash of the ``vector`` column."""
    return F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )


def to_float64_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return to_matrix(vectors).astype(np.float64)


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, so that squaring its values cannot overflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def directions(matrix: np.ndarray) -> np.ndarray:
    """Return the L2-normalized rows as float32."""
    matrix = rescale_rows(matrix)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(0.5)).astype(
        np.float32
    )


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``left[left_idx[i]] . right[right_idx[i]]`` for each ``i``. Equal vectors give bit-identical results."""
    dots = np.empty(len(left_idx))
    for chunk in iter_slices(len(left_idx), VALUES_PER_CHUNK // 16 // left.shape[1]):
        dots[chunk] = np.einsum(
            "id,id->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return dots
