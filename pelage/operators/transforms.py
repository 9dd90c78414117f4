"""Feature transforms that are fitted on the training items and then applied to all items.

Both transforms append a bias column of ones, since the SVM needs an intercept for centred data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.arrays import from_matrix, to_matrix
from pelage.runtime import ship_package


def map_features(
    items: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply a matrix-to-matrix function to the ``features`` column, one Arrow batch at a time."""
    ship_package(items.sparkSession)

    @F.arrow_udf("array<double>")
    def transform_batch(features: pa.Array) -> pa.Array:
        return from_matrix(transform(to_matrix(features)))

    return items.withColumn("features", transform_batch("features"))


@dataclass(frozen=True)
class Standardizer:
    """Centres each feature and divides it by its population standard deviation."""

    n_items: int
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, dimension: int) -> Standardizer:
        stats_expr = Summarizer.metrics(
            "count", "mean", "variance", "min", "max"
        ).summary(array_to_vector("features"))
        # A grouped aggregation returns no rows on empty input, whereas a global summary would fail.
        summaries = (
            examples.groupBy(F.size("features"))
            .agg(stats_expr.alias("all"))
            .select("all.*")
            .collect()
        )
        if not summaries:
            return cls(0, np.zeros(dimension), np.zeros(dimension))
        ((n_items, *stats),) = summaries
        mean, variance, minimum, maximum = (vector.toArray() for vector in stats)
        return cls(
            n_items,
            mean,
            np.sqrt(variance * (n_items - 1) / n_items) * (minimum < maximum),
        )

    @property
    def dimension(self) -> int:
        """The length of the transformed vectors."""
        return len(self.mean) + 1

    def apply(self, items: DataFrame) -> DataFrame:
        """Standardize ``features``. Features that are constant in the training data become 0."""
        divisor = np.where(self.deviation > 0, self.deviation, np.inf)
        return map_features(
            items, lambda vectors: _append_bias_column((vectors - self.mean) / divisor)
        )


@dataclass(frozen=True)
class PcaProjection:
    """Centres vectors and projects them onto the principal components.

    ``kept_variance`` is the total explained variance ratio, or None if the training data has no variance.
    """

    mean: np.ndarray
    directions: np.ndarray
    kept_variance: float | None

    @classmethod
    def fit(cls, examples: DataFrame, dimension: int, components: int) -> PcaProjection:
        moments = Standardizer.fit(examples, dimension)
        eigenvalues, eigenvectors = np.linalg.eigh(
            _compute_scatter_matrix(examples, moments)
        )
        has_variance = moments.deviation.any()
        variance_ratio = (
            min(float(eigenvalues[-components:].sum() / eigenvalues.sum()), 1.0)
            if has_variance
            else None
        )
        return cls(
            moments.mean, eigenvectors[:, ::-1][:, :components].copy(), variance_ratio
        )

    @property
    def dimension(self) -> int:
        """The length of the transformed vectors."""
        return self.directions.shape[1] + 1

    def apply(self, items: DataFrame) -> DataFrame:
        return map_features(
            items,
            lambda vectors: _append_bias_column(
                (vectors - self.mean) @ self.directions
            ),
        )


def _compute_scatter_matrix(examples: DataFrame, moments: Standardizer) -> np.ndarray:
    """Sum the outer products of the centred vectors. Spark aggregates each matrix row separately."""
    dimension = len(moments.mean)

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dimension, dimension))
        for batch in batches:
            centred = to_matrix(batch["features"]) - moments.mean
            scatter += centred.T @ centred
        yield pa.record_batch(
            {"position": np.arange(dimension), "sums": from_matrix(scatter)}
        )

    if moments.n_items == 0:
        return np.zeros((dimension, dimension))
    ship_package(examples.sparkSession)
    partial_sums = examples.select("features").mapInArrow(
        compute_scatter, "position bigint, sums array<double>"
    )
    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    rows = partial_sums.groupBy("position").agg(sum_expr).toArrow().sort_by("position")
    return to_matrix(rows["sums"].combine_chunks())


def _append_bias_column(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.ones(len(vectors))])
