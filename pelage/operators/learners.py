"""Multiclass naive Bayes and random forest classifiers.

A linear model is a table with one row per ``class1``, holding its ``weights`` and ``intercept``,
which is the format that :func:`pelage.operators.multiclass.highest_score_rule` expects.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.arrays import group_indices_by_label, to_matrix
from pelage.functions import vectors
from pelage.functions.buckets import DEFAULT_SEED
from pelage.runtime import materialize, ship_package

_FOREST_ROWS_PER_PARTITION = 100_000
_MIN_FOREST_PARTITIONS = 8


def fit_naive_bayes(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit a multinomial naive Bayes model, clipping negative feature values to 0.

    The weights are a class's feature log probabilities and the intercept is its log prior. Training takes
    one pass, in which each partition emits one partial sum per class.
    """
    ship_package(examples.sparkSession)
    partial_sums = examples.select("label", "features").mapInArrow(
        _sum_by_class, "label string, n bigint, sums array<double>"
    )
    sums = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    class_stats = materialize(
        partial_sums.groupBy("label").agg(F.sum("n").alias("n"), sums)
    )
    n_items, n_classes = class_stats.select(F.sum("n"), F.count("*")).first()
    prior = F.try_divide(
        F.col("n") + smoothing, F.lit((n_items or 0) + n_classes * smoothing)
    )
    log_probs = F.transform(
        "sums", lambda total: F.ln((total + smoothing) / F.col("mass"))
    )
    return class_stats.withColumn(
        "mass", vectors.total("sums") + F.size("sums") * smoothing
    ).select(
        F.col("label").alias("class1"),
        log_probs.alias("weights"),
        F.ln(prior).alias("intercept"),
    )


def clip_negatives(values: np.ndarray) -> np.ndarray:
    """Clip negative values to 0, as naive Bayes requires non-negative features."""
    return np.maximum(values, 0)


def predict_with_forest(
    examples: DataFrame,
    df: DataFrame,
    n_examples: int,
    trees: int = 12,
    depth: int = 9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a random forest on ``examples`` and add a ``predicted_class`` column to ``df``.

    Spark seeds the bootstrap per partition. Partitioning and sorting the examples by id, with a partition
    count that depends only on ``n_examples``, makes the forest reproducible across clusters.
    """
    n_partitions = max(
        math.ceil(n_examples / _FOREST_ROWS_PER_PARTITION), _MIN_FOREST_PARTITIONS
    )
    indexed, labels = _index_classes(examples)
    repartitioned = indexed.repartition(n_partitions, "item_id").sortWithinPartitions(
        "item_id"
    )
    forest = RandomForestClassifier(
        labelCol="class_index",
        featuresCol="vector",
        numTrees=trees,
        maxDepth=depth,
        maxBins=8,
        seed=seed,
    ).fit(repartitioned)
    predictions = forest.transform(df.withColumn("vector", array_to_vector("features")))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=labels
    )
    return label_converter.transform(predictions).select(*df.columns, "predicted_class")


def _sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = Counter(), defaultdict(float)
    for batch in batches:
        values = clip_negatives(to_matrix(batch["features"]))
        for label, row_indices in group_indices_by_label(batch["label"]):
            counts[label] += len(row_indices)
            sums[label] += values[row_indices].sum(axis=0)
    if counts:
        yield pa.record_batch(
            {"label": [*counts], "n": [*counts.values()], "sums": [*sums.values()]}
        )


def _index_classes(examples: DataFrame) -> tuple[DataFrame, list[str]]:
    indexer = StringIndexer(
        inputCol="label", outputCol="class_index", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    return (
        indexer_model.transform(examples).withColumn(
            "vector", array_to_vector("features")
        ),
        indexer_model.labels,
    )
