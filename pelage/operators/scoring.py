"""Scoring and evaluation for binary linear classifiers.

Models are broadcast as a :class:`SideTable`, and each Arrow batch is scored against them by matrix
multiplication. Items are never joined to models or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pelage.arrays import (
    iter_row_slices,
    deterministic_dot,
    group_indices_by_label,
    to_matrix,
)
from pelage.functions.names import REST_LABEL
from pelage.operators.sharing import SideTable
from pelage.operators.sides import LabelSideIndex
from pelage.runtime import materialize

MODELS_PER_PRODUCT = 1024
_VECTORS_PER_MATMUL = 256

_COUNT_COLUMNS = ("n_items", "errors", "n_items1", "errors1")
_METRIC_COLUMNS = (*_COUNT_COLUMNS, "loss", "n_population")


def evaluate(
    items: DataFrame, models: DataFrame, dimension: int, sample: Column | None = None
) -> DataFrame:
    """Evaluate every model on the items of its task, in one pass.

    Adds to ``models`` the counts ``n_items`` and ``errors``, the same counts for ``label1`` items
    only (``n_items1``, ``errors1``), and ``accuracy``, ``error_rate`` and the mean ``hinge_loss``, which
    are null if there are no items. If ``items`` has ``draws``, each model is evaluated only on its own ``draw``.

    If ``sample`` is given, these metrics cover only the items that satisfy that predicate. The same pass
    counts all items of the task in ``n_population``, which only requires sending their labels out of the JVM.
    """
    count_columns = (
        _COUNT_COLUMNS if sample is None else (*_COUNT_COLUMNS, "n_population")
    )
    features = (
        "features"
        if sample is None
        else F.when(sample, F.col("features")).alias("features")
    )
    has_draws = "draws" in items.columns
    model_columns = [
        "model_id",
        "label0",
        "label1",
        "weights",
        *(["draw"] if has_draws else []),
    ]
    broadcast_models = SideTable.broadcast(models.select(*model_columns), dimension)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[pa.Array, np.ndarray]] = {}
        for batch in batches:
            label_groups = _group_vectors_by_label(batch)
            has_vector = _has_vector(batch)
            draws = (
                to_matrix(batch["draws"])
                if has_draws
                else np.ones((len(batch), 1), bool)
            )
            for batch_index, model_batch in enumerate(
                broadcast_models.value.batches(MODELS_PER_PRODUCT)
            ):
                initial = model_batch["model_id"], np.zeros(
                    (len(_METRIC_COLUMNS), len(model_batch))
                )
                sums = totals.setdefault(batch_index, initial)[1]
                draw_indices = (
                    model_batch["draw"].to_numpy()
                    if has_draws
                    else np.zeros(len(model_batch), int)
                )
                for (
                    row_indices,
                    vectors,
                    model_indices,
                    signs,
                    weights,
                ) in _iter_scoring_blocks(label_groups, model_batch):
                    in_draw = draws[row_indices].T[draw_indices[model_indices]]
                    sums[-1, model_indices] += in_draw.sum(axis=1)
                    if len(vectors):
                        sums[:-1, model_indices] += _compute_metrics(
                            weights @ vectors.T,
                            signs,
                            in_draw[:, has_vector[row_indices]],
                        )
        for model_ids, sums in totals.values():
            yield pa.record_batch(
                {"model_id": model_ids} | dict(zip(_METRIC_COLUMNS, sums))
            )

    metrics = (
        items.select("label", features, *(["draws"] if has_draws else []))
        .mapInArrow(
            aggregate_partition,
            ", ".join(
                ["model_id bigint", *(f"{name} double" for name in _METRIC_COLUMNS)]
            ),
        )
        .groupBy("model_id")
        .agg(*(F.expr(f"sum({name}) AS _{name}") for name in _METRIC_COLUMNS))
    )
    return models.join(metrics, "model_id", "left").selectExpr(
        *models.columns,
        *(f"bigint(coalesce(_{name}, 0)) AS {name}" for name in count_columns),
        "try_divide(_n_items - _errors, _n_items) AS accuracy",
        "try_divide(_errors, _n_items) AS error_rate",
        "try_divide(_loss, _n_items) AS hinge_loss",
    )


def evaluate_weight_update(
    items: DataFrame, models: DataFrame, dimension: int
) -> DataFrame:
    """Evaluate each model's ``old_weights`` and ``weights`` in one pass.

    Adds ``n_items``, ``errors_before`` and ``errors_after``.
    """
    pairs = materialize(models.withColumn("_pair", F.monotonically_increasing_id()))
    versions = pairs.selectExpr(
        "_pair",
        "label0",
        "label1",
        "stack(2, 2 * _pair, old_weights, 2 * _pair + 1, weights) AS (model_id, weights)",
    )
    errors = (
        evaluate(items, versions, dimension)
        .groupBy("_pair")
        .agg(
            F.max("n_items").alias("n_items"),
            F.min_by("errors", "model_id").alias("errors_before"),
            F.max_by("errors", "model_id").alias("errors_after"),
        )
    )
    return pairs.join(errors, "_pair").drop("_pair")


def predict(
    items: DataFrame,
    models: DataFrame,
    dimension: int,
    item_columns: Sequence[str] = ("item_id",),
    model_columns: Sequence[str] = ("task_key", "model_id"),
    mistakes_only: bool = False,
) -> DataFrame:
    """Return one prediction per model and item of its task, or only misclassifications if ``mistakes_only``.

    The result has the requested columns plus ``label``, ``label0``, ``label1``, the dot product
    ``margin``, ``predicted_label``, ``actual_label`` and ``correct``.
    """
    items_df = items.select(*item_columns, "label", "features")
    models_df = models.select(*model_columns, "label0", "label1", "weights")
    schema = StructType([*items_df.schema[:-1], *models_df.schema[:-1]]).add(
        "margin", "double"
    )
    broadcast_models = SideTable.broadcast(models_df, dimension)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label_groups = _group_vectors_by_label(batch)
            for model_batch in broadcast_models.value.batches(MODELS_PER_PRODUCT // 8):
                for (
                    row_indices,
                    vectors,
                    model_indices,
                    signs,
                    weights,
                ) in _iter_scoring_blocks(label_groups, model_batch):
                    margins = deterministic_dot(vectors, weights)
                    row_positions, model_positions = np.nonzero(
                        _is_misclassified(margins, signs) | (not mistakes_only)
                    )
                    item_rows = batch.drop_columns("features").take(
                        row_indices[row_positions]
                    )
                    model_rows = model_batch.drop_columns("weights").take(
                        model_indices[model_positions]
                    )
                    yield pa.record_batch(
                        [
                            *item_rows.columns,
                            *model_rows.columns,
                            pa.array(margins[row_positions, model_positions]),
                        ],
                        schema.names,
                    )

    label = F.col("label")
    label0 = F.col("label0")
    label1 = F.col("label1")
    predicted = F.when(F.col("margin") > 0, label1).otherwise(label0)
    actual = F.when((label == label0) | (label == label1), label).otherwise(REST_LABEL)
    return items_df.mapInArrow(score_partition, schema).withColumns(
        {
            "predicted_label": predicted,
            "actual_label": actual,
            "correct": predicted == actual,
        }
    )


def count_errors(items: DataFrame, models: DataFrame, dimension: int) -> DataFrame:
    """Return each item's ``item_id``, ``label``, number of applicable models (``n_models``) and their ``errors``."""
    broadcast_models = SideTable.broadcast(
        models.select("label0", "label1", "weights"), dimension
    )

    def count_item_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label_groups, (n_models, errors) = _group_vectors_by_label(batch), np.zeros(
                (2, len(batch)), np.int64
            )
            for model_batch in broadcast_models.value.batches(MODELS_PER_PRODUCT):
                for (
                    row_indices,
                    vectors,
                    model_indices,
                    signs,
                    weights,
                ) in _iter_scoring_blocks(label_groups, model_batch):
                    n_models[row_indices] += len(model_indices)
                    errors[row_indices] += _is_misclassified(
                        vectors @ weights.T, signs
                    ).sum(axis=1)
            yield batch.drop_columns("features").append_column(
                "n_models", n_models
            ).append_column("errors", errors)

    schema = "item_id string, label string, n_models bigint, errors bigint"
    return items.select("item_id", "label", "features").mapInArrow(
        count_item_errors, schema
    )


def class_scores(items: DataFrame, models: DataFrame, dimension: int) -> DataFrame:
    """Run :func:`predict` for one-vs-rest models, keeping their ``class1``.

    Adds ``score``, signed so that higher values favour ``class1``, and ``positive``, true for items of that class.
    """
    score = F.when(F.col("label0") == REST_LABEL, F.col("margin")).otherwise(
        0.0 - F.col("margin")
    )
    predictions = predict(items, models, dimension, [], ["class1"])
    return predictions.withColumns(
        {"score": score, "positive": F.expr("label = class1")}
    )


def _is_misclassified(margins: np.ndarray, signs: np.ndarray) -> np.ndarray:
    return (margins > 0) != (signs > 0)


def _compute_metrics(
    margins: np.ndarray, signs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute ``_METRIC_COLUMNS``, except ``n_population``, from (model, row) matrices for one class."""
    n_items = mask.sum(axis=1)
    errors = (_is_misclassified(margins, signs[:, None]) & mask).sum(axis=1)
    loss = (np.maximum(1 - signs[:, None] * margins, 0) * mask).sum(axis=1)
    return np.array(
        [n_items, errors, n_items * (signs > 0), errors * (signs > 0), loss]
    )


def _has_vector(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].is_valid().to_numpy(zero_copy_only=False)


def _group_vectors_by_label(
    batch: pa.RecordBatch,
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Split a batch into (label, row indices, non-null vectors) groups small enough for one matrix product."""
    vectors = to_matrix(batch["features"].drop_null())
    has_vector = _has_vector(batch)
    vector_indices = np.cumsum(has_vector) - 1
    return [
        (
            label,
            row_indices,
            vectors[vector_indices[row_indices[has_vector[row_indices]]]],
        )
        for label, class_rows in group_indices_by_label(batch["label"])
        for row_indices in iter_row_slices([class_rows], _VECTORS_PER_MATMUL)
    ]


def _iter_scoring_blocks(
    label_groups: list[tuple[str, np.ndarray, np.ndarray]], models: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each group's row indices and vectors, with the applicable models' indices, label signs and weights."""
    label_index = LabelSideIndex(
        models["label0"].to_pylist(), models["label1"].to_pylist()
    )
    weights = to_matrix(models["weights"])
    for label, row_indices, vectors in label_groups:
        model_indices, signs = label_index.of(label)
        if len(model_indices):
            yield row_indices, vectors, model_indices, signs, weights[model_indices]
