"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic model uses text content features, and the other uses metadata columns and layout
features. In each round, each model adds high-confidence pseudo-labels to the other's training
set. Both are then calibrated on ground-truth labels and combined into a single probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.arrays import from_matrix
from pelage.llm.batches import Batches, as_numpy
from pelage.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    map_batches,
    stratified_sample,
)
from pelage.llm.quality_views import VIEWS, extract_document_features, view_matrix
from pelage.runtime import materialize

_FOLDS = 5
_PSEUDO_LABEL_WEIGHT = 0.5
# Prevents standardisation from amplifying low-variance features.
_MIN_SCALE = 0.05
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model that clips features to their training range to avoid extrapolation."""

    weights: np.ndarray
    bias: float
    lowest: np.ndarray | float = 0.0
    highest: np.ndarray | float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray | float = 1.0,
        ridge: float = 1.0,
    ) -> LogisticModel:
        """Fit ridge logistic regression on standardised features using damped Newton steps."""
        if not len(targets):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + _MIN_SCALE
        design = np.column_stack([(features - mean) / scale, np.ones(len(targets))])
        penalty = np.append(np.full(len(mean), ridge), 0.01)

        def loss(params: np.ndarray) -> float:
            logits = design @ params
            return (
                np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
                + penalty @ params**2 / 2
            )

        params = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(design @ params)
            gradient = design.T @ (weights * (probs - targets)) + penalty * params
            weighted_design = design * np.sqrt(weights * probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if step @ gradient < 1e-6:
                break
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
        coefs = params[:-1] / scale
        return cls(
            coefs,
            float(params[-1] - coefs @ mean),
            features.min(axis=0),
            features.max(axis=0),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            np.einsum("id,d->i", features.clip(self.lowest, self.highest), self.weights)
            + self.bias
        )

    def followed_by(self, calibrator: LogisticModel) -> LogisticModel:
        (slope,) = calibrator.weights
        return replace(
            self, weights=slope * self.weights, bias=slope * self.bias + calibrator.bias
        )


class _ViewTrainingSet:
    """Training set for one view: the labelled sample, followed by rows pseudo-labelled by the other view."""

    def __init__(self, view: str, labelled: pa.Table):
        self.view = view
        self.n_labelled = labelled.num_rows
        self.features = view_matrix(labelled, view)
        self.targets = labelled["label"].to_numpy()
        self.taught_ids = np.empty(0, np.int64)

    def learn(self, pseudo_labelled: pa.Table) -> None:
        self.features = np.vstack(
            [self.features, view_matrix(pseudo_labelled, self.view)]
        )
        self.targets = np.append(self.targets, pseudo_labelled["label"].to_numpy())
        self.taught_ids = np.append(self.taught_ids, pseudo_labelled["id"].to_numpy())

    def fit(self, held_out_rows: Sequence[int] = ()) -> LogisticModel:
        train_rows = np.delete(
            np.arange(len(self.targets)), np.asarray(held_out_rows, int)
        )
        weights = np.where(train_rows < self.n_labelled, 1.0, _PSEUDO_LABEL_WEIGHT)
        return LogisticModel.fit(
            self.features[train_rows], self.targets[train_rows], weights
        )

    def held_out_logits(self) -> np.ndarray:
        """Return out-of-fold logits for the labelled rows as a column vector."""
        logits = np.empty((self.n_labelled, 1))
        for fold in range(_FOLDS):
            fold_rows = np.arange(fold, self.n_labelled, _FOLDS)
            logits[fold_rows, 0] = self.fit(fold_rows).logits(self.features[fold_rows])
        return logits


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_rounds: int = 3,
    growth: float = 0.1,
    min_confidence: float = 0.95,
    max_labelled: int = 10_000,
    threshold: float = 0.5,
    categorical_cols: Sequence[str] = ("source", "lang"),
    numeric_cols: Sequence[str] = ("n_chars",),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Score all documents, training on those that ``labels`` marks as good (1) or bad (0).

    Returns one row per input row: the id, ``score`` (the probability of being good), ``kept`` (whether the score
    is at least ``threshold``), and the calibrated ``content_score`` and ``metadata_score`` of the two views.

    Training starts from a sample of at most ``max_labelled`` labelled documents. In each of ``n_rounds`` rounds,
    each view pseudo-labels the unlabelled documents on which it reaches ``min_confidence``. The other view trains
    on a stratified sample of those, ``growth`` times the size of the initial sample and with the same class balance.

    Null and conflicting labels are ignored, and null metadata is treated as a regular value. Null or
    blank text scores 0. If there are no labels, all other documents score 0.5.
    """
    resolved_labels = (
        labels.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).cast("int").alias("label"),
        )
        .where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("label"))
    )
    features_df = extract_document_features(
        docs, categorical_cols, numeric_cols, id_col, text_col
    )
    features_df = materialize(
        features_df.join(broadcast_if_small(resolved_labels), "id", "left")
    )
    labelled_df = features_df.where("has_words and label is not null")
    unlabelled_df = features_df.where("has_words and label is null")
    labelled_sample = bounded_sample(labelled_df, labelled_df.count(), max_labelled)
    training_sets = [_ViewTrainingSet(view, labelled_sample) for view in VIEWS]

    class_counts = np.bincount(labelled_sample["label"].to_numpy(), minlength=2)
    quotas = [math.ceil(growth * count) for count in class_counts]
    for _ in range(n_rounds if class_counts.all() else 0):
        _exchange_pseudo_labels(training_sets, unlabelled_df, quotas, min_confidence)

    # Platt's smoothed targets keep the logits finite when the classes are separable.
    targets = np.array([1 / (class_counts[0] + 2), 1 - 1 / (class_counts[1] + 2)])[
        labelled_sample["label"].to_numpy()
    ]
    models, calibrated_logits = [], []
    for training_set in training_sets:
        logits = training_set.held_out_logits()
        calibrator = LogisticModel.fit(logits, targets, ridge=0.01)
        models.append(training_set.fit().followed_by(calibrator))
        calibrated_logits.append(calibrator.logits(logits))
    combiner = LogisticModel.fit(
        np.column_stack(calibrated_logits), targets, ridge=0.01
    )

    schema = "id long, score double, content_score double, metadata_score double"
    scored_df = map_batches(
        features_df, _score_batches, schema, models=models, combiner=combiner
    )
    meets_threshold = (F.col("score") >= threshold).alias("kept")
    return scored_df.select(
        F.col("id").alias(id_col),
        "score",
        meets_threshold,
        "content_score",
        "metadata_score",
    )


def _exchange_pseudo_labels(
    training_sets: Sequence[_ViewTrainingSet],
    unlabelled_df: DataFrame,
    quotas: Sequence[int],
    min_confidence: float,
) -> None:
    """Add each view's confident pseudo-labels to the other's training set, unless the other confidently disagrees."""
    models = [dataset.fit() for dataset in training_sets]
    pseudo_labelled_ids = [dataset.taught_ids for dataset in training_sets]
    min_margin = math.log(min_confidence / (1 - min_confidence))

    @F.arrow_udf("array<int>")
    def label_by_view(ids: pa.Array, *views: pa.Array) -> pa.Array:
        batch = pa.record_batch(dict(zip(VIEWS, views)))
        logits = np.column_stack(
            [
                model.logits(view_matrix(batch, view))
                for view, model in zip(VIEWS, models)
            ]
        )
        predictions = np.sign(logits) * (np.abs(logits) >= min_margin)
        is_unseen = np.column_stack(
            [
                ~np.isin(ids.to_numpy(), seen_ids)
                for seen_ids in reversed(pseudo_labelled_ids)
            ]
        )
        is_candidate = (
            (predictions != 0) & (predictions != -predictions[:, ::-1]) & is_unseen
        )
        return from_matrix(np.where(is_candidate, predictions > 0, -1), pa.int32())

    labels = F.posexplode(label_by_view("id", *VIEWS)).alias("view", "label")
    candidates_df = (
        unlabelled_df.dropna(subset="id")
        .select("id", *VIEWS, labels)
        .where("label >= 0")
    )
    strata = {
        "teacher": F.lit(list(VIEWS))[F.col("view")],
        "stratum": 2 * F.col("view") + F.col("label"),
    }
    pseudo_labelled = stratified_sample(
        candidates_df.withColumns(strata), [*quotas, *quotas]
    )
    for dataset in training_sets:
        dataset.learn(
            pseudo_labelled.filter(
                pseudo_labelled["teacher"].to_numpy() != dataset.view
            )
        )


def _score_batches(
    batches: Batches, models: Sequence[LogisticModel], combiner: LogisticModel
) -> Batches:
    for batch in batches:
        view_logits = [
            model.logits(view_matrix(batch, view)) for view, model in zip(VIEWS, models)
        ]
        logits = [combiner.logits(np.column_stack(view_logits)), *view_logits]
        scores = [
            _sigmoid(model_logits) * as_numpy(batch["has_words"])
            for model_logits in logits
        ]
        yield pa.record_batch(
            [batch["id"], *scores], ["id", "score", "content_score", "metadata_score"]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
