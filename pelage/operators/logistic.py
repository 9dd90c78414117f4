"""Multinomial logistic regression with a duality-gap stopping criterion.

MLlib's solver stops when the loss improves slowly. A few vectors with very large norms can trigger this far
from the optimum, because their loss is nearly non-smooth. This solver smooths their loss by scaling down
their scores, then reduces the smoothing in stages. By duality, each smoothed problem also gives a lower
bound on the true loss. The fit converges only when the true loss on the original rows is close to that bound.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from pelage.operators.blocks import Block, CachedBlocks, cached_blocks
from pelage.operators.lbfgs import minimize
from pelage.runtime import create_local_dataframe

CLASS_MODEL_SCHEMA = "class1 string, weights array<double>, intercept double"

# Smoothing initially applies above this multiple of the typical norm. Each stage raises the threshold by this factor.
_REACH_GROWTH = 4
_MAX_STAGES = 40
_STEPS_PER_STAGE = 2000


def count_by_class(examples: DataFrame) -> dict[str, int]:
    """Return the row count of each class, in byte order. The collected result is no larger than the model."""
    return dict(sorted(examples.groupBy("label").count().collect()))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_logistic(
    examples: DataFrame,
    dimension: int,
    reg_param: float = 0.01,
    tolerance: float = 0.003,
) -> DataFrame:
    """Fit a model whose loss is within a relative ``tolerance`` of the minimum.

    Returns one row per class, or no rows if there are fewer than two classes. The loss is the mean
    cross-entropy plus ``reg_param`` / 2 times the squared L2 norm of the weights.
    Raises ``ArithmeticError`` if the tolerance cannot be reached in double precision.
    """
    spark = examples.sparkSession
    sizes = count_by_class(examples)
    if len(sizes) < 2:
        return create_local_dataframe(spark, [], CLASS_MODEL_SCHEMA)
    with cached_blocks(examples.select("label", "features")) as blocks:
        objective = _LogisticObjective(blocks, sizes, dimension, reg_param)
        weights, intercepts = objective.model(objective.solve(tolerance))
    return create_local_dataframe(
        spark, zip(sizes, weights.tolist(), intercepts.tolist()), CLASS_MODEL_SCHEMA
    )


@dataclass(frozen=True)
class _Model:
    numbers: dict[str, int]
    weights: np.ndarray
    intercepts: np.ndarray


class _LogisticObjective:
    """Regularized logistic loss over a parameter matrix with one row per class.

    Each row holds the class's weights, followed by its score at the centre of the data. That score is scaled
    by the square root of the class frequency, so the loss is about equally sensitive to every class's score.
    """

    def __init__(
        self,
        blocks: CachedBlocks,
        sizes: dict[str, int],
        dimension: int,
        reg_param: float,
    ) -> None:
        self.blocks = blocks
        self.reg_param = reg_param
        self.n_items = sum(sizes.values())
        self.numbers = {label: index for index, label in enumerate(sizes)}
        self.shares = np.array(list(sizes.values())) / self.n_items
        *mean_direction, mean_log_norm = (
            blocks.total(_sum_directions_and_log_norms, dimension, 8 * dimension)
            / self.n_items
        )
        self.centre = np.expm1(mean_log_norm) * np.array(mean_direction)
        self.reach = np.exp(mean_log_norm)
        self.true_loss = self.slack = np.inf

    def model(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[:, :-1],
            params[:, -1] / np.sqrt(self.shares) - params[:, :-1] @ self.centre,
        )

    def solve(self, tolerance: float) -> np.ndarray:
        params = np.zeros((len(self.shares), len(self.centre) + 1))
        params[:, -1] = np.log(self.shares) * np.sqrt(self.shares)
        lower_bound = 0.0
        for _ in range(_MAX_STAGES):
            self.reach *= _REACH_GROWTH
            for params, loss, gradient in islice(
                minimize(self._softened_loss, params), _STEPS_PER_STAGE
            ):
                # The L2 penalty gives a curvature of at least reg_param, which bounds the remaining improvement.
                max_improvement = np.vdot(gradient, gradient) / (2 * self.reg_param)
                lower_bound = max(lower_bound, loss - self.slack - max_improvement)
                if self.true_loss <= (1 + tolerance) * lower_bound:
                    return params
                if max_improvement <= tolerance / 4 * loss:
                    break
        raise ArithmeticError(
            f"The logistic loss stays at {self.true_loss}, and {lower_bound} may be attainable"
        )

    def _softened_loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the smoothed loss and its gradient at ``params``.

        Also updates ``true_loss`` and ``slack``, the smoothing correction to the lower bound.
        """
        model = _Model(self.numbers, *self.model(params))
        means = (
            self.blocks.total(
                partial(_sum_loss_and_gradient, reach=self.reach), model, params.nbytes
            )
            / self.n_items
        )
        penalty = self.reg_param / 2 * np.vdot(model.weights, model.weights)
        loss, self.true_loss, self.slack = means[:3] + [penalty, penalty, 0]
        gradient = means[3:].reshape(params.shape)
        gradient[:, :-1] += (
            self.reg_param * model.weights - gradient[:, -1:] * self.centre
        )
        gradient[:, -1] /= np.sqrt(self.shares)
        return loss, gradient


def _sum_directions_and_log_norms(
    blocks: Iterable[Block], dimension: int
) -> np.ndarray:
    """Sum the unit vectors and log(1 + norm). Both statistics are robust to outliers."""
    sums = np.zeros(dimension + 1)
    for block in blocks:
        vectors = block.dense()
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        sums += block.copies[:, 0] @ np.hstack(
            [vectors / np.where(norms > 0, norms, 1), np.log1p(norms)]
        )
    return sums


def _sum_loss_and_gradient(
    blocks: Iterable[Block], model: _Model, reach: float
) -> np.ndarray:
    """Sum the smoothed loss, true loss, entropy added by smoothing and smoothed gradient into one flat array."""
    loss_terms = np.zeros(3)
    gradient = np.zeros((len(model.weights), model.weights.shape[1] + 1))
    for block in blocks:
        vectors = block.dense()
        sample_weights = block.copies[:, 0]
        label_index = model.numbers[block.label]
        scores = vectors @ model.weights.T + model.intercepts
        scale = reach / np.maximum(np.linalg.norm(vectors, axis=1), reach)
        log_probs = log_softmax(scale[:, None] * scores)
        true_log_probs = log_probs if (scale == 1).all() else log_softmax(scores)
        residuals = np.exp(log_probs)
        loss_terms -= (
            np.array(
                [
                    log_probs[:, label_index],
                    true_log_probs[:, label_index],
                    (1 - scale) * (residuals * log_probs).sum(axis=1),
                ]
            )
            @ sample_weights
        )
        residuals[:, label_index] -= 1
        residuals *= (scale * sample_weights)[:, None]
        gradient += np.column_stack([residuals.T @ vectors, residuals.sum(axis=0)])
    return np.append(loss_terms, gradient)
