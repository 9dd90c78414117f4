"""Training state and the two phases of an SGD iteration: gradient aggregation and weight update."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from pelage.functions.buckets import DEFAULT_SEED
from pelage.operators.blocks import Block
from pelage.operators.sides import LabelSideIndex

SAMPLE_KEY_SPACE = 1 << 32


@dataclass(frozen=True)
class Sample:
    """A mini-batch, defined as a contiguous range of item keys on a hash ring.

    A random start gives every item the same inclusion probability, independent of earlier samples,
    while still allowing the items of a sample to be stored contiguously.
    """

    start: int = 0
    length: int = SAMPLE_KEY_SPACE

    def of(self, block: Block) -> Block:
        return (
            block
            if self.length == SAMPLE_KEY_SPACE
            else block.where((block.keys - self.start) % SAMPLE_KEY_SPACE < self.length)
        )

    def sectors(self, n_sectors: int) -> list[int]:
        """Return the sectors this sample overlaps when the ring is split into ``n_sectors`` equal key ranges."""
        first, last = (
            key * n_sectors // SAMPLE_KEY_SPACE
            for key in (self.start, self.start + self.length - 1)
        )
        return sorted({sector % n_sectors for sector in range(first, last + 1)})


@dataclass(frozen=True)
class Schedule:
    """Training settings shared by all fits in a run.

    A model snapshot is taken at each iteration count in ``stops``. From the second iteration on, a fit
    stops early once its update norm is below ``tolerance * max(norm(weights), 1)``. If ``batch_fraction``
    is below 1, every iteration samples a new mini-batch using ``seed``.
    """

    stops: tuple[int, ...]
    tolerance: float = 0.001
    batch_fraction: float = 1.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not self.stops or min(self.stops) < 1:
            raise ValueError(f"Iteration counts must be positive: {self.stops}")
        if not 0 < self.batch_fraction <= 1:
            raise ValueError(
                f"The batch fraction must lie in (0, 1]: {self.batch_fraction}"
            )

    @property
    def is_sampled(self) -> bool:
        return self.batch_fraction < 1

    def key(self, id_column: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), id_column), F.lit(SAMPLE_KEY_SPACE))

    def sample(self, iteration: int) -> Sample:
        start = np.random.default_rng([self.seed % 2**64, iteration]).integers(
            SAMPLE_KEY_SPACE
        )
        return Sample(int(start), math.ceil(self.batch_fraction * SAMPLE_KEY_SPACE))


@dataclass(frozen=True)
class FitState:
    """Columnar training state, with one entry per fit in each array."""

    label0: np.ndarray
    label1: np.ndarray
    draw: np.ndarray
    cost0: np.ndarray
    cost1: np.ndarray
    step_size: np.ndarray
    reg_param: np.ndarray
    iterations_run: np.ndarray
    converged: np.ndarray
    weights: np.ndarray

    def take(self, numbers: np.ndarray) -> FitState:
        return FitState(
            **{name: column[numbers] for name, column in vars(self).items()}
        )

    def put(self, numbers: np.ndarray, fits: FitState) -> None:
        for name, column in vars(self).items():
            column[numbers] = getattr(fits, name)

    def due(self, schedule: Schedule) -> np.ndarray:
        """Return the indices of the unfinished fits with the fewest completed iterations."""
        last_iteration = max(schedule.stops) - 1
        min_iterations = self.iterations_run[~self.converged].min(
            initial=last_iteration
        )
        return np.flatnonzero(~self.converged & (self.iterations_run == min_iterations))

    def stepped(self, hinge_sums: np.ndarray, tolerance: float) -> FitState:
        """Return the state after one SGD step using ``hinge_sums``. An empty sample leaves the weights unchanged."""
        neg_gradient_sums = hinge_sums[:, :-1]
        batch_sizes = hinge_sums[:, -1]
        iteration = self.iterations_run + 1
        learning_rate = (batch_sizes > 0) * self.step_size / np.sqrt(iteration)
        decayed_weights = (1 - learning_rate * self.reg_param)[:, None] * self.weights
        weights = (
            decayed_weights
            + (learning_rate / np.maximum(batch_sizes, 1))[:, None] * neg_gradient_sums
        )
        update_norm = np.linalg.norm(weights - self.weights, axis=1)
        weight_norm = np.linalg.norm(weights, axis=1)
        converged = (
            (iteration >= 2)
            & (batch_sizes > 0)
            & (update_norm < tolerance * np.maximum(weight_norm, 1))
        )
        return replace(
            self, weights=weights, iterations_run=iteration, converged=converged
        )


def compute_hinge_sums(
    blocks: Iterable[Block], fits: FitState, sample: Sample
) -> np.ndarray:
    """Return one row per fit: the signed, class-weighted sum of margin-violating vectors, then the item count."""
    lookup_fits = cache(LabelSideIndex(fits.label0, fits.label1).of)
    sums = np.zeros((len(fits.weights), fits.weights.shape[1] + 1))
    for block in map(sample.of, blocks):
        fit_indices, signs = lookup_fits(block.label)
        if len(fit_indices) and len(block):
            vectors = block.dense()
            counts = block.copies.T[fits.draw[fit_indices]]
            violations = counts * (
                (signs[:, None] * fits.weights[fit_indices]) @ vectors.T < 1
            )
            is_violator = violations.any(axis=0)
            costs = np.where(
                signs > 0, fits.cost1[fit_indices], -fits.cost0[fit_indices]
            )
            sums[fit_indices, :-1] += costs[:, None] * (
                violations[:, is_violator].astype(float) @ vectors[is_violator]
            )
            sums[fit_indices, -1] += counts.sum(axis=1)
    return sums
