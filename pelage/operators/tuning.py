"""Fine-tune a network's final dense layers together with a new classification head."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame

from pelage.operators.blocks import Block, cached_blocks
from pelage.operators.lbfgs import minimize
from pelage.operators.logistic import log_softmax

# Each dense layer is a weight matrix with one row per input, plus a final bias row.
Layers = Sequence[np.ndarray]


def apply_dense(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    """Run a forward pass and return the inputs followed by each layer's ReLU activations."""
    activations = [inputs]
    for layer in layers:
        activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
    return activations


def tune_dense_layers(
    examples: DataFrame,
    class_sizes: dict[str, int],
    layers: Layers,
    max_iter: int = 150,
    reg_param: float = 0.003,
) -> list[np.ndarray]:
    """Return the fine-tuned ``layers`` followed by a classification head that outputs class logits.

    The loss is the mean cross-entropy over all examples, plus ``reg_param`` / 2 times the squared
    distance from the initial weights. The head is initialized to zero, so training is deterministic.
    """
    init_layers = [*layers, np.zeros((layers[-1].shape[1] + 1, len(class_sizes)))]
    init_params = np.concatenate(init_layers, axis=None)
    offsets = np.cumsum([layer.size for layer in init_layers])
    aggregate = partial(
        _compute_loss_and_gradient,
        numbers={label: index for index, label in enumerate(class_sizes)},
    )

    def build_layers(delta: np.ndarray) -> list[np.ndarray]:
        return [
            part.reshape(layer.shape)
            for part, layer in zip(np.split(init_params + delta, offsets), init_layers)
        ]

    with cached_blocks(examples.select("label", "features")) as blocks:

        def compute_objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
            means = blocks.total(aggregate, build_layers(delta), delta.nbytes) / sum(
                class_sizes.values()
            )
            return (
                means[0] + reg_param / 2 * delta @ delta,
                means[1:] + reg_param * delta,
            )

        ((delta, _, _),) = deque(
            islice(
                minimize(compute_objective, np.zeros(len(init_params))), max_iter + 1
            ),
            maxlen=1,
        )
    return build_layers(delta)


def _compute_loss_and_gradient(
    blocks: Iterable[Block], layers: Layers, numbers: dict[str, int]
) -> np.ndarray:
    """Return a flat array of the summed cross-entropy loss followed by its backpropagated gradient."""
    loss = 0.0
    gradients = [np.zeros_like(layer) for layer in layers]
    for block in blocks:
        activations = apply_dense(layers[:-1], block.dense())
        counts = block.copies[:, :1]
        target = numbers[block.label]
        log_probs = log_softmax(activations[-1] @ layers[-1][:-1] + layers[-1][-1])
        loss -= log_probs[:, target] @ counts[:, 0]
        grad_output = np.exp(log_probs) * counts
        grad_output[:, target] -= counts[:, 0]
        for layer, gradient, layer_inputs in reversed(
            list(zip(layers, gradients, activations))
        ):
            gradient[:-1] += layer_inputs.T @ grad_output
            gradient[-1] += grad_output.sum(axis=0)
            grad_output = grad_output @ layer[:-1].T * (layer_inputs > 0)
    return np.concatenate([loss, *gradients], axis=None)
