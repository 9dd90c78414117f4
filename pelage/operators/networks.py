"""Neural networks for feature extraction, loaded from a layer table or an ONNX file."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import lru_cache
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators.sharing import SideTable
from pelage.storage import Location

# The layer before the classifier head, whose activations serve as the image's feature vector.
FEATURE_LAYER = "fc2"


class Network(Protocol):
    """A picklable network that returns the activations of the requested ``layers``."""

    layers: tuple[str, ...]

    def __call__(self, tensors: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass on an NHWC batch and return one batch-first output per layer."""


def layer_numbers(layer_table: DataFrame, layers: Sequence[str]) -> list[int]:
    """Look up the ``layer_no`` of each named layer in the layer table."""
    numbers = layer_table.select(
        *(
            F.min(F.when(F.col("layer_name") == name, F.col("layer_no")))
            for name in layers
        )
    ).first()
    if missing_layers := [
        name for name, number in zip(layers, numbers) if number is None
    ]:
        raise ValueError(
            f"The network has no layer named {', '.join(map(repr, missing_layers))}"
        )
    return list(numbers)


class TableNetwork:
    """A network stored as one row per layer; see ``schemas.NETWORK_LAYERS``.

    ``mean_pool`` and ``max_pool`` use non-overlapping ``side`` x ``side`` windows. ``conv`` uses zero
    padding and weights laid out as (row, column, input, output); ``dense`` weights are laid out as
    (input, output). Both apply a ReLU activation.
    """

    def __init__(
        self, layer_table: DataFrame, layers: Sequence[str] = (FEATURE_LAYER,)
    ) -> None:
        self.layers = tuple(layers)
        self._numbers = layer_numbers(layer_table, layers)
        required_layers = layer_table.where(F.col("layer_no") <= max(self._numbers))
        (max_layer_size,) = required_layers.selectExpr(
            "max(size(weights) + size(bias))"
        ).first()
        self._table = SideTable.broadcast(
            required_layers.sort("layer_no"), max_layer_size
        )

    def __call__(self, tensors: np.ndarray) -> list[np.ndarray]:
        outputs = {}
        for layer in self._table.value.batches(1):
            outputs[layer["layer_no"][0].as_py()] = tensors = _apply_layer(
                layer, tensors
            )
        return [outputs[number] for number in self._numbers]


class OnnxNetwork:
    """A pretrained network, such as VGG16, in an ONNX file that all executors can read.

    ``layers`` are names of tensors in the graph; they need not be among its outputs. The model input
    may be channels-first or channels-last. Each Python worker loads the file once and uses one thread.
    """

    def __init__(
        self, spark: SparkSession, path: str, layers: Sequence[str] = (FEATURE_LAYER,)
    ) -> None:
        self.layers = tuple(layers)
        self._file = Location.of(spark, path)
        self._token = uuid.uuid4()
        _create_onnx_session(self._file, self.layers)

    def __call__(self, tensors: np.ndarray) -> list[np.ndarray]:
        session = _get_onnx_session(self._file, self._token, self.layers)
        model_input = session.get_inputs()[0]
        if model_input.shape[1] == 3:
            tensors = np.ascontiguousarray(tensors.transpose(0, 3, 1, 2))
        # ONNX Runtime retains activation memory for its largest batch, and batching gives no speedup on one thread.
        feeds = (
            [tensors]
            if model_input.shape[0] == len(tensors)
            else np.split(tensors, len(tensors))
        )
        results = [
            session.run(list(self.layers), {model_input.name: feed}) for feed in feeds
        ]
        return [np.concatenate(outputs) for outputs in zip(*results)]


def _apply_layer(layer: pa.RecordBatch, inputs: np.ndarray) -> np.ndarray:
    layer_type, kernel_size, n_out = (
        layer[name][0].as_py() for name in ("kind", "side", "n_out")
    )
    if layer_type == "mean_pool":
        return _pool(inputs, kernel_size, np.add) / kernel_size**2
    if layer_type == "max_pool":
        return _pool(inputs, kernel_size, np.maximum)
    if layer_type == "conv":
        padding = (kernel_size // 2, kernel_size // 2)
        padded = np.pad(inputs, ((0, 0), padding, padding, (0, 0)))
        windows = sliding_window_view(
            padded, (kernel_size, kernel_size), axis=(1, 2)
        ).transpose(0, 1, 2, 4, 5, 3)
        inputs = windows.reshape(*inputs.shape[:3], -1)
    elif layer_type == "dense":
        inputs = inputs.reshape(len(inputs), -1)
    else:
        raise ValueError(f"Unknown kind of layer: {layer_type!r}")
    weights, bias = (
        layer[name].flatten().to_numpy().astype(float) for name in ("weights", "bias")
    )
    return np.maximum(
        np.tensordot(inputs, weights.reshape(-1, n_out), axes=1) + bias, 0
    )


def _pool(inputs: np.ndarray, kernel_size: int, reducer: np.ufunc) -> np.ndarray:
    batch_size, height, width, channels = inputs.shape
    out_height = height // kernel_size
    out_width = width // kernel_size
    cropped = inputs[:, : out_height * kernel_size, : out_width * kernel_size]
    pooled_rows = reducer.reduce(
        cropped.reshape(batch_size, out_height, kernel_size, -1), axis=2, dtype=float
    )
    return reducer.reduce(
        pooled_rows.reshape(batch_size, out_height, out_width, kernel_size, channels),
        axis=3,
    )


@lru_cache(maxsize=1)
def _get_onnx_session(file: Location, token: uuid.UUID, layers: tuple[str, ...]) -> Any:
    """Return the worker's cached session. ``token`` is part of the cache key, so a later job reloads the file."""
    return _create_onnx_session(file, layers)


def _create_onnx_session(file: Location, layers: tuple[str, ...]) -> Any:
    import onnxruntime

    # Protocol buffers merge when concatenated, so this suffix adds model.graph.output.name entries.
    extra_outputs = b"".join(
        _encode_protobuf_field(
            7, _encode_protobuf_field(12, _encode_protobuf_field(1, name.encode()))
        )
        for name in layers
    )
    model_bytes = file.read() + extra_outputs
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    try:
        return onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
    except Exception as error:
        raise ValueError(
            f"Cannot cut {file} at {', '.join(layers)}: {error}"
        ) from error


def _encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protocol buffer field."""
    header = [field_number << 3 | 2]
    length = len(payload)
    while length > 0x7F:
        header.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes([*header, length]) + payload
