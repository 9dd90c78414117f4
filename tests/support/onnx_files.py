"""Minimal ONNX models, encoded directly as protobuf so the tests don't depend on the ``onnx`` package."""

from __future__ import annotations

import numpy as np


def build_channel_mean_model(
    weights: np.ndarray, input_shape: tuple[int | str, ...], layer_name: str = "fc2"
) -> bytes:
    """Build a model whose intermediate tensor ``layer_name`` is the per-channel means times ``weights``."""
    spatial_axes = (2, 3) if input_shape[1] == 3 else (1, 2)
    axes = _encode_message((1, "axes"), *((8, axis) for axis in spatial_axes), (20, 7))
    keepdims = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    input_dims = _encode_message(
        *(
            (1, _encode_message((1 if isinstance(d, int) else 2, d)))
            for d in input_shape
        )
    )
    raw_data = weights.astype(np.float32).tobytes()
    graph = _encode_message(
        (2, "colours"),
        (
            11,
            _encode_message(
                (1, "photo"),
                (2, _encode_message((1, _encode_message((1, 1), (2, input_dims))))),
            ),
        ),
        (
            12,
            _encode_message(
                (1, "head"), (2, _encode_message((1, _encode_message((1, 1)))))
            ),
        ),
        (
            5,
            _encode_message(
                *((1, dim) for dim in weights.shape),
                (2, 1),
                (8, "weights"),
                (9, raw_data),
            ),
        ),
        (
            1,
            _encode_message(
                (4, "ReduceMean"), (1, "photo"), (2, "means"), (5, axes), (5, keepdims)
            ),
        ),
        (
            1,
            _encode_message(
                (4, "MatMul"), (1, "means"), (1, "weights"), (2, layer_name)
            ),
        ),
        (1, _encode_message((4, "Softmax"), (1, layer_name), (2, "head"))),
    )
    return _encode_message((1, 8), (8, _encode_message((2, 13))), (7, graph))


def build_model_from_layers(layers: list[dict]) -> bytes:
    """Build a model from convolution, pooling and dense layer rows, naming each output tensor after its layer."""
    graph = []

    def add_node(
        op_type: str, inputs: list[str], output: str = "", **attrs: list[int]
    ) -> str:
        output = output or f"tensor{len(graph)}"
        attr_fields = (
            (5, _encode_message((1, name), *((8, n) for n in values), (20, 7)))
            for name, values in attrs.items()
        )
        graph.append(
            (
                1,
                _encode_message(
                    (4, op_type),
                    *((1, name) for name in inputs),
                    (2, output),
                    *attr_fields,
                ),
            )
        )
        return output

    def add_initializer(values: np.ndarray) -> str:
        name = f"constant{len(graph)}"
        raw_data = values.astype(np.float32).tobytes()
        graph.append(
            (
                5,
                _encode_message(
                    *((1, dim) for dim in values.shape),
                    (2, 1),
                    (8, name),
                    (9, raw_data),
                ),
            )
        )
        return name

    current = add_node("Transpose", ["photo"], perm=[0, 3, 1, 2])
    is_flat = False
    for layer in sorted(layers, key=lambda layer: layer["layer_no"]):
        name, kernel_size, weights, bias = (
            layer["layer_name"],
            layer["side"],
            layer["weights"],
            np.array(layer["bias"]),
        )
        if layer["kind"] == "conv":
            kernel = np.reshape(
                weights, (kernel_size, kernel_size, layer["n_in"], -1)
            ).transpose(3, 2, 0, 1)
            current = add_node(
                "Relu",
                [
                    add_node(
                        "Conv",
                        [current, add_initializer(kernel), add_initializer(bias)],
                        pads=[1] * 4,
                    )
                ],
                name,
            )
        elif layer["kind"] == "dense":
            if not is_flat:
                current = add_node(
                    "Flatten", [add_node("Transpose", [current], perm=[0, 2, 3, 1])]
                )
                is_flat = True
            matrix = add_initializer(np.reshape(weights, (layer["n_in"], -1)))
            current = add_node(
                "Relu",
                [add_node("Gemm", [current, matrix, add_initializer(bias)])],
                name,
            )
        else:
            op_type = "MaxPool" if layer["kind"] == "max_pool" else "AveragePool"
            current = add_node(
                op_type,
                [current],
                name,
                kernel_shape=[kernel_size] * 2,
                strides=[kernel_size] * 2,
            )
    input_dims = _encode_message(
        (1, _encode_message((2, "n"))),
        *((1, _encode_message((1, dim))) for dim in (224, 224, 3)),
    )
    graph.append(
        (
            11,
            _encode_message(
                (1, "photo"),
                (2, _encode_message((1, _encode_message((1, 1), (2, input_dims))))),
            ),
        )
    )
    graph.append(
        (
            12,
            _encode_message(
                (1, current), (2, _encode_message((1, _encode_message((1, 1)))))
            ),
        )
    )
    return _encode_message(
        (1, 8),
        (8, _encode_message((2, 13))),
        (7, _encode_message((2, "layers"), *graph)),
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
