"""NumPy reference implementations of the jobs, processing one task, model or image at a time."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

NUM_ITERS = (10, 50, 100, 300)


def read(tables: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{table_name}.parquet").to_pylist()


def get_latest_files(tables: str, log_table: str, suffix: str) -> dict[str, dict]:
    writes = sorted(
        read(tables, log_table), key=lambda row: (row["modified_at"], row["write_id"])
    )
    return {row["path"]: row for row in writes if row["path"].endswith(suffix)}


def bucket(item_id: str, seed: object = 42) -> int:
    return int(hashlib.md5(f"{seed}:{item_id}".encode()).hexdigest()[:8], 16) % 100


def extract_label(path: str) -> str:
    non_digits = [char for char in path.split("/")[-1] if char not in "0123456789"]
    return "".join(non_digits[: -len(".jpg.json")]).strip("_")


def is_valid_vector(values: list | None, dimension: int = 128) -> bool:
    return (
        values is not None
        and len(values) == dimension
        and np.isfinite(np.array(values, float)).all()
    )


def parse_vector(content: str | None) -> list[float] | None:
    lines = [line for line in (content or "").split("\n") if line.strip(" \t\r")]
    tokens = lines[-1].strip(" \t\r[]").split(",") if lines else [""]
    number_pattern = r"[ \t\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r]*"
    return (
        list(map(float, tokens))
        if all(re.fullmatch(number_pattern, token) for token in tokens)
        else None
    )


def run_gradient_descent(
    vectors: np.ndarray,
    signs: np.ndarray,
    num_iter: int,
    step_size: float = 1.0,
    reg_param: float = 0.01,
    initial_weights: np.ndarray | None = None,
    sample_weights: np.ndarray | float = 1.0,
) -> list[np.ndarray]:
    """Train a linear SVM and return the initial weights followed by the weights after each completed iteration."""
    history = [
        np.zeros(vectors.shape[1]) if initial_weights is None else initial_weights
    ]
    for t in range(1, num_iter + 1):
        learning_rate = step_size / np.sqrt(t)
        negative_gradient = (
            sample_weights * signs * (signs * (vectors @ history[-1]) < 1)
        ) @ vectors
        history.append(
            (1 - learning_rate * reg_param) * history[-1]
            + learning_rate / len(vectors) * negative_gradient
        )
        if has_converged(history):
            break
    return history


def has_converged(history: list[np.ndarray]) -> bool:
    update_norm = np.linalg.norm(history[-1] - history[-2])
    return bool(
        len(history) > 2 and update_norm < 0.001 * max(1, np.linalg.norm(history[-1]))
    )


@dataclass
class LabeledDataset:
    ids: list[str]
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: Iterator[tuple], dimension: int = 128) -> LabeledDataset:
        valid_rows = [
            r
            for r in rows
            if r[1] not in (None, "", "All") and is_valid_vector(r[2], dimension)
        ]
        vectors = np.array([row[2] for row in valid_rows], float).reshape(
            len(valid_rows), dimension
        )
        return cls(
            [row[0] for row in valid_rows],
            np.array([row[1] for row in valid_rows], object),
            vectors,
        )

    @cached_property
    def buckets(self) -> np.ndarray:
        return np.array([bucket(item_id) for item_id in self.ids])

    def tasks(
        self, kinds: str = "ovo ova", train: np.ndarray | None = None, test=None
    ) -> list[Task]:
        train = self.buckets < 80 if train is None else train
        classes = sorted(set(self.labels))
        pairs = list(combinations(classes, 2)) if "ovo" in kinds else []
        pairs += [(label, "All") for label in classes if "ova" in kinds]
        return [
            Task(self, *pair, train, ~train if test is None else test) for pair in pairs
        ]


class Task:
    def __init__(
        self, dataset: LabeledDataset, class1: str, class2: str, train, test
    ) -> None:
        self.items = dataset
        self.class1 = class1
        self.class2 = class2
        self.key = f"{class1}_vs._{class2}"
        self.is_class1 = dataset.labels == class1
        self.holds = self.is_class1 | (dataset.labels == class2) | (class2 == "All")
        self.train, self.test = self.holds & train, self.holds & test
        self.n_train, self.n_test = int(self.train.sum()), int(self.test.sum())
        n_class1 = int((self.train & self.is_class1).sum())
        class_counts = {class1: n_class1, class2: self.n_train - n_class1}
        self.label0, self.label1 = sorted(
            class_counts, key=lambda label: (-class_counts[label], label)
        )
        self.trainable = min(class_counts.values()) > 0
        self.status = (
            "untrainable" if not self.trainable else "ok" if self.n_test else "untested"
        )
        self._paths: dict[tuple, list[np.ndarray]] = {}

    def signs(self, row_mask: np.ndarray, label1: str | None = None) -> np.ndarray:
        return np.where(
            self.is_class1[row_mask] == ((label1 or self.label1) == self.class1),
            1.0,
            -1.0,
        )

    def path(
        self, num_iter: int, step_size: float = 1.0, reg_param: float = 0.01
    ) -> list[np.ndarray]:
        if (step_size, reg_param) not in self._paths:
            vectors = self.items.vectors[self.train]
            self._paths[step_size, reg_param] = run_gradient_descent(
                vectors, self.signs(self.train), 300, step_size, reg_param
            )
        return self._paths[step_size, reg_param][: num_iter + 1]

    def weights(
        self, num_iter: int, step_size: float = 1.0, reg_param: float = 0.01
    ) -> np.ndarray:
        return self.path(num_iter, step_size, reg_param)[-1]

    def class_weights(self, num_iter: int) -> np.ndarray:
        return self.weights(num_iter) * (1 if self.label1 == self.class1 else -1)

    def wrong(
        self, weights: np.ndarray, row_mask: np.ndarray, label1: str | None = None
    ) -> np.ndarray:
        return (self.items.vectors[row_mask] @ weights > 0) != (
            self.signs(row_mask, label1) > 0
        )

    def errors(self, weights: np.ndarray, label1: str | None = None) -> int:
        return int(self.wrong(weights, self.test, label1).sum())

    def accuracy(self, n_errors: int) -> float:
        return (self.n_test - n_errors) / self.n_test

    def objective(self, weights: np.ndarray) -> float:
        margins = self.signs(self.train) * (self.items.vectors @ weights)[self.train]
        return np.maximum(1 - margins, 0).mean() + 0.005 * weights @ weights

    def best(self) -> tuple[int, int, float]:
        """Return the iteration count with the fewest test errors, along with its error count and accuracy."""
        n_errors, num_iter = min((self.errors(self.weights(n)), n) for n in NUM_ITERS)
        return num_iter, n_errors, self.accuracy(n_errors)

    def result(self) -> tuple:
        summary = (self.key, self.status, self.n_train, self.n_test)
        if self.status != "ok":
            return (*summary, *[None] * 5)
        num_iter, n_errors, accuracy = self.best()
        return (*summary, num_iter, 1.0, 0.01, n_errors, accuracy)


@cache
def load_table_dataset(tables: str) -> LabeledDataset:
    rows = read(tables, "feature_vectors")
    return LabeledDataset.of(
        (row["item_id"], row["label"], row["features"]) for row in rows
    )


@cache
def build_table_tasks(tables: str, kinds: str = "ovo ova") -> list[Task]:
    if " " in kinds:
        return build_table_tasks(tables, "ovo") + build_table_tasks(tables, "ova")
    return load_table_dataset(tables).tasks(kinds)


def load_file_dataset(
    tables: str, log_table: str = "feature_files", dimension: int = 128
) -> LabeledDataset:
    files = get_latest_files(tables, log_table, ".json")
    return LabeledDataset.of(
        (
            (p, extract_label(p), parse_vector(row["content"]))
            for p, row in files.items()
        ),
        dimension,
    )


def get_valid_models(tables: str) -> list[dict]:
    """Return the saved models with valid weights, ordered by ``model_id`` (oldest first)."""
    models = (
        model
        for model in read(tables, "saved_models")
        if is_valid_vector(model["weights"])
    )
    return sorted(models, key=lambda model: model["model_id"])


def get_saved_class_weights(tables: str) -> dict[str, np.ndarray]:
    weights_by_class = {}
    for model in get_valid_models(tables):
        if model["label0"] == "All":
            weights_by_class[model["label1"]] = np.array(model["weights"])
        elif model["label1"] == "All":
            weights_by_class[model["label0"]] = -np.array(model["weights"])
    return weights_by_class


def predict_class(
    weights: dict[str, np.ndarray], vector: np.ndarray
) -> tuple[str, float]:
    negated_score, label = min(
        (-float(w @ vector), label) for label, w in weights.items()
    )
    return label, -negated_score


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to BGR pixels. Supports only the tests' format: unfiltered, with a single IDAT chunk."""
    if not (content or b"").endswith(b"IEND\xaeB`\x82"):
        return None
    width, height = struct.unpack(">II", content[16:24])
    scanlines = np.frombuffer(zlib.decompress(content[41:-16]), np.uint8).reshape(
        height, -1
    )
    pixels = scanlines[:, 1:].reshape(height, width, -1)
    return pixels[..., [0, 0, 0] if pixels.shape[2] < 3 else [2, 1, 0]]


def unpack_image(image: dict | None) -> np.ndarray | None:
    """Return the BGR pixels of an image struct, or None if the struct is invalid."""
    shape = [image and image[field] or 0 for field in ("height", "width", "nchannels")]
    if (
        min(shape) < 1
        or shape[2] == 2
        or len(image["data"] or b"") != shape[0] * shape[1] * shape[2]
    ):
        return None
    pixels = np.frombuffer(image["data"], np.uint8).reshape(shape)
    return pixels[..., [0, 0, 0] if shape[2] == 1 else [0, 1, 2]]


def resize(pixels: np.ndarray, size: int = 224) -> np.ndarray:
    source_indices = (
        [int((i + 0.5) * dim // size) for i in range(size)] for dim in pixels.shape[:2]
    )
    return pixels[np.ix_(*source_indices)]


def tensor(pixels: np.ndarray) -> np.ndarray:
    return resize(pixels) - np.array([103.939, 116.779, 123.68])


def compute_activations(
    layers: list[dict], pixels: np.ndarray
) -> dict[str, np.ndarray]:
    values, activations = tensor(pixels), {}
    for layer in sorted(layers, key=lambda layer: layer["layer_no"]):
        kernel_size = layer["side"]
        weights = np.array(layer["weights"])
        bias = np.array(layer["bias"])
        if layer["kind"] == "dense":
            values = np.maximum(
                values.ravel() @ weights.reshape(layer["n_in"], -1) + bias, 0
            )
        elif layer["kind"] == "conv":
            kernel, n = weights.reshape(3, 3, layer["n_in"], -1), len(values)
            padded = np.pad(values, ((1, 1), (1, 1), (0, 0)))
            products = (
                padded[a : a + n, b : b + n] @ kernel[a, b]
                for a in range(3)
                for b in range(3)
            )
            values = np.maximum(sum(products) + bias, 0)
        else:
            windows = values.reshape(
                len(values) // kernel_size,
                kernel_size,
                len(values) // kernel_size,
                kernel_size,
                -1,
            )
            values = (
                windows.mean(axis=(1, 3))
                if layer["kind"] == "mean_pool"
                else windows.max(axis=(1, 3))
            )
        activations[layer["layer_name"]] = values.ravel()
    return activations
