"""Test image decoding, resizing and embedding against a per-pixel NumPy reference."""

from __future__ import annotations

import hashlib
import json
from datetime import timedelta
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pelage.plans import comparisons, photos, tuning
from pelage.sources.stored import read_table
from tests.support import invented, plain
from tests.support.compare import assert_rows


@cache
def get_valid_images(tables: str) -> list[tuple[int, dict, np.ndarray]]:
    rows = plain.read(tables, "decoded_images")
    unpacked = (
        (row["image_id"], row["image"], plain.unpack_image(row["image"]))
        for row in rows
    )
    return sorted(
        (row for row in unpacked if row[2] is not None), key=lambda row: row[0]
    )


@cache
def decode_image_files(tables: str) -> dict[str, np.ndarray | None]:
    files = plain.get_latest_files(tables, "image_files", ".jpg")
    return {path: plain.decode_png(row["content"]) for path, row in files.items()}


@cache
def compute_image_features(tables: str) -> dict[str, np.ndarray]:
    layers = plain.read(tables, "network_layers")
    decoded_images = (
        (path, pixels)
        for path, pixels in decode_image_files(tables).items()
        if pixels is not None
    )
    return {
        path: plain.compute_activations(layers, pixels)["fc2"]
        for path, pixels in decoded_images
    }


def read_stored_features(spark, output_dir) -> list[tuple]:
    return [tuple(row) for row in read_table(spark, f"{output_dir}/features").collect()]


def encode(spark, pixels: np.ndarray, file_format: str) -> bytes:
    """Encode an image with the JDK's ImageIO, which has the only available JPEG encoder."""
    jvm = spark._jvm
    source = jvm.java.io.ByteArrayInputStream(invented.png(pixels))
    encoded = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(
        jvm.javax.imageio.ImageIO.read(source), file_format, encoded
    )
    return bytes(encoded.toByteArray())


def make_gradient_image(n_channels: int) -> np.ndarray:
    rows, columns, channels = np.indices((37, 50, n_channels))
    return (20 + 2 * rows + columns + 50 * channels).astype(np.uint8)


def compute_channel_stats(
    tables: str, to_tensor, channel_names: tuple[str, ...]
) -> list[tuple]:
    return [
        (
            image_id,
            name,
            channel.min(),
            channel.max(),
            np.linalg.norm(channel),
            channel[0, -1],
        )
        for image_id, _, pixels in get_valid_images(tables)
        for name, channel in zip(
            channel_names, np.moveaxis(to_tensor(pixels), 2, 0).astype(float)
        )
    ]


def test_images_to_classifiers_is_consistent_with_stored_features(
    spark, tables, tmp_path
):
    result = photos.images_to_classifiers(spark, tables, str(tmp_path))
    tasks = plain.LabeledDataset.of(read_stored_features(spark, tmp_path)).tasks()
    assert_rows(result, [task.result() for task in tasks])
    report = json.loads((tmp_path / "best_classifiers.json").read_text("utf-8"))
    assert set(report) == {task.key for task in tasks if task.status == "ok"}


def test_classifiers_meet_accuracy_threshold_on_sample_images(spark, folder_of):
    pairwise_df = photos.images_to_classifiers(spark, folder_of("sf0.1")).where(
        "NOT endswith(task_key, '_vs._All')"
    )
    assert pairwise_df.select(F.avg("accuracy")).first()[0] >= 0.85


def test_fine_tuning_predictions_match_stored_network(spark, tables, tmp_path):
    result = tuning.fine_tune_network(spark, tables, str(tmp_path))
    tuned_layers = read_table(spark, f"{tmp_path}/network").toArrow().to_pylist()
    classes = read_table(spark, f"{tmp_path}/classes").sort("class1").collect()
    expected = []
    latest_images = {
        f"{image['origin']}.json": pixels
        for _, image, pixels in get_valid_images(tables)
        if image["origin"]
    }
    for item_id, pixels in latest_images.items() if classes else ():
        if plain.bucket(item_id) >= 80 and plain.extract_label(item_id) not in (
            "",
            "All",
        ):
            features = plain.compute_activations(tuned_layers, pixels)["fc2"]
            logits = np.array(
                [features @ row.weights + row.intercept for row in classes]
            )
            prediction = (
                classes[logits.argmax()].class1,
                1 / np.exp(logits - logits.max()).sum(),
            )
            expected.append((item_id, plain.extract_label(item_id), *prediction))
    assert_rows(result, expected, tolerance=1e-5)
    base_layers = plain.read(tables, "network_layers")
    assert len(tuned_layers) == len(base_layers) - 1
    assert {
        layer["layer_name"] for layer in tuned_layers if layer not in base_layers
    } == ({"fc1", "fc2"} if classes else set())


def test_fine_tuned_network_meets_accuracy_threshold_on_sample_images(spark, folder_of):
    result = tuning.fine_tune_network(spark, folder_of("sf0.1"))
    assert result.selectExpr("avg(int(predicted_class = label))").first()[0] >= 0.8


def test_classify_images_is_consistent_with_stored_features(spark, tables, tmp_path):
    result = photos.classify_images(spark, tables, str(tmp_path))
    rows = read_stored_features(spark, tmp_path)
    labeled_items = plain.LabeledDataset.of(rows)
    tasks = labeled_items.tasks("ova", train=np.ones(len(labeled_items.ids), bool))
    weights = {task.class1: task.class_weights(100) for task in tasks if task.trainable}
    species_by_label = {
        breed["label"]: breed["species"] for breed in plain.read(tables, "breeds")
    }
    expected = []
    for item_id, _, vector in (row for row in rows if row[1] == ""):
        predicted_class, score = (
            plain.predict_class(weights, np.array(vector)) if weights else (None, None)
        )
        expected.append(
            (
                item_id.removesuffix(".json"),
                predicted_class,
                score,
                species_by_label.get(predicted_class),
            )
        )
    assert_rows(result, expected)
    assert read_table(spark, f"{tmp_path}/models").count() == len(weights)


def test_compare_feature_layers(spark, tables):
    layers = plain.read(tables, "network_layers")
    latest_images = {
        image["origin"]: pixels for _, image, pixels in get_valid_images(tables)
    }
    activations = {
        f"{origin}.json": plain.compute_activations(layers, pixels)
        for origin, pixels in latest_images.items()
        if origin is not None
    }
    expected = []
    for layer_name in ("pool2", "fc1", "fc2"):
        dimension = len(
            plain.compute_activations(layers, np.zeros((1, 1, 3)))[layer_name]
        )
        rows = (
            (path, plain.extract_label(path), outputs[layer_name])
            for path, outputs in activations.items()
        )
        tasks = [
            task
            for task in plain.LabeledDataset.of(rows, dimension).tasks("ovo")
            if task.status == "ok"
        ]
        accuracies = [task.accuracy(task.errors(task.weights(100))) for task in tasks]
        expected.append(
            (
                layer_name,
                dimension,
                len(tasks),
                np.mean(accuracies) if accuracies else None,
            )
        )
    assert_rows(
        comparisons.compare_feature_layers(spark, tables), expected, tolerance=1e-3
    )
