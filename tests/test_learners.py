"""Test optimality, reproducibility and held-out accuracy of learners with no closed-form solution."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pelage.operators import learners
from pelage.operators.logistic import fit_logistic
from pelage.operators.splits import TEST, TRAIN, filter_by_split
from pelage.plans import comparisons
from pelage.plans.dataset import Dataset
from pelage.plans.sql.comparisons import NAIVE_BAYES_CLASSES
from pelage.runtime import create_local_dataframe
from pelage.sources.stored import read_table
from tests.support import plain
from tests.support.compare import assert_rows, collect_rows, run_sql


def predict_probabilities(parameters: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    logits = vectors @ parameters[:, :-1].T + parameters[:, -1]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_logistic_loss(
    parameters: np.ndarray, vectors: np.ndarray, targets: np.ndarray
) -> float:
    logits = vectors @ parameters[:, :-1].T + parameters[:, -1]
    l2_penalty = 0.005 * (parameters[:, :-1] ** 2).sum()
    return (np.logaddexp.reduce(logits, axis=1) - logits[targets]).mean() + l2_penalty


def minimize_loss_by_gradient_descent(
    vectors: np.ndarray, targets: np.ndarray
) -> float:
    """Return the minimum loss found by accelerated gradient descent.

    Centering the vectors only shifts the unregularized intercepts.
    """
    centered = vectors - vectors.mean(axis=0)
    inputs = np.c_[centered, np.ones(len(centered))]
    l2_strength = np.r_[np.full(centered.shape[1], 0.01), 0]
    preconditioner = np.linalg.inv(
        inputs.T @ inputs / len(inputs) / 2 + np.diag(l2_strength)
    )
    current = previous = np.zeros((targets.shape[1], inputs.shape[1]))
    for t in range(1500):
        lookahead = current + t / (t + 3) * (current - previous)
        gradient = (
            (predict_probabilities(lookahead, centered) - targets).T
            @ inputs
            / len(inputs)
        )
        previous = current
        current = lookahead - (gradient + l2_strength * lookahead) @ preconditioner
    return compute_logistic_loss(current, centered, targets)


def test_logistic_classes_uses_near_optimal_model(spark, tables, tmp_path):
    result = comparisons.logistic_classes(spark, tables, output=str(tmp_path))
    items = plain.load_table_dataset(tables)
    expected = []
    train_mask = items.buckets < 80
    if len(classes := sorted(set(items.labels[train_mask]))) >= 2:
        model = read_table(spark, f"{tmp_path}/model").sort("class1").collect()
        assert [row.class1 for row in model] == classes
        parameters = np.array([[*row.weights, row.intercept] for row in model])
        vectors = items.vectors[train_mask]
        targets = items.labels[train_mask, None] == np.array(classes, object)
        assert compute_logistic_loss(
            parameters, vectors, targets
        ) < 1.003 * minimize_loss_by_gradient_descent(vectors, targets)
        for index, probs in zip(
            np.flatnonzero(~train_mask),
            predict_probabilities(parameters, items.vectors[~train_mask]),
        ):
            expected.append(
                (
                    items.ids[index],
                    items.labels[index],
                    classes[probs.argmax()],
                    probs.max(),
                )
            )
    assert_rows(result, expected)


def minimize_loss_by_newton(vectors: np.ndarray, targets: np.ndarray) -> float:
    """Return the minimum loss found by damped Newton steps.

    Using the exact Hessian makes the method insensitive to the scale of the vectors.
    """
    inputs = np.c_[vectors, np.ones(len(vectors))]
    n_classes = targets.shape[1]
    l2_strength = np.tile(np.r_[np.full(vectors.shape[1], 0.01), 1e-9], n_classes)
    current = np.zeros((n_classes, inputs.shape[1]))
    for _ in range(300):
        probs = predict_probabilities(current, vectors)
        gradient = (
            (probs - targets).T @ inputs / len(inputs)
        ).ravel() + l2_strength * current.ravel()
        jacobian = probs[:, :, None] * (np.eye(n_classes) - probs[:, None])
        hessian = np.einsum(
            "iab,ic,id->acbd", jacobian, inputs, inputs, optimize=True
        ).reshape(len(gradient), -1)
        step = np.linalg.solve(
            hessian / len(inputs) + np.diag(l2_strength), gradient
        ).reshape(current.shape)
        current = min(
            (current - step / 4**k for k in range(20)),
            key=lambda p: compute_logistic_loss(p, vectors, targets),
        )
    return compute_logistic_loss(current, vectors, targets)


@pytest.mark.parametrize("scale", [1e3, 1e4, 1e6])
def test_logistic_regression_is_near_optimal_with_large_outliers(spark, scale):
    rng = np.random.default_rng(0)
    labels = np.arange(400) % 4
    vectors = np.maximum(rng.normal(size=(4, 6))[labels] + rng.normal(size=(400, 6)), 0)
    # The third outlier takes its features from a different class than its label.
    vectors[:3] = scale * vectors[[0, 1, 3]]
    rows = zip(map(str, labels), vectors.tolist())
    model = fit_logistic(
        create_local_dataframe(spark, rows, "label string, features array<double>"), 6
    )
    parameters = np.array(
        [[*row.weights, row.intercept] for row in model.sort("class1").collect()]
    )
    targets = labels[:, None] == np.arange(4)
    assert compute_logistic_loss(parameters, vectors, targets) == pytest.approx(
        minimize_loss_by_newton(vectors, targets), rel=0.003
    )


def test_compare_classifiers_metrics_match_stored_predictions(spark, tables, tmp_path):
    result = comparisons.compare_classifiers(spark, tables, output=str(tmp_path))
    items = plain.load_table_dataset(tables)
    tasks = plain.build_table_tasks(tables, "ova")
    if not any(task.status == "ok" for task in tasks):
        assert_rows(result, [])
        return
    test_indices = np.flatnonzero(items.buckets >= 80)
    class_counts = Counter(items.labels[items.buckets < 80])
    stored_rows = read_table(spark, f"{tmp_path}/predictions").collect()
    prediction_by_key = {
        (row.method, row.item_id): row.predicted_class for row in stored_rows
    }
    methods = ("majority", "svm", "naive_bayes", "logistic", "random_forest")
    predictions = {
        method: [prediction_by_key[method, items.ids[i]] for i in test_indices]
        for method in methods
    }
    assert len(stored_rows) == len(methods) * len(test_indices)

    svm_weights = {
        task.class1: task.class_weights(100) for task in tasks if task.trainable
    }
    bayes_predictions = {
        row[0]: row[2] for row in collect_rows(run_sql(NAIVE_BAYES_CLASSES, tables))
    }
    assert set(predictions["majority"]) == {
        min(class_counts, key=lambda label: (-class_counts[label], label))
    }
    assert predictions["svm"] == [
        plain.predict_class(svm_weights, items.vectors[i])[0] for i in test_indices
    ]
    assert predictions["naive_bayes"] == [
        bayes_predictions[items.ids[i]] for i in test_indices
    ]

    actual = list(items.labels[test_indices])
    metrics = {}
    for method, predicted in predictions.items():
        true_positives = Counter(
            label for label, prediction in zip(actual, predicted) if label == prediction
        )
        f1 = {
            label: 2 * true_positives[label] / count
            for label, count in Counter(actual + predicted).items()
        }
        metrics[method] = (
            true_positives.total() / len(actual),
            np.mean([f1[label] for label in actual]),
        )
    assert_rows(
        result,
        [
            (method, class_counts.total(), len(test_indices), *metrics[method])
            for method in methods
        ],
    )
    if class_counts.total() >= 500:
        min_accuracy = metrics["majority"][0] + 0.25
        assert (
            metrics["logistic"][0] > min_accuracy
            and metrics["random_forest"][0] > min_accuracy
        )


def test_random_forest_is_independent_of_input_partitioning(spark, awkward):
    items = Dataset(spark, awkward).split_items()
    train_df = filter_by_split(items, TRAIN)
    test_df = filter_by_split(items, TEST)
    baseline_result, repartitioned_result = (
        learners.predict_with_forest(df, test_df, 500, trees=3, depth=3)
        for df in (train_df, train_df.repartition(3, "label"))
    )
    columns = ["item_id", "predicted_class"]
    assert_rows(
        baseline_result.select(columns),
        collect_rows(repartitioned_result.select(columns)),
    )
