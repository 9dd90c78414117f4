"""Jobs for tuning the decision thresholds of saved models and fine-tuning the feature extraction network."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage import schemas
from pelage.operators.embedding import embed, labelled_images
from pelage.operators.logistic import CLASS_MODEL_SCHEMA, count_by_class
from pelage.operators.metrics import find_best_thresholds
from pelage.operators.multiclass import classify, highest_score_rule
from pelage.operators.networks import FEATURE_LAYER, TableNetwork, layer_numbers
from pelage.operators.scoring import class_scores
from pelage.operators.sharing import join_lookup_table
from pelage.operators.splits import TEST, TRAIN, filter_by_split, split_randomly
from pelage.operators.transforms import map_features
from pelage.operators.tuning import apply_dense, tune_dense_layers
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import new_shared_path, create_local_dataframe, materialize
from pelage.sources.stored import write_table


def tune_thresholds(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Find the threshold that maximizes training F1 for each class's saved model.

    Writes the ``thresholds`` table and returns the thresholds with test F1 before and after tuning.
    A class needs at least one training item and two distinct scores.
    """
    dataset = Dataset(spark, tables, dimension)
    output = output or new_shared_path(spark, "thresholds")
    items = dataset.split_items()
    models = dataset.class_models()
    best_thresholds = find_best_thresholds(
        class_scores(filter_by_split(items, TRAIN), models, dimension)
    )
    thresholds = write_table(
        best_thresholds.join(models.select("class1", "model_id"), "class1"),
        f"{output}/thresholds",
    )
    test_metrics = (
        join_lookup_table(
            class_scores(filter_by_split(items, TEST), models, dimension),
            thresholds,
            "class1",
        )
        .groupBy("class1")
        .agg(
            _f1_at_threshold(F.lit(0)).alias("test_f1_before"),
            _f1_at_threshold(F.col("threshold")).alias("test_f1_after"),
        )
    )
    return thresholds.drop("model_id").join(test_metrics, "class1", "left")


def fine_tune(
    images: DataFrame,
    network: DataFrame,
    output: str,
    last_frozen: str = "pool2",
    last_tuned: str = FEATURE_LAYER,
) -> DataFrame:
    """Fine-tune the dense layers after ``last_frozen`` on the training images and classify the test images.

    The frozen layers run once per image. Writes the ``network`` and ``classes`` tables. The saved network
    ends at ``last_tuned`` and can be used for feature extraction like any other. Returns an empty
    DataFrame if there are fewer than two classes.
    """
    spark = images.sparkSession
    frozen_no, tuned_no = layer_numbers(network, [last_frozen, last_tuned])
    layer_rows = (
        network.where(F.col("layer_no").between(frozen_no + 1, tuned_no))
        .sort("layer_no")
        .collect()
    )
    if {row.kind for row in layer_rows} != {"dense"}:
        raise ValueError(
            f"Only dense layers may lie after {last_frozen} and up to {last_tuned}"
        )
    embeddings = embed(
        split_randomly(labelled_images(images)), TableNetwork(network, [last_frozen])
    )
    items = materialize(embeddings.select("item_id", "label", "split", "features"))

    layers = [
        np.reshape([*row.weights, *row.bias], (-1, row.n_out)) for row in layer_rows
    ]
    class_counts = count_by_class(filter_by_split(items, TRAIN))
    class_rows = []
    if len(class_counts) >= 2:
        *tuned_layers, output_layer = tune_dense_layers(
            filter_by_split(items, TRAIN), class_counts, layers
        )
        layers = [layer.astype(np.float32) for layer in tuned_layers]
        class_rows = zip(
            class_counts, output_layer[:-1].T.tolist(), output_layer[-1].tolist()
        )
    tuned_rows = (
        (*row[:-2], layer[:-1].ravel().tolist(), layer[-1].tolist())
        for row, layer in zip(layer_rows, layers)
    )
    frozen_layers = network.where(F.col("layer_no") <= frozen_no)
    write_table(
        frozen_layers.union(
            create_local_dataframe(spark, tuned_rows, schemas.NETWORK_LAYERS)
        ),
        f"{output}/network",
    )
    classifier = write_table(
        create_local_dataframe(spark, class_rows, CLASS_MODEL_SCHEMA),
        f"{output}/classes",
    )

    test_items = map_features(
        filter_by_split(items, TEST), lambda inputs: apply_dense(layers, inputs)[-1]
    )
    predictions = classify(
        test_items, highest_score_rule(classifier, layer_rows[-1].n_out)
    )
    return predictions.select("item_id", "label", "predicted_class", "probability")


def fine_tune_network(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run :func:`fine_tune` on the ``decoded_images`` and ``network_layers`` tables."""
    dataset = Dataset(spark, tables)
    output = output or new_shared_path(spark, "fine-tuning")
    return fine_tune(
        dataset.table("decoded_images"), dataset.table("network_layers"), output
    )


def _f1_at_threshold(threshold: Column) -> Column:
    predicted_pos = F.col("score") > threshold
    actual_pos = F.col("positive")
    return F.try_divide(
        2 * F.count_if(predicted_pos & actual_pos),
        F.count_if(predicted_pos) + F.count_if(actual_pos),
    )
