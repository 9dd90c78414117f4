"""Filters and transformations for model tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.functions import vectors
from pelage.functions.names import REST_LABEL, task_classes, task_name
from pelage.operators.ordering import first_per_group

SAVED_COLUMNS = [
    "model_id",
    "label0",
    "label1",
    "num_iter",
    "step_size",
    "reg_param",
    "weights",
]


def filter_valid_models(models: DataFrame, dimension: int) -> DataFrame:
    """Keep models with ``dimension`` finite weights, and add ``class1``, ``class2`` and ``task_key``."""
    class1, class2 = task_classes(F.col("label0"), F.col("label1"))
    return models.where(vectors.is_valid_vector("weights", dimension)).withColumns(
        {"class1": class1, "class2": class2, "task_key": task_name(class1, class2)}
    )


def get_latest_models(models: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Return the model with the highest id for each task and combination of ``also_by`` values."""
    return first_per_group(models, ["class1", "class2", *also_by], [F.desc("model_id")])


def filter_one_vs_rest(models: DataFrame) -> DataFrame:
    return models.where(F.col("class2") == REST_LABEL)


def filter_one_vs_one(models: DataFrame) -> DataFrame:
    return models.where(F.col("class2") != REST_LABEL)


def class_weights(models: DataFrame) -> DataFrame:
    """Return the one-vs-rest models, with ``weights`` signed so that a positive score favours ``class1``."""
    signed_weights = F.when(F.col("label0") == REST_LABEL, F.col("weights")).otherwise(
        vectors.negate("weights")
    )
    return (
        filter_one_vs_rest(models)
        .withColumn("weights", signed_weights)
        .drop("label0", "label1")
    )
