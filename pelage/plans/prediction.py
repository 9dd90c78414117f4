"""Run batch inference with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.operators.models import (
    filter_one_vs_rest,
    class_weights,
    get_latest_models,
    filter_one_vs_one,
    filter_valid_models,
)
from pelage.operators.multiclass import (
    DecisionRule,
    classify,
    highest_score_rule,
    majority_vote_rule,
)
from pelage.operators.scoring import evaluate, predict
from pelage.operators.sharing import join_lookup_table
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import new_shared_path
from pelage.sources.stored import write_table


def load_saved_classifier(
    saved_models: DataFrame, dimension: int, places: int = 1
) -> DecisionRule:
    """Build a rule that ranks classes by the score of their latest valid one-vs-rest model."""
    models = get_latest_models(
        filter_one_vs_rest(filter_valid_models(saved_models, dimension))
    )
    return highest_score_rule(class_weights(models), dimension, places)


def predict_and_save_classes(
    df: DataFrame, saved_models: DataFrame, output: str, dimension: int
) -> DataFrame:
    """Write each vector's ``predicted_class``, ``score`` and ``runner_up`` to ``predictions``."""
    predictions = classify(
        df, load_saved_classifier(saved_models, dimension, places=2)
    ).selectExpr("item_id", "predicted_class", "score", "get(top, 1) AS runner_up")
    return write_table(predictions, f"{output}/predictions")


def add_species(predictions: DataFrame, breeds: DataFrame) -> DataFrame:
    """Add the ``species`` of each ``predicted_class``, or null if the class is not in ``breeds``."""
    species_lookup = breeds.selectExpr("label AS predicted_class", "species")
    joined = join_lookup_table(predictions, species_lookup, "predicted_class", "left")
    return joined.select(*predictions.columns, "species")


def predict_svm(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Predict a label for every item in each task using that task's latest saved model."""
    dataset = Dataset(spark, tables, dimension)
    return predict(
        dataset.items(), get_latest_models(dataset.models()), dimension
    ).select(
        "task_key",
        "item_id",
        "model_id",
        "margin",
        "predicted_label",
        "actual_label",
        "correct",
    )


def prediction_outcomes(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Count the predictions of each task's latest saved model by actual and predicted label."""
    dataset = Dataset(spark, tables, dimension)
    confusion_counts = evaluate(
        dataset.items(), get_latest_models(dataset.models()), dimension
    ).selectExpr(
        "task_key",
        """stack(4, label1, label1, true, n_items1 - errors1,
                    label1, label0, false, errors1,
                    label0, label0, true, n_items - n_items1 - errors + errors1,
                    label0, label1, false, errors - errors1)
           AS (actual_label, predicted_label, correct, n_items)""",
    )
    return confusion_counts.where("n_items > 0")


def predict_class(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Classify every vector, labelled or not, with the saved one-vs-rest models."""
    dataset = Dataset(spark, tables, dimension)
    output = output or new_shared_path(spark, "prediction")
    return predict_and_save_classes(
        dataset.vectors(), dataset.table("saved_models"), output, dimension
    )


def vote_class(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Classify every vector, labelled or not, by majority vote of the saved one-vs-one models."""
    dataset = Dataset(spark, tables, dimension)
    rule = majority_vote_rule(
        get_latest_models(filter_one_vs_one(dataset.models())), dimension
    )
    return classify(dataset.vectors(), rule).select(
        "item_id", "predicted_class", "votes", "n_tied"
    )
