"""Evaluate saved models on the labelled dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.buckets import DEFAULT_SEED, hash_bucket
from pelage.operators import metrics
from pelage.operators.models import get_latest_models
from pelage.operators.multiclass import classify
from pelage.operators.ordering import first_per_group, top_n_per_group
from pelage.operators.scoring import class_scores, count_errors, evaluate
from pelage.operators.search import PARAMETERS
from pelage.operators.tasks import list_tasks
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.plans.prediction import load_saved_classifier
from pelage.runtime import new_shared_path
from pelage.sources import report

# The relative rank error of percentile_approx is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def evaluate_models(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the accuracy, error rate and error count of every valid saved model."""
    results = _evaluate_saved_models(Dataset(spark, tables, dimension))
    return results.select(
        "model_id", "task_key", "n_items", "errors", "accuracy", "error_rate"
    )


def task_inventory(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """List every task derived from the feature table with its count of valid saved models."""
    dataset = Dataset(spark, tables, dimension)
    model_counts = (
        dataset.models().groupBy("task_key").agg(F.count("*").alias("n_models"))
    )
    tasks = list_tasks(dataset.split_items()).select("task_key", "class1", "class2")
    return tasks.join(model_counts, "task_key", "left").fillna(0, ["n_models"])


def task_accuracy(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the accuracy of the active (latest) model for each task."""
    dataset = Dataset(spark, tables, dimension)
    results = evaluate(dataset.items(), get_latest_models(dataset.models()), dimension)
    return results.select("task_key", "model_id", "n_items", "accuracy")


def error_rate_by_parameters(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the pooled error rate of the saved models for each hyperparameter combination."""
    by_parameters = _evaluate_saved_models(Dataset(spark, tables, dimension)).groupBy(
        *PARAMETERS
    )
    return by_parameters.agg(
        F.expr("count(*) AS n_models"),
        F.expr("try_divide(sum(errors), sum(n_items)) AS error_rate"),
    )


def error_count_by_item(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Count how many of the latest models misclassify each item. A high count suggests a wrong label."""
    dataset = Dataset(spark, tables, dimension)
    return count_errors(dataset.items(), get_latest_models(dataset.models()), dimension)


def best_model(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the saved model with the fewest errors per non-empty task, breaking ties by oldest model."""
    results = _evaluate_saved_models(Dataset(spark, tables, dimension)).where(
        "n_items > 0"
    )
    best_models = first_per_group(results, ["class1", "class2"], ["errors", "model_id"])
    return best_models.select("task_key", "model_id", *PARAMETERS, "errors", "accuracy")


def report_entries(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return each task's best saved model as a JSON record, for reports too large for a single file."""
    entry = F.to_json(report.report_entry()).alias("entry")
    return best_model(spark, tables, dimension).select("task_key", entry)


def write_best_report(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Write the report of each task's best saved model, and read it back."""
    output = output or new_shared_path(spark, "report")
    report.write_report(best_model(spark, tables, dimension), output)
    return report.read_report(spark, output)


def sampled_accuracy(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    percent: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate every saved model's accuracy from a single random sample of the items.

    The error bound is six times the maximum standard error of a sample proportion.
    """
    dataset = Dataset(spark, tables, dimension)
    is_sampled = hash_bucket("item_id", f"sample {seed}") < percent
    return evaluate(
        dataset.items(), dataset.models(), dimension, sample=is_sampled
    ).selectExpr(
        "model_id",
        "n_population AS n_items",
        "n_items AS n_sampled",
        "accuracy AS accuracy_estimate",
        "try_divide(3, sqrt(n_items)) AS error_bound",
    )


def confusion_matrix(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the confusion matrix of the saved breed classifier."""
    return metrics.confusion(_classify_items(Dataset(spark, tables, dimension)))


def class_metrics(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the per-class precision, recall, F1 and top-3 recall of the saved classifier."""
    results = metrics.per_class_metrics(
        _classify_items(Dataset(spark, tables, dimension), places=3)
    )
    return results.withColumnRenamed("top_recall", "top3_recall")


def worst_mistakes(
    spark: SparkSession, tables: str, dimension: int = DIMENSION, count: int = 10
) -> DataFrame:
    """Return the saved classifier's ``count`` highest-scoring misclassifications for each label."""
    misclassified = _classify_items(Dataset(spark, tables, dimension)).where(
        "predicted_class != label"
    )
    top_errors = top_n_per_group(
        misclassified, ["label"], [F.desc("score"), "item_id"], count, "mistake_rank"
    )
    return top_errors.select(
        "label", "mistake_rank", "item_id", "predicted_class", "score"
    )


def one_vs_all_quality(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return each one-vs-rest model's accuracy and AUC, with the always-negative baseline accuracy."""
    dataset = Dataset(spark, tables, dimension)
    ranking_metrics = metrics.ranking_metrics(_compute_class_scores(dataset))
    return (
        dataset.class_models()
        .join(ranking_metrics, "class1", "left")
        .fillna(0, ["n_positive", "n_negative"])
        .selectExpr(
            "class1",
            "n_positive",
            "n_negative",
            "try_divide(n_correct, n_positive + n_negative) AS accuracy",
            "try_divide(n_negative, n_positive + n_negative) AS baseline_accuracy",
            "auc",
        )
    )


def margin_quantiles(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return approximate score quantiles per class, separately for positive and negative items."""
    quantiles = F.percentile_approx("score", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        _compute_class_scores(Dataset(spark, tables, dimension))
        .groupBy("class1", F.expr("IF(positive, 'own', 'rest') AS side"))
        .agg(F.count("*").alias("n_items"), quantiles.alias("q"))
        .selectExpr(
            "class1", "side", "n_items", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def _evaluate_saved_models(dataset: Dataset) -> DataFrame:
    return evaluate(dataset.items(), dataset.models(), dataset.dimension)


def _classify_items(dataset: Dataset, places: int = 1) -> DataFrame:
    rule = load_saved_classifier(
        dataset.table("saved_models"), dataset.dimension, places
    )
    return classify(dataset.items(), rule)


def _compute_class_scores(dataset: Dataset) -> DataFrame:
    return class_scores(dataset.items(), dataset.class_models(), dataset.dimension)
