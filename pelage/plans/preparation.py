"""Prepare splits, tasks, label indexes and grid search candidates for training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.buckets import DEFAULT_SEED
from pelage.functions.names import REST_LABEL, task_name
from pelage.operators import splits, tasks
from pelage.operators.search import DEFAULT_GRID, PARAMETERS, Grid, list_candidates
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import materialize

FIRST_N = 100


def random_split(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    shares: Mapping[str, int] = splits.HOLDOUT_SHARES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each item's hash bucket and split assignment for a seeded random split."""
    items = splits.split_randomly(
        Dataset(spark, tables, dimension).items(), shares, seed
    )
    return items.select("item_id", "label", "bucket", "split")


def split_first_n(
    spark: SparkSession, tables: str, dimension: int = DIMENSION, count: int = FIRST_N
) -> DataFrame:
    """Rank each class's items by photo number; assign the first ``count`` to train, the rest to test."""
    items = Dataset(spark, tables, dimension).items().select("item_id", "label")
    split_column = F.when(F.col("class_rank") <= count, splits.TRAIN).otherwise(
        splits.TEST
    )
    # Sorting scans its input twice, so materialize it to read and validate the vectors only once.
    return splits.rank_by_photo_number(materialize(items)).withColumn(
        "split", split_column
    )


def split_counts(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """List every task with its training and test set sizes and whether it is runnable."""
    all_tasks = _load_tasks(spark, tables, dimension)
    return all_tasks.select(
        "task_key", "kind", "class1", "class2", "n_train", "n_test", "status"
    )


def fit_label_index(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Index each task's labels, assigning 0 to the more frequent label in the training set."""
    indexes = tasks.list_label_indexes(_load_tasks(spark, tables, dimension))
    return indexes.select("task_key", "label", "n_train", "label_index")


def apply_label_index(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Count items by task, split and label index. Labels unseen in training have a null index."""
    items = Dataset(spark, tables, dimension).split_items()
    memberships = tasks.list_task_memberships(tasks.list_tasks(items))
    return (
        memberships.join(items.groupBy("label", "split").count(), "label")
        .groupBy("task_key", "split", "task_label", "label_index")
        .agg(F.sum("count").alias("n_items"))
    )


def labeled_points(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return every task's examples with their split and label index."""
    examples = tasks.build_task_examples(
        Dataset(spark, tables, dimension).split_items()
    )
    return examples.select("task_key", "item_id", "split", "task_label", "label_index")


def filter_class_pair(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    pair: tuple[str, str] | None = None,
) -> DataFrame:
    """Return the items in each one-vs-one task. If ``pair`` is given, just filter to those two classes."""
    items = Dataset(spark, tables, dimension).split_items()
    if pair is None:
        examples = tasks.build_task_examples(items, [tasks.PAIR])
    else:
        examples = items.where(F.col("label").isin(*pair)).withColumn(
            "task_key", task_name(*map(F.lit, sorted(pair)))
        )
    return examples.select("task_key", "item_id", "label")


def relabel_one_vs_all(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    class1: str | None = None,
) -> DataFrame:
    """Relabel every item for each one-vs-rest task, or only for the ``class1`` task if given."""
    items = Dataset(spark, tables, dimension).split_items()
    if class1 is None:
        examples = tasks.build_task_examples(items, [tasks.AGAINST_REST])
    else:
        task_label = F.when(F.col("label") == class1, class1).otherwise(REST_LABEL)
        examples = items.withColumns(
            {
                "task_key": task_name(F.lit(class1), F.lit(REST_LABEL)),
                "task_label": task_label,
            }
        )
    return examples.select("task_key", "item_id", "label", "task_label")


def param_grid(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """List the grid search candidates and their training set sizes without fitting any models."""
    candidates = list_candidates(
        tasks.filter_runnable_tasks(_load_tasks(spark, tables, dimension)), grid
    )
    return candidates.select("task_key", "model_number", *PARAMETERS, "n_train")


def _load_tasks(spark: SparkSession, tables: str, dimension: int) -> DataFrame:
    return tasks.list_tasks(Dataset(spark, tables, dimension).split_items())
