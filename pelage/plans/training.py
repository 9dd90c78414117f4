"""Jobs for training and saving models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions import vectors
from pelage.functions.buckets import DEFAULT_SEED
from pelage.functions.names import REST_LABEL
from pelage.operators import svm
from pelage.operators.models import SAVED_COLUMNS
from pelage.operators.scoring import evaluate
from pelage.operators.search import (
    DEFAULT_GRID,
    REG_PARAM,
    STEP_SIZE,
    Grid,
    list_fits,
    train_candidates,
)
from pelage.operators.splits import TEST, TRAIN, filter_by_split
from pelage.operators.tasks import (
    AGAINST_REST,
    PAIR,
    list_tasks,
    trainable,
    untrainable,
)
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import new_shared_path
from pelage.sources.stored import write_table


def save_models(models: DataFrame, output: str) -> DataFrame:
    """Write the ``models`` table with the schema that the scoring jobs expect."""
    return write_table(models.select(*SAVED_COLUMNS), f"{output}/models")


def list_one_vs_all_fits(items: DataFrame) -> DataFrame:
    """Return one fit with default hyperparameters for each trainable one-vs-all task."""
    return list_fits(trainable(list_tasks(items, [AGAINST_REST])))


def train_svm(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    task: tuple[str, str] | None = None,
    num_iter: int = 100,
    step_size: float = STEP_SIZE,
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """Train a single SVM and return its weights.

    ``task`` is a pair of labels. It defaults to the one-vs-all task of the largest class.
    """
    items = Dataset(spark, tables, dimension).split_items()
    tasks = list_tasks(
        items, [AGAINST_REST if task is None or REST_LABEL in task else PAIR]
    )
    if task is None:
        selected_task = tasks.sort(F.desc("n_train1"), "class1").limit(1)
    else:
        selected_task = tasks.where(
            F.col("class1").isin(*task) & F.col("class2").isin(*task)
        )
    grid = Grid([num_iter], [step_size], [reg_param])
    model = train_candidates(items, trainable(selected_task), dimension, grid)
    weights = F.posexplode("weights").alias("position", "weight")
    return model.select(weights, "label0", "label1", "iterations_run")


def train_all_models(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    grid: Grid = DEFAULT_GRID,
    output: str | None = None,
) -> DataFrame:
    """Train and save every candidate of each trainable task, and return one summary row per model."""
    items = Dataset(spark, tables, dimension).split_items()
    output = output or new_shared_path(spark, "training")
    tasks = list_tasks(items)
    write_table(untrainable(tasks), f"{output}/untrainable")
    models = train_candidates(items, trainable(tasks), dimension, grid)
    save_models(models, output)
    return evaluate(filter_by_split(items, TRAIN), models, dimension).select(
        "task_key",
        "num_iter",
        "label0",
        "label1",
        "iterations_run",
        vectors.norm("weights").alias("weight_norm"),
        vectors.weighted_sum("weights").alias("weighted_sum"),
        F.col("errors").alias("train_errors"),
    )


def training_trace(
    spark: SparkSession, tables: str, dimension: int = DIMENSION, num_iter: int = 300
) -> DataFrame:
    """Return per-iteration convergence metrics for each one-vs-all model.

    Takes a snapshot at every iteration, then evaluates all snapshots in one additional pass.
    """
    items = Dataset(spark, tables, dimension).split_items()
    train_items = filter_by_split(items, TRAIN)
    schedule = svm.Schedule(tuple(range(1, num_iter + 1)))
    snapshots = svm.train(train_items, list_one_vs_all_fits(items), schedule, dimension)
    return evaluate(
        train_items, snapshots.where("num_iter = iterations_run"), dimension
    ).select(
        "class1",
        F.col("num_iter").alias("iteration"),
        _training_objective().alias("objective"),
        vectors.norm("weights").alias("weight_norm"),
        F.col("errors").alias("train_errors"),
        "converged",
    )


def minibatch_svm(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    num_iter: int = 300,
    batch_fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Train and save one-vs-all models, sampling a new mini-batch in each iteration.

    Early stopping is disabled because a small update on a random batch does not imply convergence.
    """
    items = Dataset(spark, tables, dimension).split_items()
    train_items = filter_by_split(items, TRAIN)
    schedule = svm.Schedule(
        (num_iter,), tolerance=0, batch_fraction=batch_fraction, seed=seed
    )
    models = svm.train(train_items, list_one_vs_all_fits(items), schedule, dimension)
    save_models(models, output or new_shared_path(spark, "training"))
    train_metrics = evaluate(train_items, models, dimension).select(
        "class1", _training_objective().alias("objective")
    )
    test_metrics = evaluate(filter_by_split(items, TEST), models, dimension)
    return test_metrics.join(train_metrics, "class1").select(
        "class1", "n_train", "objective", "accuracy"
    )


def _training_objective() -> Column:
    """Return the L2-regularized hinge loss of a model evaluated on its training set."""
    return F.col("hinge_loss") + F.col("reg_param") / 2 * vectors.squared_norm(
        "weights"
    )
