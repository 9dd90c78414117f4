"""Resume training from a checkpoint, complete a partial grid search, or warm-start saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions import vectors
from pelage.operators import search, svm
from pelage.operators.models import (
    SAVED_COLUMNS,
    class_weights,
    get_latest_models,
    filter_valid_models,
)
from pelage.operators.scoring import evaluate, evaluate_weight_update
from pelage.operators.search import DEFAULT_GRID, PARAMETERS, Grid
from pelage.operators.splits import TEST, TRAIN, filter_by_split
from pelage.operators.tasks import list_tasks, filter_runnable_tasks
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.plans.training import list_one_vs_all_fits, save_models
from pelage.runtime import new_shared_path, materialize
from pelage.sources.report import write_report
from pelage.sources.stored import StoredTable

_CLASS_COLUMNS = ["class1", "class2"]


def train_with_checkpoints(
    items: DataFrame,
    state_path: str,
    dimension: int,
    num_iter: int,
    save_every: int = 25,
) -> DataFrame:
    """Train one-vs-rest models up to ``num_iter``, checkpointing every ``save_every`` iterations.

    Training resumes from the latest complete checkpoint in ``state_path``, so no checkpointed
    iteration is repeated and the final models match those of an uninterrupted run.
    """
    checkpoint = StoredTable(items.sparkSession, state_path)
    completed_iters = checkpoint.version() or 0
    if completed_iters > num_iter:
        raise ValueError(
            f"The stored state is at iteration {completed_iters}, beyond {num_iter}"
        )
    with svm.TrainingSet(filter_by_split(items, TRAIN), dimension) as training_set:
        while completed_iters < num_iter:
            fits = checkpoint.read() if completed_iters else list_one_vs_all_fits(items)
            completed_iters = min(completed_iters + save_every, num_iter)
            checkpoint.replace(
                training_set.train(fits, svm.Schedule((completed_iters,))),
                version=completed_iters,
            )
    return checkpoint.read()


def complete_search(
    items: DataFrame,
    saved_models: DataFrame,
    output: str,
    dimension: int,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Train the candidates missing from ``saved_models``, then evaluate and rank all candidates.

    Writes ``saved_models`` plus the new models, which get higher ids, and a report of the best models.
    """
    tasks = filter_runnable_tasks(list_tasks(items))
    candidate_keys = [*_CLASS_COLUMNS, *PARAMETERS]
    candidates = search.list_candidates(tasks, grid)
    missing_candidates = materialize(
        candidates.join(
            filter_valid_models(saved_models, dimension), candidate_keys, "left_anti"
        )
    )
    pending_tasks = tasks.join(missing_candidates, _CLASS_COLUMNS, "left_semi")
    max_saved_id = saved_models.select(F.max("model_id")).first()[0] or 0
    new_models = (
        search.train_candidates(items, pending_tasks, dimension, grid)
        .join(missing_candidates, candidate_keys, "left_semi")
        .withColumn("model_id", F.col("model_id") + max_saved_id + 1)
    )
    merged_models = save_models(
        saved_models.unionByName(new_models.select(*SAVED_COLUMNS)), output
    )

    latest_models = get_latest_models(
        filter_valid_models(merged_models, dimension), also_by=PARAMETERS
    )
    models = materialize(
        candidates.join(latest_models.drop("task_key"), candidate_keys)
    )
    source = F.when(F.col("model_id") > max_saved_id, "trained").otherwise("saved")
    evaluated_models = search.mark_best(
        evaluate(filter_by_split(items, TEST), models, dimension)
    )
    results = materialize(evaluated_models.withColumn("source", source).drop("weights"))
    write_report(results.where("is_best"), output)
    return results


def refresh_models(
    items: DataFrame,
    saved_models: DataFrame,
    output: str,
    dimension: int,
    num_iter: int,
) -> DataFrame:
    """Warm-start each task's latest model and write ``saved_models``, updating those that improve."""
    initial_models = materialize(
        get_latest_models(filter_valid_models(saved_models, dimension))
        .join(filter_runnable_tasks(list_tasks(items)), _CLASS_COLUMNS, "left_semi")
        .selectExpr("task_key", "model_id AS saved_id", "label0", "label1", "weights")
    )
    fits = initial_models.select("*", F.inline(DEFAULT_GRID.runs()))
    trained_models = svm.train(
        filter_by_split(items, TRAIN), fits, svm.Schedule((num_iter,)), dimension
    )
    weight_updates = trained_models.join(
        initial_models.selectExpr("saved_id", "weights AS old_weights"), "saved_id"
    )
    results = materialize(
        evaluate_weight_update(
            filter_by_split(items, TEST), weight_updates, dimension
        ).withColumns(
            {
                "model_id": F.col("saved_id"),
                "weight_change": vectors.distance("weights", "old_weights"),
                "replaced": F.expr("errors_after < errors_before"),
            }
        )
    )
    improved_models = results.where("replaced").selectExpr(
        "model_id", "weights AS better_weights"
    )
    updated_models = saved_models.join(improved_models, "model_id", "left")
    save_models(
        updated_models.withColumn("weights", F.coalesce("better_weights", "weights")),
        output,
    )
    return results


def resume_svm_training(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    num_iter: int = 300,
    pause_after: int = 50,
    output: str | None = None,
) -> DataFrame:
    """Return each class's one-vs-rest weights, trained in two runs that share only a checkpoint."""
    items = Dataset(spark, tables, dimension).split_items()
    state_path = f"{output or new_shared_path(spark, 'training')}/state"
    if StoredTable(spark, state_path).version() is None:
        train_with_checkpoints(items, state_path, dimension, min(pause_after, num_iter))
    models = class_weights(
        train_with_checkpoints(items, state_path, dimension, num_iter)
    )
    weights = F.posexplode("weights").alias("position", "weight")
    return models.select("class1", weights, "iterations_run")


def resume_grid_search(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Resume the grid search from the saved models and report which candidates were newly trained."""
    dataset = Dataset(spark, tables, dimension)
    output = output or new_shared_path(spark, "search")
    results = complete_search(
        dataset.split_items(), dataset.table("saved_models"), output, dimension
    )
    return results.select(
        "task_key", "num_iter", "source", "n_test", "errors", "accuracy", "is_best"
    )


def warm_start_models(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    num_iter: int = 50,
    output: str | None = None,
) -> DataFrame:
    """Warm-start the saved models on the feature table and compare test errors before and after."""
    dataset = Dataset(spark, tables, dimension)
    output = output or new_shared_path(spark, "refresh")
    saved_models = dataset.table("saved_models")
    return refresh_models(
        dataset.split_items(), saved_models, output, dimension, num_iter
    ).selectExpr(
        "task_key",
        "model_id",
        "n_items AS n_test",
        "errors_before",
        "errors_after",
        "weight_change",
        "replaced",
    )
