"""Grid search: train and evaluate every candidate for each task, then select the best model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.operators import svm
from pelage.operators.scoring import evaluate
from pelage.operators.splits import TEST, TRAIN, filter_by_split
from pelage.operators.tasks import (
    BOTH_KINDS,
    TASK_ID_COLUMNS,
    assign_binary_labels,
    list_tasks,
    filter_runnable_tasks,
)

STEP_SIZE = 1.0
REG_PARAM = 0.01

PARAMETERS = ["num_iter", "step_size", "reg_param"]


@dataclass(frozen=True)
class Grid:
    """Hyperparameter grid. Candidates are numbered from 1, with the last parameter varying fastest."""

    num_iters: Sequence[int] = (10, 50, 100, 300)
    step_sizes: Sequence[float] = (STEP_SIZE,)
    reg_params: Sequence[float] = (REG_PARAM,)

    def __post_init__(self) -> None:
        for values in (self.num_iters, self.step_sizes, self.reg_params):
            if not values or len(set(values)) < len(values):
                raise ValueError(
                    f"A list of the grid must hold distinct values: {values}"
                )

    def candidates(self) -> Column:
        """Return an array column of hyperparameter structs, in candidate order."""
        combinations = product(
            self.num_iters, map(float, self.step_sizes), map(float, self.reg_params)
        )
        return _to_struct_array(PARAMETERS, combinations)

    def runs(self) -> Column:
        """Return an array column of the training runs whose snapshots cover all candidates."""
        combinations = product(map(float, self.step_sizes), map(float, self.reg_params))
        return _to_struct_array(PARAMETERS[1:], combinations)

    def model_number(self) -> Column:
        """Return the candidate number matching a row's hyperparameters, or 0 if they are not in the grid."""
        return F.array_position(self.candidates(), F.struct(*PARAMETERS)).cast("int")


DEFAULT_GRID = Grid()
# Single-candidate grid for jobs that compare something other than hyperparameters.
SINGLE_FIT = Grid(num_iters=(100,))


def list_candidates(tasks: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return one row per task and candidate."""
    candidates = tasks.select("*", F.inline(grid.candidates()))
    return candidates.withColumn("model_number", grid.model_number())


def list_fits(tasks: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Return one row per task and training run, in the trainer's input format."""
    return assign_binary_labels(tasks).select("*", F.inline(grid.runs()))


def train_candidates(
    items: DataFrame,
    tasks: DataFrame,
    dimension: int,
    grid: Grid = DEFAULT_GRID,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Train one model per task and candidate on the task's training items.

    If ``checkpoint_dir`` is set, an interrupted run resumes from its last checkpoint.
    """
    schedule = svm.Schedule(tuple(grid.num_iters))
    models = svm.train(
        filter_by_split(items, TRAIN),
        list_fits(tasks, grid),
        schedule,
        dimension,
        checkpoint_dir,
    )
    return models.withColumn("model_number", grid.model_number())


def rank_candidates(
    items: DataFrame, models: DataFrame, dimension: int, eval_split: str = TEST
) -> DataFrame:
    """Evaluate trained candidates on the given split and flag the best one for each task."""
    return mark_best(evaluate(filter_by_split(items, eval_split), models, dimension))


def train_and_rank_candidates(
    items: DataFrame,
    tasks: DataFrame,
    dimension: int,
    grid: Grid = DEFAULT_GRID,
    eval_split: str = TEST,
) -> DataFrame:
    """Train and evaluate the candidates for all runnable tasks."""
    models = train_candidates(items, filter_runnable_tasks(tasks), dimension, grid)
    return rank_candidates(items, models, dimension, eval_split)


def mark_best(
    metrics: DataFrame, task_columns: Sequence[str] = TASK_ID_COLUMNS
) -> DataFrame:
    """Add ``is_best`` to flag each task's candidate with the fewest errors, breaking ties by lowest model number."""
    task_window = Window.partitionBy(*task_columns).orderBy("errors", "model_number")
    return metrics.withColumn("is_best", F.row_number().over(task_window) == 1)


def add_best_metrics(tasks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each task to its best candidate's parameters and metrics, which are null if it has no candidate."""
    columns = ("model_id", "model_number", *PARAMETERS, "errors", "accuracy")
    return tasks.join(
        metrics.where("is_best").select(*TASK_ID_COLUMNS, *columns),
        TASK_ID_COLUMNS,
        "left",
    )


def select_best_per_task(
    items: DataFrame,
    dimension: int,
    kinds: Sequence[str] = BOTH_KINDS,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return each task with its best model. Selection uses the test set, so the metrics are slightly optimistic."""
    tasks = list_tasks(items, kinds)
    return add_best_metrics(
        tasks, train_and_rank_candidates(items, tasks, dimension, grid)
    )


def _to_struct_array(field_names: Sequence[str], rows: Iterable[tuple]) -> Column:
    def to_struct(row: tuple) -> Column:
        return F.struct(
            *(F.lit(value).alias(name) for name, value in zip(field_names, row))
        )

    return F.array(*map(to_struct, rows))
