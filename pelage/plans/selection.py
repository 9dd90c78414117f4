"""Model selection jobs: the main pipeline and its variants, which find the best classifier per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions.names import is_valid_label
from pelage.operators import search
from pelage.operators.features import to_feature_table, filter_labelled_items
from pelage.operators.scoring import predict
from pelage.operators.search import (
    DEFAULT_GRID,
    PARAMETERS,
    Grid,
    select_best_per_task,
    train_and_rank_candidates,
)
from pelage.operators.sharing import join_lookup_table
from pelage.operators.splits import (
    TEST,
    filter_by_split,
    split_by_class_rank,
    split_randomly,
)
from pelage.operators.tasks import AGAINST_REST, PAIR, list_tasks, filter_runnable_tasks
from pelage.plans.dataset import DIMENSION, WIDE_DIMENSION, Dataset
from pelage.plans.ingest import load_feature_files
from pelage.plans.preparation import FIRST_N
from pelage.plans.training import save_models
from pelage.runtime import new_shared_path, materialize, limit_arrow_batch_size
from pelage.sources.report import write_report
from pelage.sources.stored import write_table
from pelage.storage import escape_glob_path

EXTENDED_GRID = Grid(step_sizes=(1, 10), reg_params=(0.01, 0.001))
SPECIES = ("cat", "dog")

_SIZE_COLUMNS = ["status", "n_train", "n_test"]
_TASK_RESULT_COLUMNS = ["task_key", *_SIZE_COLUMNS, *PARAMETERS, "errors", "accuracy"]
_BEST_MODEL_COLUMNS = ["model_number", "num_iter", "errors", "accuracy"]


def search_and_report(
    items: DataFrame, output: str, dimension: int, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Run a grid search on items with a train/test split and return one row per task.

    Writes the ``results`` table, the best models (``models``) and the JSON report under ``output``.
    Training state is checkpointed to ``progress``, so rerunning an interrupted search resumes it.
    """
    tasks = list_tasks(items)
    models = search.train_candidates(
        items, filter_runnable_tasks(tasks), dimension, grid, f"{output}/progress"
    )
    best_per_task = search.add_best_metrics(
        tasks, search.rank_candidates(items, models, dimension)
    )
    with limit_arrow_batch_size(items.sparkSession):
        results = write_table(
            best_per_task.select(*_TASK_RESULT_COLUMNS, "model_id"), f"{output}/results"
        )
    save_models(models.join(results, "model_id", "left_semi"), output)
    write_report(results, output)
    return results.drop("model_id")


def train_classifiers_from_files(
    files: DataFrame,
    output: str,
    dimension: int,
    grid: Grid = DEFAULT_GRID,
    strict: bool = False,
) -> DataFrame:
    """Load raw feature files, quarantine invalid ones, split 80/20, run the grid search and write the report."""
    features, _ = load_feature_files(files, output, dimension, strict)
    items = split_randomly(features.where(is_valid_label(F.col("label"))))
    return search_and_report(items, output, dimension, grid)


def best_classifiers(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Find the best classifier for each one-vs-one and one-vs-all task."""
    files = Dataset(spark, tables).feature_files()
    return train_classifiers_from_files(
        files, output or new_shared_path(spark, "search"), dimension
    )


def best_classifiers_wide(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the :func:`best_classifiers` pipeline on the full-width feature files."""
    files = Dataset(spark, tables).feature_files("wide_feature_files")
    return train_classifiers_from_files(
        files, output or new_shared_path(spark, "search"), WIDE_DIMENSION
    )


def first_n_classifiers(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    count: int = FIRST_N,
    output: str | None = None,
) -> DataFrame:
    """Run the grid search, training on the first ``count`` images per class and testing on the rest."""
    items = split_by_class_rank(Dataset(spark, tables, dimension).items(), count)
    return search_and_report(
        items, output or new_shared_path(spark, "search"), dimension
    )


def embeddings_to_classifiers(
    spark: SparkSession,
    tables: str,
    dimension: int = 64,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Run the grid search on any labelled embeddings table. Labels are prefixed, so 3 becomes ``class_3``."""
    embeddings = spark.read.parquet(
        escape_glob_path(Dataset(spark, tables).path("embeddings"))
    )
    label = F.concat(F.lit("class_"), F.col(label_column).cast("string"))
    items = filter_labelled_items(
        to_feature_table(embeddings, id_column, label, vector_column), dimension
    )
    return select_best_per_task(split_randomly(items), dimension).select(
        *_TASK_RESULT_COLUMNS
    )


def one_vs_one(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Find the best one-vs-one classifier for each pair of classes in the feature table."""
    best_per_task = select_best_per_task(
        Dataset(spark, tables, dimension).split_items(), dimension, [PAIR]
    )
    return best_per_task.select(
        "class1", "class2", *_SIZE_COLUMNS, *_BEST_MODEL_COLUMNS
    )


def one_vs_all(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Find the best one-vs-all classifier for each class in the feature table."""
    best_per_task = select_best_per_task(
        Dataset(spark, tables, dimension).split_items(), dimension, [AGAINST_REST]
    )
    return best_per_task.select("class1", *_SIZE_COLUMNS, *_BEST_MODEL_COLUMNS)


def union_task_results(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the best one-vs-one and one-vs-all results by task key, from a single training run."""
    best_per_task = select_best_per_task(
        Dataset(spark, tables, dimension).split_items(), dimension
    )
    return best_per_task.select("kind", *_TASK_RESULT_COLUMNS)


def grid_search(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    grid: Grid = DEFAULT_GRID,
) -> DataFrame:
    """Return test metrics for every candidate model of each runnable task."""
    items = Dataset(spark, tables, dimension).split_items()
    return train_and_rank_candidates(items, list_tasks(items), dimension, grid).select(
        "task_key",
        "model_number",
        *PARAMETERS,
        "n_test",
        "errors",
        "accuracy",
        "error_rate",
    )


def grid_search_extended(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    grid: Grid = EXTENDED_GRID,
) -> DataFrame:
    """Jointly tune iteration count, step size and regularization for each one-vs-all task."""
    items = Dataset(spark, tables, dimension).split_items()
    results = train_and_rank_candidates(
        items, list_tasks(items, [AGAINST_REST]), dimension, grid
    )
    return results.select(
        "class1", "model_number", *PARAMETERS, "errors", "accuracy", "is_best"
    )


def misclassified_items(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the test items misclassified by each task's best model."""
    items = Dataset(spark, tables, dimension).split_items()
    best_models = train_and_rank_candidates(items, list_tasks(items), dimension).where(
        "is_best"
    )
    misclassified = predict(
        filter_by_split(items, TEST),
        best_models,
        dimension,
        model_columns=["task_key", "num_iter"],
        mistakes_only=True,
    )
    return misclassified.select(
        "task_key", "item_id", "label", "predicted_label", "num_iter", "margin"
    )


def species_classifier(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Train cat-vs-dog classifiers, save the best one and return metrics for all candidates."""
    dataset = Dataset(spark, tables, dimension)
    breeds = dataset.table("breeds").where(F.col("species").isin(*SPECIES))
    items = join_lookup_table(dataset.split_items(), breeds, "label").withColumn(
        "label", F.col("species")
    )
    results = materialize(
        train_and_rank_candidates(items, list_tasks(items, [PAIR]), dimension)
    )
    save_models(results.where("is_best"), output or new_shared_path(spark, "species"))
    return results.select(
        "model_number", "num_iter", "n_train", "n_test", "errors", "accuracy", "is_best"
    )
