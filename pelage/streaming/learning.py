"""Online training of the one-vs-rest models on a stream of labelled vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pelage import schemas
from pelage.operators import svm
from pelage.operators.features import filter_labelled_items
from pelage.operators.scoring import evaluate_weight_update
from pelage.operators.search import REG_PARAM, STEP_SIZE
from pelage.operators.splits import TEST, TRAIN, filter_by_split, split_randomly
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import new_shared_path, materialize
from pelage.sources.stored import StoredTable
from pelage.streaming.running import replay_as_stream, start

ITERATIONS_PER_BATCH = 50


def online_models_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of saved models with their ``class1`` and total and positive training example counts."""
    schema = f"{schemas.SAVED_MODELS}, class1 string, n_seen bigint, n_positive bigint"
    return StoredTable(spark, f"{output}/models", schema)


def train_on_batch(
    models_df: DataFrame, examples_df: DataFrame, dimension: int
) -> DataFrame:
    """Incrementally train the models on ``examples_df`` only.

    The step size is scaled by the batch's fraction of all examples seen, so that a small later batch
    cannot override what was learned from earlier ones.
    """
    class_counts_df = materialize(
        examples_df.groupBy(F.col("label").alias("class1")).count()
    )
    n_new = class_counts_df.select(F.sum("count")).first()[0]
    if not n_new:
        return models_df
    model_specs_df = models_df.join(class_counts_df, "class1", "left").selectExpr(
        "class1",
        "label0",
        "label1",
        "weights",
        "model_id AS saved_id",
        f"n_seen + {n_new} AS n_seen",
        "n_positive + coalesce(count, 0) AS n_positive",
        f"{STEP_SIZE}D * {n_new} / (n_seen + {n_new}) AS step_size",
        f"{REG_PARAM}D AS reg_param",
    )
    trained_df = svm.train(
        examples_df, model_specs_df, svm.Schedule((ITERATIONS_PER_BATCH,)), dimension
    )
    return trained_df.withColumn("model_id", F.col("saved_id"))


def start_training_stream(
    vectors_df: DataFrame,
    models_df: DataFrame,
    output: str,
    dimension: int,
    every: str | None = None,
) -> StreamingQuery:
    """Update :func:`online_models_table` from the training split of each micro-batch.

    Version 0 of the table holds the initial ``models_df``, and version n + 1 holds the result of batch n.
    """
    table = online_models_table(vectors_df.sparkSession, output)
    table.replace(
        models_df.selectExpr("*", "0L AS n_seen", "0L AS n_positive"), version=0
    )

    def update_models(examples_df: DataFrame, batch_id: int) -> None:
        if table.version() <= batch_id:
            table.replace(
                train_on_batch(table.read(), examples_df, dimension), batch_id + 1
            )

    items_df = split_randomly(filter_labelled_items(vectors_df, dimension))
    return start(filter_by_split(items_df, TRAIN), update_models, output, every)


def stream_update_models(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Train the saved models on the streamed feature table and compare test errors before and after."""
    dataset = Dataset(spark, tables, dimension)
    output = output or new_shared_path(spark, "stream")
    saved_models_df = dataset.class_models()
    vectors_df = replay_as_stream(dataset, "feature_vectors", output)
    start_training_stream(
        vectors_df, saved_models_df, output, dimension
    ).awaitTermination()
    updated_models_df = online_models_table(spark, output).read()
    comparison_df = updated_models_df.join(
        saved_models_df.selectExpr("class1", "weights AS old_weights"), "class1"
    )
    return evaluate_weight_update(
        filter_by_split(dataset.split_items(), TEST), comparison_df, dimension
    ).selectExpr(
        "class1",
        "n_seen",
        "n_positive",
        "n_items AS n_test",
        "errors_before",
        "errors_after",
    )
