"""Streaming inference on feature vectors with the saved classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pelage.functions.names import FEATURE_SUFFIX
from pelage.operators.features import has_valid_vector, filter_labelled_items
from pelage.operators.multiclass import DecisionRule, classify
from pelage.operators.ordering import first_per_group
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.plans.prediction import add_species, load_saved_classifier
from pelage.runtime import cached, new_shared_path
from pelage.sources.stored import StoredTable
from pelage.streaming.features import parse_batch
from pelage.streaming.history import DailyHistory, to_epoch_day, collect_distinct_days
from pelage.streaming.running import replay_as_stream, start, state_partitions

# Derived from epoch seconds so that the date is independent of the session time zone.
_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(extracted_at) / 86400)))"
# Counts are partially aggregated before the shuffle, so state size scales with days and classes, not rows.
_STATE_PARTITIONS = 4


def predictions_table(spark: SparkSession, output: str) -> DailyHistory:
    schema = "write_id bigint, path string, predicted_class string, score double, species string"
    return DailyHistory(spark, f"{output}/predictions", schema)


def daily_accuracy_table(spark: SparkSession, output: str) -> StoredTable:
    def get_latest_metrics(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["day", "label"], [F.desc("n_items")])

    schema = "day date, label string, n_items bigint, n_correct bigint, accuracy double"
    return StoredTable(spark, f"{output}/daily_accuracy", schema, get_latest_metrics)


def start_prediction_stream(
    writes_df: DataFrame,
    rule: DecisionRule,
    breeds_df: DataFrame,
    output: str,
    dimension: int,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per valid feature file write to :func:`predictions_table`.

    Duplicates can arrive arbitrarily late, so they are removed by an anti-join on that table's write IDs
    instead of streaming state. A duplicate has the original's timestamp, so only the batch's days are read.
    """
    table = predictions_table(writes_df.sparkSession, output)

    def append_predictions(batch: DataFrame, batch_id: int) -> None:
        with parse_batch(batch, batch_id, output, dimension) as parsed_df:
            valid_df = parsed_df.where(has_valid_vector()).withColumn(
                "day", to_epoch_day(F.unix_micros("modified_at"))
            )
            predictions_df = classify(valid_df, rule).drop("features")
            new_predictions_df = predictions_df.join(
                table.read(collect_distinct_days(valid_df)), "write_id", "left_anti"
            )
            table.add(add_species(new_predictions_df, breeds_df), batch_id)

    return start(
        writes_df.where(F.col("path").endswith(FEATURE_SUFFIX)),
        append_predictions,
        output,
        every,
    )


def start_accuracy_stream(
    vectors_df: DataFrame,
    rule: DecisionRule,
    output: str,
    dimension: int,
    every: str | None = None,
) -> StreamingQuery:
    """Keep :func:`daily_accuracy_table` up to date from a stream of labelled vectors.

    The state holds two counts per day and class. It is small enough to retain indefinitely, so there is
    no watermark and late rows still count toward their event date.
    """
    table = daily_accuracy_table(vectors_df.sparkSession, output)
    metrics_df = (
        classify(filter_labelled_items(vectors_df, dimension), rule)
        .groupBy(F.expr(_UTC_DAY).alias("day"), "label")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("count_if(predicted_class = label) AS n_correct"),
        )
        .withColumn("accuracy", F.expr("n_correct / n_items"))
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is computed, so force evaluation even if it is already stored.
        with cached(updates_df):
            updates_df.count()
            table.add(updates_df, batch_id)

    with state_partitions(vectors_df.sparkSession, _STATE_PARTITIONS):
        return start(metrics_df, upsert_batch, output, every, mode="update")


def stream_predict_class(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Stream the feature file log and return the predicted breed and species for each valid write."""
    dataset = Dataset(spark, tables)
    output = output or new_shared_path(spark, "stream")
    rule = load_saved_classifier(dataset.table("saved_models"), dimension)
    writes_df = replay_as_stream(dataset, "feature_files", output)
    start_prediction_stream(
        writes_df, rule, dataset.table("breeds"), output, dimension
    ).awaitTermination()
    return predictions_table(spark, output).read().drop("day")


def stream_daily_accuracy(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Stream the feature table and return the saved classifier's accuracy per UTC day and breed."""
    dataset = Dataset(spark, tables)
    output = output or new_shared_path(spark, "stream")
    rule = load_saved_classifier(dataset.table("saved_models"), dimension)
    vectors_df = replay_as_stream(dataset, "feature_vectors", output)
    start_accuracy_stream(vectors_df, rule, output, dimension).awaitTermination()
    return daily_accuracy_table(spark, output).read()
