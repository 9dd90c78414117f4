"""Helpers for starting streaming queries and replaying stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pelage.plans.dataset import Dataset
from pelage.runtime import ship_package
from pelage.sources.stored import StoredTable
from pelage.storage import Location, escape_glob_path

REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, checkpointing to ``<output_dir>/checkpoint``.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until it is stopped. Otherwise
    it terminates after processing all available data. After a restart Spark may replay the last batch
    with the same batch ID, so handlers key their output by that ID to stay idempotent.
    """
    ship_package(stream_df.sparkSession)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(batch_handler)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for streaming queries started in this context.

    By default there is one state store per shuffle partition, and each writes a file per micro-batch.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def replay_as_stream(
    dataset: Dataset, table_name: str, output_dir: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Read a table as a stream of about ``n_batches`` micro-batches, as in a backfill.

    A flat directory with enough files is streamed in place. Spark cannot split a file across
    micro-batches, so any other table is first repartitioned, once, into more files under ``output_dir``.
    """
    spark = dataset.spark
    df = dataset.table(table_name)
    path = dataset.path(table_name)
    if _count_files(spark, path) < n_batches:
        staging_table = StoredTable(
            spark, f"{output_dir}/replay/{table_name}", df.schema
        )
        staging_table.replace(
            df.repartition(n_batches * max(df.rdd.getNumPartitions(), 1)), version=0
        )
        (path,) = staging_table.folders()
    files_per_batch = max(math.ceil(_count_files(spark, path) / n_batches), 1)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob_path(path))


def _count_files(spark: SparkSession, path: str) -> int:
    entries = Location.of(spark, path).children()
    return sum(
        not (entry.is_folder or entry.name.startswith(("_", "."))) for entry in entries
    )
