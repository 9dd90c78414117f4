"""Maintain the latest vector per file from a stream with late, duplicate or out-of-order writes.

There is no state store, and no watermark because late writes must never be dropped. Each micro-batch
appends its latest write per path to a stored table, which resolves to the latest overall on read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pelage.functions import vectors
from pelage.functions.images import register_decoder
from pelage.functions.names import FEATURE_SUFFIX, PHOTO_SUFFIX
from pelage.operators.embedding import embed_photos
from pelage.operators.features import has_valid_vector, parse_feature_files
from pelage.operators.networks import Network
from pelage.operators.ordering import get_latest_writes
from pelage.operators.pixels import UNDECODABLE
from pelage.operators.repeats import deduplicate_by_key
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import cached, new_shared_path, repartition_if_needed
from pelage.sources.stored import StoredTable
from pelage.streaming.running import replay_as_stream, start

_WRITE_SCHEMA = "write_id bigint, modified_at timestamp"


def file_vectors_table(spark: SparkSession, output: str) -> StoredTable:
    schema = f"item_id string, {_WRITE_SCHEMA}, label string, status string, features array<double>"
    return StoredTable(
        spark, f"{output}/features", schema, partial(get_latest_writes, key="item_id")
    )


def photo_vectors_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of each photo's latest vector, which is null if its latest write is undecodable."""
    schema = f"path string, {_WRITE_SCHEMA}, features array<double>"
    return StoredTable(spark, f"{output}/features", schema, get_latest_writes)


def quarantine_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the deduplicated table of rejected writes and their rejection reasons."""
    schema = "write_id bigint, path string, reason string"
    return StoredTable(spark, f"{output}/quarantine", schema, DataFrame.distinct)


@contextmanager
def parse_batch(
    batch: DataFrame, batch_id: int, output: str, dimension: int
) -> Iterator[DataFrame]:
    """Deduplicate and parse a micro-batch of feature file writes, and quarantine the invalid ones."""
    with cached(
        parse_feature_files(
            repartition_if_needed(_deduplicate_writes(batch), batch), dimension
        )
    ) as parsed_df:
        rejected_df = parsed_df.where(~has_valid_vector()).withColumnRenamed(
            "status", "reason"
        )
        quarantine_table(batch.sparkSession, output).add(rejected_df, batch_id)
        yield parsed_df


def start_feature_file_stream(
    writes_df: DataFrame, output: str, dimension: int, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of feature file writes into :func:`file_vectors_table`, quarantining invalid ones."""
    table = file_vectors_table(writes_df.sparkSession, output)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with parse_batch(batch, batch_id, output, dimension) as parsed_df:
            table.add(
                get_latest_writes(parsed_df).withColumnRenamed("path", "item_id"),
                batch_id,
            )

    return start(
        writes_df.where(F.col("path").endswith(FEATURE_SUFFIX)),
        upsert_batch,
        output,
        every,
    )


def start_photo_stream(
    writes_df: DataFrame, network: Network, output: str, every: str | None = None
) -> StreamingQuery:
    """Embed a stream of photo writes into :func:`photo_vectors_table`, quarantining undecodable ones."""
    table = photo_vectors_table(writes_df.sparkSession, output)
    quarantine = quarantine_table(writes_df.sparkSession, output)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Embedding the few writes superseded within the same batch is cheaper than shuffling all photos.
        with cached(
            embed_photos(
                repartition_if_needed(_deduplicate_writes(batch), batch), network
            )
        ) as embedded_df:
            rejected_df = embedded_df.where(F.col("format") == UNDECODABLE)
            quarantine.add(rejected_df.withColumnRenamed("format", "reason"), batch_id)
            table.add(get_latest_writes(embedded_df), batch_id)

    register_decoder(writes_df.sparkSession)
    return start(
        writes_df.where(F.col("path").endswith(PHOTO_SUFFIX)),
        upsert_batch,
        output,
        every,
    )


def stream_feature_files(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Stream the feature file log and return the final parse status of each path."""
    output = output or new_shared_path(spark, "stream")
    writes_df = replay_as_stream(Dataset(spark, tables), "feature_files", output)
    start_feature_file_stream(writes_df, output, dimension).awaitTermination()
    latest_df = file_vectors_table(spark, output).read()
    return latest_df.withColumn("weighted_sum", vectors.weighted_sum("features")).drop(
        "features"
    )


def stream_extract_features(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the photo log and return each photo's final vector, exploded to one row per element."""
    dataset = Dataset(spark, tables)
    output = output or new_shared_path(spark, "stream")
    start_photo_stream(
        replay_as_stream(dataset, "image_files", output), dataset.network(), output
    ).awaitTermination()
    latest_df = photo_vectors_table(spark, output).read()
    exploded_df = latest_df.select(
        "*", F.posexplode("features").alias("position", "value")
    )
    return exploded_df.select("path", "position", "write_id", "value")


def _deduplicate_writes(batch: DataFrame) -> DataFrame:
    return deduplicate_by_key(batch, "write_id", ["modified_at"])
