"""Measure the lag between each photo upload and its feature extraction.

A stream-stream join would have to drop late rows or keep all rows in state, and it would pair every
upload of a frequently rewritten path with every extraction of it. Instead, both streams feed one narrow
event table, and each micro-batch recomputes an as-of join for the affected paths and days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pelage.functions.names import FEATURE_SUFFIX, PHOTO_SUFFIX, photo_path
from pelage.operators.ordering import running_minimum
from pelage.plans.dataset import Dataset
from pelage.runtime import new_shared_path
from pelage.sources.stored import StoredTable
from pelage.streaming.history import (
    MICROS_PER_DAY,
    DailyHistory,
    to_epoch_day,
    collect_distinct_days,
)
from pelage.streaming.running import replay_as_stream, start

DEADLINE_HOURS = 24

_MICROS_PER_HOUR = 3_600_000_000
_NUM_PATH_BUCKETS = 1 << 20
_EVENT_SCHEMA = "is_upload boolean, write_id bigint, path string, micros bigint"


def matches_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of uploads, each with the earliest extraction matched so far."""

    def get_earliest_extractions(df: DataFrame) -> DataFrame:
        grouped_by_upload = df.groupBy("write_id", "path", "uploaded_at")
        return grouped_by_upload.agg(F.min("extracted_at").alias("extracted_at"))

    schema = (
        "write_id bigint, path string, uploaded_at timestamp, extracted_at timestamp"
    )
    return StoredTable(spark, f"{output}/matches", schema, get_earliest_extractions)


def match_uploads(events_df: DataFrame, deadline_micros: int) -> DataFrame:
    """Match each upload to the first extraction of its path at or after the upload time, if within the deadline."""
    latest_first = [F.desc("micros"), "is_upload", "write_id"]
    timeline_df = events_df.withColumn(
        "extraction", F.expr("IF(is_upload, NULL, micros)")
    )
    matched_df = running_minimum(
        timeline_df, ["path"], latest_first, "extraction", "next"
    )
    return matched_df.where("is_upload").selectExpr(
        "write_id",
        "path",
        "timestamp_micros(micros) AS uploaded_at",
        f"timestamp_micros(IF(next - micros <= {deadline_micros}, next, NULL)) AS extracted_at",
    )


def start_lag_stream(
    photo_writes_df: DataFrame,
    feature_writes_df: DataFrame,
    output: str,
    deadline_hours: int = DEADLINE_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Keep :func:`matches_table` up to date, whether the upload or the extraction arrives first."""
    spark = photo_writes_df.sparkSession
    deadline_micros = deadline_hours * _MICROS_PER_HOUR
    deadline_days = math.ceil(deadline_micros / MICROS_PER_DAY)
    history = DailyHistory(spark, f"{output}/events", _EVENT_SCHEMA)
    matches = matches_table(spark, output)
    uploads_df = _writes_to_events(photo_writes_df, PHOTO_SUFFIX, is_upload=True)
    extractions_df = _writes_to_events(
        feature_writes_df, PHOTO_SUFFIX + FEATURE_SUFFIX, is_upload=False
    )

    def update_matches(batch: DataFrame, batch_id: int) -> None:
        history.add(batch, batch_id)
        if days := collect_distinct_days(batch):
            history_df = history.read(
                day + offset
                for day in days
                for offset in range(-deadline_days, deadline_days + 1)
            )
            buckets_df = batch.select(_path_bucket().alias("group")).distinct()
            affected_df = history_df.join(
                F.broadcast(buckets_df), _path_bucket() == F.col("group"), "left_semi"
            )
            matches.add(
                match_uploads(affected_df.distinct(), deadline_micros), batch_id
            )

    events_df = uploads_df.union(extractions_df.withColumn("path", photo_path("path")))
    return start(
        events_df.withColumn("day", to_epoch_day(F.col("micros"))),
        update_matches,
        output,
        every,
    )


def stream_extraction_lag(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream both logs and return each upload's lag, flagging it as overdue if not extracted within a day."""
    dataset, output = Dataset(spark, tables), output or new_shared_path(spark, "stream")
    photos_df, features_df = (
        replay_as_stream(dataset, name, output)
        for name in ("image_files", "feature_files")
    )
    start_lag_stream(photos_df, features_df, output).awaitTermination()
    matches_df = matches_table(spark, output).read()
    return matches_df.selectExpr(
        "*",
        "(unix_micros(extracted_at) - unix_micros(uploaded_at)) div 1000000 AS lag_seconds",
        "extracted_at IS NULL AS overdue",
    )


def _path_bucket() -> Column:
    """Hash ``path`` into a fixed number of buckets, so any batch's bucket set is small enough to broadcast.

    Collisions are harmless: rematching a path that only shares a bucket with a new event changes nothing.
    """
    return F.pmod(F.xxhash64("path"), F.lit(_NUM_PATH_BUCKETS))


def _writes_to_events(writes_df: DataFrame, suffix: str, is_upload: bool) -> DataFrame:
    return writes_df.where(F.col("path").endswith(suffix)).selectExpr(
        f"{is_upload} AS is_upload",
        "write_id",
        "path",
        "unix_micros(modified_at) AS micros",
    )
