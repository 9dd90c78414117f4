"""Stream history, partitioned by day so that a micro-batch reads only the partitions it needs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.runtime import create_local_dataframe, materialize
from pelage.storage import Location, escape_glob_path

MICROS_PER_DAY = 86_400_000_000
# Once a day has this many parts, the next batch that appends to it compacts them into one.
PARTS_PER_DAY = 8


def to_epoch_day(micros: Column) -> Column:
    """Convert epoch microseconds to the number of UTC days since the epoch."""
    return F.floor(micros.cast("decimal(20)") / MICROS_PER_DAY).cast("int")


def collect_distinct_days(df: DataFrame) -> list[int]:
    return [row.day for row in df.select("day").distinct().collect()]


class DailyHistory:
    """An append-only Parquet table partitioned by the integer column ``day``.

    A small index file records each day's parts and the last committed batch. Replacing it commits a batch
    atomically, so an interrupted write leaves the table unchanged. Only indexed parts are ever listed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Location.of(spark, path)
        self._schema = f"{schema}, day int"
        self._index_file = self._folder / "_index.json"

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the rows for the given days, or all rows if ``days`` is None."""
        parts = self._index()["parts"]
        selected_days = parts if days is None else set(map(str, days))
        paths = [
            escape_glob_path(self._folder / part / f"utc_day={day}")
            for day in selected_days
            for part in parts.get(day, ())
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch, unless that batch is already committed."""
        index = self._index()
        if batch_id <= index["batch_id"]:
            return
        df, parts = materialize(df), index["parts"]
        days = list(map(str, collect_distinct_days(df)))
        days_to_compact = [
            day for day in days if len(parts.get(day, ())) >= PARTS_PER_DAY
        ]
        existing_df = self.read(days_to_compact)
        part_name = f"{batch_id:08d}-{uuid.uuid4().hex[:12]}"
        merged_df = existing_df.union(df.select(*existing_df.columns)).withColumn(
            "utc_day", F.col("day")
        )
        merged_df.hint("rebalance", "utc_day").write.partitionBy("utc_day").parquet(
            str(self._folder / part_name)
        )
        parts |= {
            day: (
                [part_name]
                if day in days_to_compact
                else [*parts.get(day, ()), part_name]
            )
            for day in days
        }
        self._index_file.write(
            [json.dumps({"batch_id": batch_id, "parts": parts}).encode()]
        )

    def _index(self) -> dict:
        return (
            json.loads(self._index_file.read())
            if self._index_file.exists()
            else {"batch_id": -1, "parts": {}}
        )
