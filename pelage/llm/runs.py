"""Range partitioning by equal weight. Unlike Spark's range partitioner, the boundaries do not depend on sampling."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelage.runtime import create_local_dataframe, materialize

# Caps the size of the range table sent to every task. Beyond this limit, each range gets larger instead.
MAX_KEY_RANGES = 1 << 19


@dataclass(frozen=True)
class KeyRanges:
    """Sorted non-empty key ranges: their partition ids (``parts``), first keys (``starts``) and row counts (``rows``)."""

    parts: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, n_partitions: int) -> KeyRanges:
        """Compute ranges from rows with a long ``key`` and a ``weight``. Equal keys stay in the same range."""
        keys_df = df.groupBy("key").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("rows")
        )
        ranges_df = (
            partition_by_weight(keys_df, n_partitions)
            .groupBy("part")
            .agg(F.min("key"), F.sum("rows"))
        )
        return cls(
            *(
                column.to_numpy()
                for column in ranges_df.toArrow().sort_by("part").columns
            )
        )

    def containing(self, keys: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.starts, keys, "right") - 1).astype(np.int32)


def partition_by_weight(df: DataFrame, n_partitions: int) -> DataFrame:
    """Add a ``part`` column that splits rows, ordered by their unique ``key``, into partitions of equal ``weight``.

    Each row is assigned by the midpoint of its cumulative weight interval. The running total is computed
    within Spark range partitions, each offset by the total weight of the preceding ones.
    """
    partitioned_df = materialize(
        df.repartitionByRange("key").withColumn("piece", F.spark_partition_id())
    )
    partition_weights = sorted(
        partitioned_df.groupBy("piece").agg(F.sum("weight")).collect()
    )
    *offsets, total_weight = accumulate(
        (weight for _, weight in partition_weights), initial=0
    )
    offsets_df = create_local_dataframe(
        df.sparkSession,
        zip((partition_id for partition_id, _ in partition_weights), offsets),
        "piece int, offset long",
    )
    cumulative_weight = F.col("offset") + F.sum("weight").over(
        Window.partitionBy("piece").orderBy("key")
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "piece")
        .withColumn(
            "twice_middle",
            (2 * cumulative_weight - F.col("weight")).cast("decimal(20)"),
        )
        .select(
            *df.columns,
            F.expr(
                f"twice_middle * {n_partitions} div {2 * max(total_weight, 1)}"
            ).alias("part"),
        )
    )
