"""Ranking and cumulative aggregates within groups of any size.

A plain window processes a whole group in one task. These operators either limit each partition
before the shuffle, or split a group across range partitions and combine the partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pelage.runtime import materialize

Order = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Up to its group-limit threshold Spark applies the limit in every partition before the shuffle,
    so a skewed group shuffles at most ``n`` rows per partition. A larger ``n`` requires a full ranking.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(rank_column, F.row_number().over(window))
    else:
        ranked = rank_within(df, keys, order_by, rank_column)
    return ranked.where(F.col(rank_column) <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_write_order() -> Order:
    """Return the sort order that puts the latest write first, breaking ties by highest ``write_id``."""
    return [F.desc("modified_at"), F.desc("write_id")]


def get_latest_writes(writes: DataFrame, key: str = "path") -> DataFrame:
    """Return the latest write for each file."""
    return first_per_group(writes, [key], latest_write_order())


def rank_within(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_column: str
) -> DataFrame:
    """Number the rows of each group from 1, or of the whole table if ``keys`` is empty.

    A row's rank is its position in its group within the partition, plus the group's row count in earlier partitions.
    """
    partitioned = _range_partition_and_sort(df, keys, order_by)
    if not keys and partitioned.rdd.getNumPartitions() == 1:
        return partitioned.select(*df.columns, (F.col("_row") + 1).alias(rank_column))
    offsets = (
        partitioned.groupBy("_piece", *keys)
        .agg(F.min("_row").alias("_first_row"), F.count("*").alias("_size"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_size").over(_preceding_partitions_window(keys)), F.lit(0)
            ),
        )
    )
    row_number = F.col("_before") + F.col("_row") - F.col("_first_row") + 1
    return partitioned.join(offsets, ["_piece", *keys]).select(
        *df.columns, row_number.alias(rank_column)
    )


def running_minimum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the cumulative minimum of ``value_column`` within each group, including the current row."""
    partitioned = _range_partition_and_sort(df, keys, order_by)
    # Only a group that began in an earlier partition has a preceding minimum: at most one row per partition.
    preceding_minimums = (
        partitioned.groupBy("_piece", *keys)
        .agg(F.min(value_column).alias("_least"))
        .select(
            "_piece",
            *keys,
            F.min("_least").over(_preceding_partitions_window(keys)).alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    return partitioned.join(preceding_minimums, ["_piece", *keys], "left").select(
        *df.columns,
        F.least(
            F.min(value_column).over(_cumulative_window(keys)), F.col("_carried")
        ).alias(output_column),
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_columns: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Replace ``value_columns`` with their cumulative sums within each group, including the current row.

    Rows are sorted and summed in ``n_partitions`` tasks, which defaults to the session's shuffle partition count.
    """
    partitioned = _range_partition_and_sort(df, keys, order_by, n_partitions)
    preceding_totals = (
        partitioned.groupBy("_piece", *keys)
        .agg(*(F.sum(column).alias(column) for column in value_columns))
        .select(
            "_piece",
            *keys,
            *(
                F.sum(column)
                .over(_preceding_partitions_window(keys))
                .alias(f"_{column}")
                for column in value_columns
            ),
        )
    )
    totals = {
        column: F.sum(column).over(_cumulative_window(keys))
        + F.coalesce(f"_{column}", F.lit(0))
        for column in value_columns
    }
    if n_partitions:
        partitioned = partitioned.repartition(n_partitions, "_piece", *keys)
    return (
        partitioned.join(preceding_totals, ["_piece", *keys])
        .withColumns(totals)
        .select(df.columns)
    )


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy("_piece", *keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Order, n_partitions: int | None = None
) -> DataFrame:
    """Sort into range partitions and add each row's partition id and row id. Keys must not be null.

    Range bounds come from a random sample, so the result is materialized to keep repeated reads consistent.
    """
    partitioned = (
        df.repartitionByRange(n_partitions, *keys, *order_by)
        if n_partitions
        else df.repartitionByRange(*keys, *order_by)
    )
    position_columns = {
        "_piece": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.sortWithinPartitions(*keys, *order_by).withColumns(position_columns)
    )


def _preceding_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
