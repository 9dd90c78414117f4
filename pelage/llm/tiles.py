"""Skew-aware pairwise comparison of an index cell's members and queries, in tiles of bounded size.

A cell is an index's grouping key, such as an inverted list, a hash bucket or a size band. Members are
the rows indexed in the cell, and queries (flagged by the ``visitor`` column) are the rows that probe it.
In a skewed cell, both sides are hashed into blocks, and each (member block, query block) pair forms a
tile. Every member-query pair appears in exactly one tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.llm.batches import Batches, group_batches
from pelage.llm.frames import map_batches
from pelage.operators.sharing import join_lookup_table
from pelage.runtime import materialize

Tiles = Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]

# Minimum block size when splitting for load balancing, beyond what the memory limit requires.
_MIN_BLOCK_ROWS = 2048


def map_tiles(
    entries_df: DataFrame,
    compare_fn: Callable[..., Batches],
    schema: str,
    weight: Column,
    max_block_weight: int,
    **kwargs,
) -> DataFrame:
    """Call ``compare_fn`` in each task with an iterator over the (members, queries) batches of its tiles.

    ``entries_df`` must include the columns ``cell`` and ``id`` (longs) and ``visitor`` (true for queries).
    ``max_block_weight`` is an approximate limit on the total ``weight`` of a block's rows.
    """
    is_query = F.col("visitor")
    height = F.coalesce("member_blocks", F.lit(1))
    width = F.coalesce("visitor_blocks", F.lit(1))
    block_id = F.pmod(
        F.xxhash64("id", "cell"), F.when(is_query, width).otherwise(height)
    )
    query_tiles = F.sequence(block_id, height * width - 1, width)
    member_tiles = F.sequence(block_id * width, block_id * width + width - 1)
    tiled_df = (
        join_lookup_table(
            entries_df,
            _find_skewed_cells(entries_df, weight, max_block_weight),
            "cell",
            "left",
        )
        .select(
            *entries_df.columns,
            F.explode(F.when(is_query, query_tiles).otherwise(member_tiles)).alias(
                "tile"
            ),
        )
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
    )
    return map_batches(
        tiled_df, lambda batches: compare_fn(_iter_tiles(batches), **kwargs), schema
    )


def _find_skewed_cells(
    entries_df: DataFrame, weight: Column, max_block_weight: int
) -> DataFrame:
    """Return block counts for cells that must be split to meet the weight limit or balance pairs across tasks."""
    side_filters = {"member": ~F.col("visitor"), "visitor": F.col("visitor")}
    cell_stats_df = materialize(
        entries_df.groupBy("cell").agg(
            *(
                F.count_if(condition).cast("double").alias(f"{side}_rows")
                for side, condition in side_filters.items()
            ),
            *(
                F.sum(F.when(condition, weight)).alias(f"{side}_weight")
                for side, condition in side_filters.items()
            ),
        )
    )
    n_pairs = (
        cell_stats_df.select(
            F.sum(F.col("member_rows") * F.col("visitor_rows"))
        ).first()[0]
        or 0
    )
    n_tasks = int(entries_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = max(2 * math.sqrt(n_pairs / n_tasks), _MIN_BLOCK_ROWS)

    def count_blocks(side: str) -> Column:
        n_blocks = F.greatest(
            F.col(f"{side}_weight") / max_block_weight,
            F.col(f"{side}_rows") / block_rows,
            F.lit(1),
        )
        return F.ceil(n_blocks).alias(f"{side}_blocks")

    return cell_stats_df.select("cell", *map(count_blocks, side_filters)).where(
        F.greatest("member_blocks", "visitor_blocks") > 1
    )


def _iter_tiles(batches: Batches) -> Tiles:
    for tile in group_batches(batches, "cell", "tile"):
        members = tile.filter(pc.invert(tile["visitor"]))
        queries = tile.filter(tile["visitor"])
        if members.num_rows and queries.num_rows:
            yield members, queries
