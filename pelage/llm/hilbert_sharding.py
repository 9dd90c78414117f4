"""Shard documents along a Hilbert curve over several metadata columns.

Each column is binned by quantile, the resulting cells are mapped to Hilbert indices, and the curve is split
into equally sized ranges. Each range has a compact bounding box, so a filter on any of the columns can skip
most files using Parquet statistics. Boundaries are computed from metadata alone; documents are shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.llm.batches import as_numpy, lengths_to_offsets
from pelage.llm.runs import MAX_KEY_RANGES, KeyRanges, partition_by_weight
from pelage.runtime import create_local_dataframe, materialize, ship_package
from pelage.settings import MB
from pelage.storage import escape_glob_path

# Size of the id, added to the text size when measuring a row.
ID_BYTES = 8

_CURVE_BITS = 32
_MAX_AXIS_BITS = 10
_TIE_BITS = 63 - _CURVE_BITS


def stored_size(text_col: str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ID_BYTES


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute Hilbert indices from one coordinate array per axis, with values below ``2 ** bits`` (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper)
            axes[0] ^= swap_mask | low_mask * is_upper
            axis ^= swap_mask

    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it as each bit is appended.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


@dataclass(frozen=True)
class _QuantileAxis:
    """Quantile bins for one column. The bin starting at ``starts[i]`` maps to ``cells[i]``, its quantised mid-rank."""

    starts: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, bits: int) -> _QuantileAxis:
        counts_df = df.groupBy(F.col(column).alias("key")).agg(
            F.count("*").alias("weight")
        )
        binned_df = partition_by_weight(counts_df, 1 << bits).dropna(subset="key")
        boundaries = (
            binned_df.groupBy("part")
            .agg(F.min("key").alias("start"))
            .toArrow()
            .sort_by("part")
        )
        return cls(boundaries["start"].to_numpy(), boundaries["part"].to_numpy())

    def cells_of(self, values: pa.Array) -> np.ndarray:
        cells = np.zeros(len(values), np.int64)
        bin_idx = (
            np.searchsorted(self.starts, as_numpy(values.drop_null()), "right") - 1
        )
        cells[as_numpy(values.is_valid())] = self.cells[bin_idx]
        return cells


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    n_shards: int,
    balance: str = "bytes",
    file_bytes: int = 256 * MB,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write ``docs`` to a new ``output_dir`` as Parquet partitioned by shard, and return the written table.

    The output has the columns of ``docs`` plus ``shard`` and ``slot``, the 0-based row number within the shard.
    Existing columns with those names are replaced. With ``balance="bytes"``, each shard's ``stored_size`` is
    within one document of the mean. With ``"rows"``, row counts differ by at most one.

    Nulls sort first on every axis. Ties within a cell are broken by a hash of id and text, so a skewed
    cell can be split like any other range, even if its ids are null or equal. Duplicate rows stay together
    and count as one large document.
    """
    if balance not in ("bytes", "rows"):
        raise ValueError(
            f"Shards are balanced by 'bytes' or 'rows', not by {balance!r}"
        )
    if not (0 < len(dimensions) <= _CURVE_BITS and 0 < n_shards <= MAX_KEY_RANGES):
        raise ValueError(
            f"Give 1 to {_CURVE_BITS} dimensions and 1 to {MAX_KEY_RANGES} shards"
        )
    spark = docs.sparkSession
    ship_package(spark)
    axis_cols = [f"axis_{i}" for i in range(len(dimensions))]
    tiebreaker = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - _TIE_BITS)
    keys = [
        tiebreaker.alias("tie"),
        *(F.col(column).alias(name) for column, name in zip(dimensions, axis_cols)),
    ]
    metadata_df = materialize(docs.select(stored_size(text_col).alias("size"), *keys))

    bits = min(_CURVE_BITS // len(axis_cols), _MAX_AXIS_BITS)
    position = _make_position_udf(
        [_QuantileAxis.of(metadata_df, name, bits) for name in axis_cols], bits
    )("tie", *axis_cols)
    total_bytes = metadata_df.select(F.sum("size")).first()[0] or 1
    files_per_shard = min(
        math.ceil(total_bytes / n_shards / file_bytes), MAX_KEY_RANGES // n_shards
    )
    weight = F.col("size") if balance == "bytes" else F.lit(1)
    ranges = KeyRanges.of(
        metadata_df.select(position.alias("key"), weight.alias("weight")),
        n_shards * files_per_shard,
    )

    keyed_df = docs.select(F.struct("*").alias("row"), *keys).select(
        "row", position.alias("position")
    )
    output_cols = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    sharded_df = _partition_by_key_range(keyed_df, ranges, files_per_shard).select(
        *output_cols, "slot", "shard"
    )
    sharded_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(escape_glob_path(output_dir))


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's bounding box: ``min_<column>`` and ``max_<column>`` for every dimension."""
    agg_funcs = {"min": F.min, "max": F.max}
    bounds = [
        func(column).alias(f"{prefix}_{column}")
        for column in dimensions
        for prefix, func in agg_funcs.items()
    ]
    return sharded_df.groupBy("shard").agg(*bounds)


def _make_position_udf(
    axes: Sequence[_QuantileAxis], bits: int
) -> Callable[..., Column]:
    @F.arrow_udf("long")
    def compute_position(tiebreakers: pa.Array, *columns: pa.Array) -> pa.Array:
        index = hilbert_index(
            [axis.cells_of(column) for axis, column in zip(axes, columns)], bits
        )
        return pa.array(index << _TIE_BITS | tiebreakers.to_numpy())

    return compute_position


def _partition_by_key_range(
    df: DataFrame, ranges: KeyRanges, files_per_shard: int
) -> DataFrame:
    """Repartition into one sorted partition per key range, and assign row numbers within each shard."""
    spark = df.sparkSession
    shards = ranges.parts // files_per_shard
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    first_slots = row_offsets - row_offsets[np.searchsorted(shards, shards)]
    lookup_df = create_local_dataframe(
        spark,
        zip(range(len(shards)), shards, first_slots),
        "run int, shard int, first_slot long",
    )

    @F.arrow_udf("int")
    def find_range_id(positions: pa.Array) -> pa.Array:
        return pa.array(ranges.containing(positions.to_numpy()))

    row_in_partition = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    return (
        df.withColumn("run", find_range_id("position"))
        .join(F.broadcast(lookup_df), "run", "left")
        .repartitionById(max(len(shards), 1), "run")
        .sortWithinPartitions("shard", "position")
        .withColumn("slot", F.col("first_slot") + row_in_partition)
    )
