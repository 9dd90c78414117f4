"""Labelled vectors, cached on the executors for iterative learners that make many passes over the data.

Each pass sends the model to the executors and sums one array per task with an executor-side tree reduction. The
rows are cached as an RDD because a DataFrame would be replanned and converted again on every pass.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.arrays import group_indices_by_label, to_matrix
from pelage.runtime import get_parallelism, ship_package, limit_arrow_batch_size
from pelage.settings import MB, PASS_TASK_BYTES

# Large classes are split into blocks that stay in the CPU cache between the two matrix products of a pass.
_BLOCK_BYTES = 1 * MB
_MIN_BLOCK_ROWS = 100
# A block's background vector is estimated from its first rows. A poor estimate costs memory, but is still lossless.
_BACKGROUND_SAMPLE_ROWS = 64
# If more than this fraction of the values differs from the background, the block is stored densely.
_MAX_SPARSE_DENSITY = 0.9
# To use idle cores, tasks can be up to this many times smaller than their target size.
_SMALLEST_TASK_RATIO = 128
# Input size per pass for each node of the reduction tree, including the root.
_MERGED_BYTES = 256 * MB
_MAX_FAN_IN = 64
# Partial sums up to this total size do not justify another stage and are reduced on the driver.
_COLLECTED_BYTES = 1 * MB
# Smaller models are captured in the task closure, which Spark broadcasts anyway.
_BROADCAST_THRESHOLD_BYTES = MB // 2


@dataclass(frozen=True)
class Block:
    """Vectors of one class, stored sparsely as the values that differ from ``background`` (0 if it is None).

    Activations are mostly zero, and after standardization each feature is dominated by one other value.
    Duplicates that were read together share a row. ``copies[row, draw]`` counts those in a draw's training set.
    """

    label: str
    dimension: int
    background: np.ndarray | None
    lengths: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    copies: np.ndarray
    keys: np.ndarray
    checksum: int

    @classmethod
    def pack(cls, label: str, rows: pa.RecordBatch) -> Block:
        vectors = to_matrix(rows["features"])
        draws = to_matrix(rows["draws"])
        hashes = rows["hash"].to_numpy()
        keys, first_seen = rows["key"].to_numpy(), {}
        first_indices = [
            first_seen.setdefault((key, vector.tobytes()), row)
            for row, (key, vector) in enumerate(zip(keys.tolist(), vectors))
        ]
        unique_indices, inverse = np.unique(first_indices, return_inverse=True)
        copies = np.zeros(
            (len(unique_indices), draws.shape[1]), np.min_scalar_type(len(vectors))
        )
        np.add.at(copies, inverse, draws)
        return cls._of(
            label,
            vectors[unique_indices],
            copies,
            keys[unique_indices],
            int(hashes.sum()),
        )

    @classmethod
    def _of(
        cls,
        label: str,
        vectors: np.ndarray,
        copies: np.ndarray,
        keys: np.ndarray,
        checksum: int,
    ) -> Block:
        background = _column_modes(vectors[:_BACKGROUND_SAMPLE_ROWS])
        diff_mask = vectors != background
        row_indices, positions = np.nonzero(
            diff_mask | (diff_mask.mean() > _MAX_SPARSE_DENSITY)
        )
        return cls(
            label=label,
            dimension=vectors.shape[1],
            background=background if background.any() else None,
            lengths=np.bincount(row_indices, minlength=len(vectors)).astype(np.int32),
            positions=positions.astype(np.min_scalar_type(vectors.shape[1])),
            values=vectors[row_indices, positions],
            copies=copies,
            keys=keys,
            checksum=checksum,
        )

    @classmethod
    def join(cls, parts: Sequence[Block]) -> Block:
        if len(parts) == 1:
            return parts[0]
        arrays = map(
            np.concatenate,
            zip(*((part.dense(), part.copies, part.keys) for part in parts)),
        )
        return cls._of(parts[0].label, *arrays, sum(part.checksum for part in parts))

    def __len__(self) -> int:
        return len(self.lengths)

    def where(self, row_mask: np.ndarray) -> Block:
        value_mask = np.repeat(row_mask, self.lengths)
        row_fields = {
            name: getattr(self, name)[row_mask]
            for name in ("lengths", "copies", "keys")
        }
        return replace(
            self,
            positions=self.positions[value_mask],
            values=self.values[value_mask],
            **row_fields,
        )

    def dense(self) -> np.ndarray:
        if len(self.values) == len(self) * self.dimension:
            return self.values.reshape(len(self), self.dimension)
        flat = (
            np.zeros(len(self) * self.dimension)
            if self.background is None
            else np.tile(self.background, len(self))
        )
        row_starts = np.repeat(np.arange(len(self)) * self.dimension, self.lengths)
        flat[row_starts + self.positions] = self.values
        return flat.reshape(len(self), self.dimension)


@dataclass(frozen=True)
class CachedBlocks:
    """A cached RDD of blocks, with a ``checksum`` that is independent of row order and partitioning."""

    blocks: RDD[Block]
    checksum: int

    @classmethod
    def union(cls, parts: Sequence[CachedBlocks]) -> CachedBlocks:
        if len(parts) == 1:
            return parts[0]
        blocks = parts[0].blocks.context.union([part.blocks for part in parts])
        return cls(blocks, sum(part.checksum for part in parts) % 2**64)

    def total(
        self,
        aggregate_fn: Callable[[Iterable[Block], Any], np.ndarray],
        model: Any,
        n_bytes: int,
    ) -> np.ndarray:
        """Sum ``aggregate_fn(blocks, model)`` over all partitions. The model and each result are ``n_bytes`` in size.

        Regardless of the number of tasks, the driver collects only one sum, or a few small ones. Partial sums
        are added in task order, so repeating a pass gives bit-identical results.
        """
        fan_in = min(max(_MERGED_BYTES // n_bytes, 2), _MAX_FAN_IN)
        broadcast_model = (
            self.blocks.context.broadcast(model)
            if n_bytes >= _BROADCAST_THRESHOLD_BYTES
            else None
        )
        closure_model = None if broadcast_model else model

        def aggregate_partition(
            task: int, blocks: Iterable[Block]
        ) -> list[tuple[int, np.ndarray]]:
            _freeze_worker_gc()
            return [
                (
                    task,
                    aggregate_fn(
                        blocks,
                        broadcast_model.value if broadcast_model else closure_model,
                    ),
                )
            ]

        try:
            sums, n_tasks = (
                self.blocks.mapPartitionsWithIndex(aggregate_partition),
                self.blocks.getNumPartitions(),
            )
            while n_tasks > min(max(_COLLECTED_BYTES // n_bytes, 1), fan_in):
                n_tasks = math.ceil(n_tasks / fan_in)
                sums = sums.partitionBy(
                    n_tasks, lambda task: task // fan_in
                ).mapPartitionsWithIndex(_merge_partial_sums)
            results = sums.values().map(_CompressedArray.of)
            total = reduce(
                operator.add, (result.array() for result in results.collect())
            )
            # Without this, shuffle files from every pass accumulate until Spark happens to run garbage collection.
            results.cleanShuffleDependencies()
            return total
        finally:
            if broadcast_model:
                broadcast_model.destroy()


@contextmanager
def cached_blocks(examples: DataFrame) -> Iterator[CachedBlocks]:
    """Pack and cache examples for the duration of a ``with`` block. Lost blocks are recomputed from lineage.

    ``examples`` has a ``label`` and finite ``features`` of a fixed dimension, and optionally a boolean array
    ``draws`` and a numeric ``key``. The input splits are packed and measured first, and then repartitioned
    to the target input size for one task of a pass.
    """
    spark = examples.sparkSession
    ship_package(spark)
    draws = F.col("draws") if "draws" in examples.columns else F.array(F.lit(True))
    key = F.col("key") if "key" in examples.columns else F.lit(0).cast("tinyint")
    row_hash = F.xxhash64("label", "features", draws, key)
    rows = examples.select(
        "label",
        "features",
        draws.alias("draws"),
        key.alias("key"),
        row_hash.alias("hash"),
    )

    with ExitStack() as stack:

        def persist(blocks: RDD[Block]) -> RDD[Block]:
            stack.callback(blocks.unpersist)
            return blocks.persist(StorageLevel.MEMORY_AND_DISK)

        with limit_arrow_batch_size(spark):
            splits = persist(
                rows.mapInArrow(_pack_blocks, "block binary").rdd.map(
                    lambda row: pickle.loads(row.block)
                )
            )
            n_bytes, checksum = splits.map(
                lambda block: (8 * len(block) * block.dimension, block.checksum)
            ).fold((0, 0), lambda acc, x: (acc[0] + x[0], acc[1] + x[1]))
        n_tasks = max(
            math.ceil(n_bytes / PASS_TASK_BYTES.get(spark)),
            estimate_partition_count(spark, n_bytes, get_parallelism(spark)),
        )
        blocks = persist(
            _repartition_blocks(splits, n_tasks).mapPartitions(_merge_small_blocks)
        )
        blocks.count()
        splits.unpersist()
        yield CachedBlocks(blocks, checksum % 2**64)


def estimate_partition_count(spark: SparkSession, n_bytes: int, at_most: int) -> int:
    """Return the partition count for ``n_bytes`` of vectors at the minimum useful task size, up to ``at_most``."""
    min_task_bytes = PASS_TASK_BYTES.get(spark) / _SMALLEST_TASK_RATIO
    return min(max(math.ceil(n_bytes / min_task_bytes), 1), at_most)


@dataclass(frozen=True)
class _CompressedArray:
    """A losslessly compressed array, used because Spark compresses shuffle data but not task results."""

    content: bytes
    dtype: np.dtype
    shape: tuple[int, ...]

    @classmethod
    def of(cls, array: np.ndarray) -> _CompressedArray:
        # Byte shuffle: bytes of the same significance are similar, so grouping them improves compression.
        byte_planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        return cls(
            pa.compress(byte_planes.tobytes(), "zstd", asbytes=True),
            array.dtype,
            array.shape,
        )

    def array(self) -> np.ndarray:
        content = pa.decompress(
            self.content,
            math.prod(self.shape) * self.dtype.itemsize,
            "zstd",
            asbytes=True,
        )
        byte_planes = np.frombuffer(content, np.uint8).reshape(self.dtype.itemsize, -1)
        return np.stack(byte_planes, axis=1).view(self.dtype).reshape(self.shape)


def _merge_partial_sums(
    task: int, sums: Iterable[tuple[int, np.ndarray]]
) -> list[tuple[int, np.ndarray]]:
    _freeze_worker_gc()
    sorted_sums = sorted(sums, key=operator.itemgetter(0))
    return [
        (task, reduce(operator.add, (partial_sum for _, partial_sum in sorted_sums)))
    ]


def _repartition_blocks(blocks: RDD[Block], n_tasks: int) -> RDD[Block]:
    if n_tasks <= blocks.getNumPartitions():
        return blocks.coalesce(n_tasks)
    keyed_blocks = blocks.mapPartitionsWithIndex(
        lambda partition_id, partition: enumerate(partition, partition_id)
    )
    return keyed_blocks.partitionBy(n_tasks, int).values()


def _merge_small_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Merge small blocks of the same class across batches to reduce the per-block overhead of each pass."""
    pending_by_label: dict[str, list[Block]] = defaultdict(list)
    for block in blocks:
        parts = pending_by_label[block.label]
        if parts and sum(map(len, parts)) + len(block) > _rows_per_block(
            block.dimension
        ):
            yield Block.join(parts)
            parts.clear()
        parts.append(block)
    yield from map(Block.join, pending_by_label.values())


def _column_modes(vectors: np.ndarray) -> np.ndarray:
    """Return the most frequent value of each column, or 0 where no value repeats."""
    ordered = np.sort(vectors, axis=0)
    row_indices = np.arange(len(vectors))[:, None]
    run_starts = np.maximum.accumulate(
        row_indices * (ordered != np.roll(ordered, 1, axis=0))
    )
    repeats = row_indices - run_starts
    return np.where(
        repeats.any(axis=0),
        ordered[repeats.argmax(axis=0), np.arange(vectors.shape[1])],
        0,
    )


def _rows_per_block(dimension: int) -> int:
    return max(_BLOCK_BYTES // (8 * dimension), _MIN_BLOCK_ROWS)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        max_rows = _rows_per_block(len(batch["features"][0]))
        for label, row_indices in group_indices_by_label(batch["label"]):
            chunks = np.array_split(row_indices, math.ceil(len(row_indices) / max_rows))
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(Block.pack(label, batch.take(chunk)))
                        for chunk in chunks
                    ]
                }
            )


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from garbage collection, so the worker's GC run after each task is near-instant."""
    gc.collect()
    gc.freeze()
