"""Corpus-wide counts of the n-grams at every position of every text.

Texts are tokenised once and stored in blocks. Each block pre-aggregates its n-gram counts and sends one
request per hash range to the task that aggregates that range. Totals are returned in request order, so
responses need no keys. Each n-gram is shuffled once per block regardless of its frequency, and no count
table is ever broadcast or pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.batches import (
    Batches,
    as_numpy,
    flatten_bytes,
    group_batches,
    lengths_to_offsets,
    run_starts,
    to_binary_array,
    rebatch_by_text_size,
)
from pelage.llm.frames import map_batches, estimate_task_count
from pelage.llm.varints import encode_varints, decode_varints
from pelage.llm.words import HashedWords
from pelage.runtime import materialize

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Ngrams:
    """A block's token positions, grouped by the n-gram ending at each position."""

    def __init__(self, tokens: HashedWords, n: int):
        ngrams = tokens.ngrams(n)
        self.order = ngrams.grouping_order()
        self.hashes = ngrams.hashes[self.order]
        self.starts = run_starts(self.hashes)


@dataclass(frozen=True)
class CountedBlock:
    """A block's ``id`` and ``training`` columns, its tokens, and the corpus counts of its n-grams for each order."""

    texts: pa.RecordBatch
    tokens: HashedWords
    totals: list[np.ndarray]

    def counts(self, n: int, leave_one_out: bool) -> np.ndarray:
        """Return the corpus count of the n-gram at each position, optionally excluding occurrences in the same text."""
        ngrams = _Ngrams(self.tokens, n)
        starts, totals = ngrams.starts, self.totals[n - 1]
        if leave_one_out:
            starts = run_starts(ngrams.hashes, self.tokens.rows[ngrams.order])
            totals = _expand_runs(totals, ngrams.starts, len(ngrams.order))[starts]
            totals -= np.diff(starts, append=len(ngrams.order))
        return _expand_to_input_order(totals, starts, ngrams.order)


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized blocks with their n-gram totals, and the training set's ``n_texts``, ``n_tokens`` and ``n_types``."""

    parts: DataFrame
    order: int
    n_tasks: int
    n_texts: int
    n_tokens: int
    n_types: int

    @classmethod
    def of(cls, texts: DataFrame, order: int, block_bytes: int) -> CountedCorpus:
        """Count n-grams up to ``order`` over the training rows of ``texts`` (``id``, ``text``, ``training``)."""
        schema = "packed binary, n_bytes long, n_texts long"
        blocks = map_batches(texts, _serialize_blocks, schema, block_bytes=block_bytes)
        blocks = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        n_blocks, n_bytes, n_texts = blocks.select(
            F.count("*"), F.sum("n_bytes"), F.sum("n_texts")
        ).first()
        n_ranges = math.ceil((n_bytes or 1) / block_bytes)
        n_tasks = estimate_task_count(texts.sparkSession, n_blocks, n_bytes or 0)

        counts_by_order = [
            _count_ngrams(blocks, n, n_ranges, min(n_tasks, n_ranges))
            for n in range(1, order + 1)
        ]
        n_tokens, n_types = (
            counts_by_order[0].select(F.sum("n_tokens"), F.sum("n_types")).first()
        )
        totals = reduce(DataFrame.union, counts_by_order).select(
            "block", "n", "range", "totals"
        )
        parts = blocks.select("block", "packed").unionByName(
            totals, allowMissingColumns=True
        )
        return cls(parts, order, n_tasks, n_texts or 0, n_tokens or 0, n_types or 0)

    def map_blocks(
        self, func: Callable[[CountedBlock], pa.RecordBatch], schema: str
    ) -> DataFrame:
        sorted_parts = self.parts.repartition(
            self.n_tasks, "block"
        ).sortWithinPartitions("block", "n", "range")
        return map_batches(
            sorted_parts,
            lambda batches: map(func, _iter_counted_blocks(batches)),
            schema,
        )


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as the query completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _count_ngrams(blocks: DataFrame, n: int, n_ranges: int, n_tasks: int) -> DataFrame:
    """Count n-grams of a single order, so that only one order's shuffled keys are on disk at a time."""
    with eager_shuffle_cleanup(blocks.sparkSession):
        schema = "block long, range int, hashes binary, counts binary"
        requests = map_batches(
            blocks.select("block", "packed"),
            _build_count_requests,
            schema,
            n=n,
            n_ranges=n_ranges,
        )
        requests_by_range = requests.repartitionById(
            n_tasks, "range"
        ).sortWithinPartitions("range")
        schema = "block long, range int, totals binary, n_tokens long, n_types long"
        return materialize(
            map_batches(requests_by_range, _answer, schema).withColumn("n", F.lit(n))
        )


def _serialize_blocks(batches: Batches, block_bytes: int) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in rebatch_by_text_size(batches, block_bytes):
        tokens = HashedWords.of(batch["text"]).terminated()
        encoded = pa.LargeListArray.from_arrays(
            tokens.offsets, pa.array(tokens.hashes).dictionary_encode()
        )
        block = batch.drop_columns("text").append_column("tokens", encoded)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        row = {
            "packed": sink.getvalue().to_pybytes(),
            "n_bytes": batch.nbytes,
            "n_texts": batch["training"].true_count,
        }
        yield pa.RecordBatch.from_pylist([row])


def _deserialize_block(serialized: pa.Scalar) -> tuple[pa.RecordBatch, HashedWords]:
    block = pa.ipc.open_stream(
        serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    encoded = block["tokens"]
    return block.drop_columns("tokens"), HashedWords(
        encoded.values.dictionary_decode().to_numpy(), encoded.offsets.to_numpy()
    )


def _build_count_requests(batches: Batches, n: int, n_ranges: int) -> Batches:
    for batch in batches:
        for block_id, serialized in zip(batch["block"], batch["packed"]):
            texts, tokens = _deserialize_block(serialized)
            ngrams = _Ngrams(tokens, n)
            is_training = np.repeat(as_numpy(texts["training"]), tokens.lengths)[
                ngrams.order
            ]
            hashes = ngrams.hashes[ngrams.starts]
            counts = _sum_runs(is_training, ngrams.starts)
            range_ids = ((hashes >> 32) * n_ranges >> 32).astype(np.int32)
            starts = run_starts(range_ids)
            offsets = np.append(starts, len(range_ids))
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(starts)),
                    "range": range_ids[starts],
                    "hashes": to_binary_array(hashes, 8 * offsets),
                    "counts": encode_varints(counts, offsets),
                }
            )


def _answer(batches: Batches) -> Batches:
    """Yield the totals for each count request. The first row of a range also carries its token and type counts."""
    for requests in group_batches(batches, "range"):
        data, offsets = flatten_bytes(requests["hashes"])
        hashes = data.view(np.uint64)
        order = np.argsort(hashes)
        starts = run_starts(hashes[order])
        totals = _sum_runs(decode_varints(requests["counts"])[order], starts)
        is_first = np.arange(requests.num_rows) == 0
        yield pa.record_batch(
            {
                "block": requests["block"],
                "range": requests["range"],
                "totals": encode_varints(
                    _expand_to_input_order(totals, starts, order), offsets // 8
                ),
                "n_tokens": is_first * totals.sum(),
                "n_types": is_first * np.count_nonzero(totals),
            }
        )


def _iter_counted_blocks(batches: Batches) -> Iterator[CountedBlock]:
    for parts in group_batches(batches, "block"):
        totals = [
            decode_varints(responses["totals"])
            for responses in group_batches([parts[1:]], "n")
        ]
        yield CountedBlock(*_deserialize_block(parts["packed"][0]), totals)


def _sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the sum of each run. Faster than ``reduceat`` when there are many short runs."""
    prefix_sums = lengths_to_offsets(values)
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _expand_runs(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return np.repeat(values, np.diff(starts, append=length))


def _expand_to_input_order(
    values: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Expand per-run values to one value per position and undo the sort permutation ``order``."""
    expanded = np.empty(len(order), values.dtype)
    expanded[order] = _expand_runs(values, starts, len(order))
    return expanded
