"""Approximate nearest neighbour search using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each unit vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then
hashed to its nearest signed axis. A query also probes the buckets of the next nearest axes in each hash
table, and the candidates are reranked by exact inner product. The probe count is tuned empirically:
it is increased until a sample of queries reaches the target recall against brute-force ground truth.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.arrays import from_matrix, to_matrix
from pelage.llm.batches import (
    Batches,
    group_batches,
    concat_ranges,
    run_starts,
    iter_slices,
)
from pelage.llm.frames import bounded_sample, map_batches
from pelage.llm.tiles import Tiles, map_tiles
from pelage.llm.vectors import (
    VALUES_PER_CHUNK,
    Embeddings,
    group_by_dimension,
    directions,
    to_float64_matrix,
    paired_dot_products,
    vector_fingerprint,
)
from pelage.operators.ordering import top_n_per_group
from pelage.runtime import materialize

_HITS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_ROTATION_ROUNDS = 3
_MIN_BITS = 4


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size = len(columns)
    columns = np.ascontiguousarray(columns / math.sqrt(size))
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(size >> level + 1, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return columns


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with ``2 ** bits`` buckets each. ``signs`` has shape (tables, hashes, rounds, padded dimension).

    A bucket id concatenates several hashes. The last hash uses only as many axes as fit in the remaining bits.
    """

    signs: np.ndarray
    bits: int

    @classmethod
    def random(
        cls, dimension: int, n_tables: int, bits: int, seed: int
    ) -> CrossPolytopeTables:
        padded_dim = 1 << (dimension - 1).bit_length()
        shape = (
            n_tables,
            math.ceil(bits / padded_dim.bit_length()),
            _ROTATION_ROUNDS,
            padded_dim,
        )
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), bits)

    def buckets(self, unit_vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the ``n_probes`` highest-scoring buckets in every table for each unit vector."""
        table_buckets = [
            self._probe(unit_vectors, table_signs, n_probes)
            for table_signs in self.signs
        ]
        return np.hstack(
            [
                buckets + (table << self.bits)
                for table, buckets in enumerate(table_buckets)
            ]
        )

    def rows_at_once(self, n_probes: int) -> int:
        return VALUES_PER_CHUNK // (2 * self.signs.shape[-1] * n_probes)

    def _probe(
        self, unit_vectors: np.ndarray, table_signs: np.ndarray, n_probes: int
    ) -> np.ndarray:
        padded_dim = self.signs.shape[-1]
        bits_left = self.bits
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        for hash_signs in table_signs:
            rotated = np.pad(
                unit_vectors.T, ((0, padded_dim - unit_vectors.shape[1]), (0, 0))
            )
            for signs in hash_signs:
                rotated = hadamard_transform(rotated * signs[:, None])
            bits = min(bits_left, padded_dim.bit_length())
            bits_left -= bits
            axes = rotated[: 1 << bits - 1].T
            scores = (scores[:, :, None] + np.hstack([axes, -axes])[:, None]).reshape(
                len(unit_vectors), -1
            )
            if n_probes == 1:
                top_idx = scores.argmax(axis=1, keepdims=True)
            else:
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            buckets = np.take_along_axis(
                buckets, top_idx >> bits, axis=1
            ) << bits | top_idx % (1 << bits)
            scores = np.take_along_axis(scores, top_idx, axis=1)
        return buckets


class _Hits(NamedTuple):
    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Hits:
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["ids"].value_lengths()
        )
        return cls(
            query_ids,
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.96,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_tables: int = 8,
    bucket_rows: int = 256,
    trial_queries: int = 256,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` other rows by inner product for each row matching ``is_query``.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), the neighbour's id and the exact
    ``score``. Every query gets ``k`` neighbours, or all other rows if there are fewer. The probe count is
    tuned to reach ``recall`` on a sample of at most ``trial_queries`` queries; all rows are indexed.

    Vectors are indexed separately by dimension, so a query only matches vectors of the same dimension.
    Null, zero and non-finite vectors are ignored, and rows are deduplicated by id.
    ``block_rows`` sets the block size for splitting skewed buckets and does not affect the result.
    """
    inputs = Embeddings.of(embeddings, id_col, vector_col, is_query.alias("is_query"))
    deduped_df = materialize(inputs.usable.dropDuplicates(["id"]))
    results_df = embeddings.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0)

    for group_df, dimension, n_rows, n_pending in group_by_dimension(
        deduped_df, F.count_if("is_query")
    ):
        if not n_pending or k <= 0:
            continue
        pending_df = group_df.where("is_query").select("id", "vector")
        top_k = min(k, n_rows - 1)
        bits = max(math.ceil(math.log2(n_rows / bucket_rows)), _MIN_BITS)
        tables = CrossPolytopeTables.random(dimension, n_tables, bits, seed)
        # Ties are broken by smaller id, so only the first k + 1 duplicates of a vector can appear in a result.
        eligible_df = top_n_per_group(
            group_df.withColumn("copy_of", vector_fingerprint()),
            ["copy_of"],
            ["id"],
            top_k + 1,
        )
        index_df = materialize(
            _with_buckets(eligible_df.select("id", "vector"), tables, 1)
        )
        query_sample = bounded_sample(pending_df, n_pending, trial_queries)
        n_probes = _tune_probe_count(index_df, query_sample, tables, top_k, recall)
        # Queries in sparse regions may get too few candidates. Retry those with more probes.
        while n_pending:
            hits_df = _search(
                index_df, _with_buckets(pending_df, tables, n_probes), top_k, block_rows
            )
            complete_df = materialize(hits_df.where(F.size("ids") == top_k))
            results_df = results_df.union(complete_df)
            n_pending = n_pending - complete_df.count()
            n_probes = 4 * n_probes
            pending_df = pending_df.join(
                complete_df.select(F.col("query_id").alias("id")), "id", "left_anti"
            )

    ranked_df = results_df.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores"))
    )
    return ranked_df.select("query_id", F.col("pos") + 1, "col.*").toDF(
        "query_id", "rank", id_col, "score"
    )


def _with_buckets(
    df: DataFrame, tables: CrossPolytopeTables, n_probes: int
) -> DataFrame:
    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_slices(batch.num_rows, tables.rows_at_once(n_probes)):
                buckets = tables.buckets(
                    directions(to_float64_matrix(batch["vector"][chunk])), n_probes
                )
                yield batch[chunk].append_column("buckets", from_matrix(buckets))

    vector_type = df.schema["vector"].dataType.simpleString()
    return map_batches(
        df, assign_buckets, f"id long, vector {vector_type}, buckets array<long>"
    )


def _search(
    index_df: DataFrame, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    union_df = index_df.withColumn("visitor", F.lit(False)).union(
        materialize(queries).withColumn("visitor", F.lit(True))
    )
    entries_df = union_df.select(
        "id", "vector", "visitor", F.explode("buckets").alias("cell")
    )
    return _merge_hits_by_query(
        map_tiles(entries_df, _rerank, _HITS_SCHEMA, F.lit(1), block_rows, k=k), k
    )


def _tune_probe_count(
    index_df: DataFrame,
    query_sample: pa.Table,
    tables: CrossPolytopeTables,
    k: int,
    recall: float,
) -> int:
    """Binary search for the number of probes per table needed to reach ``recall`` on the sampled queries."""
    if not query_sample.num_rows:
        return 1 << tables.bits
    query_sample = query_sample.sort_by("id").combine_chunks().to_batches()[0]
    queries_bc = index_df.sparkSession.sparkContext.broadcast(query_sample)
    exact_df = _merge_hits_by_query(
        map_batches(
            index_df.drop("buckets"),
            _brute_force_search,
            _HITS_SCHEMA,
            queries=queries_bc,
            k=k,
        ),
        k,
    )
    # Small enough to broadcast and collect: at most k rows per sampled query.
    ground_truth = index_df.join(
        F.broadcast(exact_df.select("query_id", F.explode("ids").alias("id"))), "id"
    )
    ground_truth = (
        ground_truth.select("query_id", "buckets").toArrow().sort_by("query_id")
    )
    neighbour_buckets = to_matrix(ground_truth["buckets"].combine_chunks()).reshape(
        query_sample.num_rows, k, -1
    )
    unit_vectors = directions(to_float64_matrix(query_sample["vector"]))

    def meets_recall(n_probes: int) -> bool:
        n_retrieved = 0
        for chunk in iter_slices(len(unit_vectors), tables.rows_at_once(n_probes)):
            probed = tables.buckets(unit_vectors[chunk], n_probes)
            n_retrieved += sum(
                np.isin(*pair).any(axis=1).sum()
                for pair in zip(neighbour_buckets[chunk], probed)
            )
        return n_retrieved >= recall * ground_truth.num_rows

    low, high = 0, 1
    while not meets_recall(high):
        low, high = high, 2 * high
    while high - low > max(1, high // 16):
        mid = (low + high) // 2
        low, high = (low, mid) if meets_recall(mid) else (mid, high)
    return high


def _brute_force_search(
    batches: Batches, queries: Broadcast[pa.RecordBatch], k: int
) -> Batches:
    return _rerank(((batch, queries.value) for batch in filter(len, batches)), k)


def _rerank(tiles: Tiles, k: int) -> Batches:
    return _combine_partial_hits(
        (hits for tile in tiles for hits in _top_k_in_tile(*tile, k)), k
    )


def _top_k_in_tile(
    candidates: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> Iterator[_Hits]:
    """Yield each query's top ``k`` candidates, plus any within the matrix product's rounding error of the cutoff."""
    ids = candidates["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    vectors = to_float64_matrix(candidates["vector"])
    query_vectors = to_float64_matrix(queries["vector"])
    tolerance = 1e-12 * np.abs(vectors).max() * np.abs(query_vectors).sum(axis=1)
    cutoff_idx = max(len(ids) - k, 0)
    for chunk in iter_slices(len(query_ids), VALUES_PER_CHUNK // len(ids)):
        not_self = query_ids[chunk, None] != ids
        scores = np.where(not_self, query_vectors[chunk] @ vectors.T, -np.inf)
        cutoffs = (
            np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx] - tolerance[chunk]
        )
        rows, columns = np.nonzero(not_self & ~(scores < cutoffs[:, None]))
        rows += chunk.start
        yield _Hits(
            query_ids[rows],
            ids[columns],
            paired_dot_products(query_vectors, rows, vectors, columns),
        )


def _select_top_k(partial_hits: Iterable[_Hits], k: int) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct hits in rank order."""
    query_ids, ids, scores = map(np.concatenate, zip(*partial_hits))
    order = np.lexsort((ids, -scores, query_ids))
    order = order[run_starts(query_ids[order], ids[order])]
    starts = run_starts(query_ids[order])
    order = order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
    starts = run_starts(query_ids[order])
    offsets = np.append(starts, len(order)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in (ids, scores)
    ]
    return pa.record_batch(
        [query_ids[order[starts]], *list_arrays], ["query_id", "ids", "scores"]
    )


def _combine_partial_hits(partial_hits: Iterable[_Hits], k: int) -> Batches:
    """Merge consecutive partial results in a bounded buffer. A partial result is never split across batches."""
    buffer, buffer_size = [], 0
    for hits in partial_hits:
        buffer.append(hits)
        buffer_size += len(hits.ids) + k
        if buffer_size >= VALUES_PER_CHUNK:
            yield _select_top_k(buffer, k)
            buffer, buffer_size = [], 0
    if buffer:
        yield _select_top_k(buffer, k)


def _merge_hits_by_query(hits_df: DataFrame, k: int) -> DataFrame:
    def merge_partition(batches: Batches) -> Batches:
        return _combine_partial_hits(
            map(_Hits.of, group_batches(batches, "query_id")), k
        )

    return map_batches(
        hits_df.repartition("query_id").sortWithinPartitions("query_id"),
        merge_partition,
        _HITS_SCHEMA,
    )
