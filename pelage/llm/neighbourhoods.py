"""Blocking for set similarity joins: group sets into neighbourhoods so that no similar pair spans two of them.

Each set's elements are hashed into buckets. Two sets that differ in ``d`` elements differ in at most ``d``
buckets and match exactly in the rest (Deng et al., 2015). If each set orders its buckets by descending size, the
first matching bucket is among the first ``d + 1`` of both. The signatures of those buckets are the set's blocking
keys, and a neighbourhood is a connected component of sets that share keys. Unrelated sets rarely match on a
large bucket, even if some of their elements are very common.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelage.llm.batches import Batches, iter_slices
from pelage.llm.frames import map_batches
from pelage.llm.links import connected_components
from pelage.runtime import materialize

# Use more buckets than keys so that empty and nearly empty buckets can be skipped.
_PARTS_PER_DIFFERENCE = 1.3
_EXTRA_PARTS = 8
_KEYS_PER_CHUNK = 1 << 19


def compute_blocking_keys(elements: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return blocking keys. Two sets of hashes share at least one if their Jaccard similarity reaches ``threshold``.

    The bucket count doubles with set size, and two sets match at the larger set's scale. An empty set has no keys.
    """
    size = len(elements)
    if not size:
        return np.empty(0, np.int64)
    numerator, denominator = threshold.as_integer_ratio()
    max_difference = size * (denominator - numerator) // numerator
    keys = []
    for scale in range(size.bit_length(), (size + max_difference).bit_length() + 1):
        n_buckets = (
            int(_PARTS_PER_DIFFERENCE * (denominator - numerator << scale) / numerator)
            + _EXTRA_PARTS
        )
        bucket_ids = (elements % np.uint64(n_buckets)).view(np.int64)
        signatures = np.zeros(n_buckets, np.uint64)
        np.add.at(signatures, bucket_ids, elements)
        largest_first = np.argsort(
            -np.bincount(bucket_ids, minlength=n_buckets), kind="stable"
        )
        keys.append(signatures[largest_first[: max_difference + 1]])
    return np.concatenate(keys).view(np.int64)


def find_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Given rows of ``id`` and ``keys``, return the ``neighbourhood`` of each id that shares a key with another.

    The neighbourhood is the minimum id reachable through shared keys. Each batch emits a key only once, with its
    local minimum id, so even a hot key adds little to the shuffle. ``sets`` is scanned twice and must
    produce the same batches both times, as a materialized table does.
    """
    local_edges = map_batches(sets, _build_local_edges, "id long, other long")
    min_id = F.min("id").over(Window.partitionBy("key"))
    cross_batch_edges = map_batches(sets, _min_id_per_key, "key long, id long").select(
        "id", min_id.alias("other")
    )
    edges = materialize(
        local_edges.union(cross_batch_edges).where("id != other").distinct()
    )
    non_roots = connected_components(edges)
    roots = (
        non_roots.select("component_id")
        .distinct()
        .select("component_id", "component_id")
    )
    return non_roots.union(roots).toDF("id", "neighbourhood")


def _iter_key_id_chunks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened keys and their ids in chunks of bounded size, sorted by id within each batch."""
    for batch in batches:
        sorted_batch = batch.sort_by("id")
        keys = sorted_batch["keys"].flatten().to_numpy()
        ids = np.repeat(
            sorted_batch["id"].to_numpy(), sorted_batch["keys"].value_lengths()
        )
        for chunk in iter_slices(len(keys), _KEYS_PER_CHUNK):
            yield keys[chunk], ids[chunk]


def _min_id_per_key(batches: Batches) -> Batches:
    for keys, ids in _iter_key_id_chunks(batches):
        unique_keys, first_idx = np.unique(keys, return_index=True)
        yield pa.record_batch({"key": unique_keys, "id": ids[first_idx]})


def _build_local_edges(batches: Batches) -> Batches:
    for keys, ids in _iter_key_id_chunks(batches):
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        min_ids = ids[first_idx][inverse]
        edges = pa.table({"id": ids, "other": min_ids}).filter(ids != min_ids)
        yield from edges.group_by(edges.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
