"""Near-duplicate detection for embeddings with an inverted file and product quantization (Jégou et al., 2011).

Each normalized vector is assigned to its nearest coarse centroid, and its residual is encoded as one
byte per subspace. Only these PQ codes are shuffled to the probed inverted lists, where asymmetric
distances are computed from lookup tables. Candidate pairs that could meet the threshold, allowing for
quantization error, are then verified exactly. A match is therefore missed only if neither vector probes
the other's list. The probe count is calibrated on rows held out from centroid training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.arrays import from_matrix, to_matrix
from pelage.llm.batches import Batches, flatten_bytes, to_binary_array, iter_slices
from pelage.llm.frames import bounded_sample, broadcast_if_small, map_batches
from pelage.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    assign_clusters,
    group_exact_duplicates,
)
from pelage.llm.tiles import Tiles, map_tiles
from pelage.llm.vectors import (
    VALUES_PER_CHUNK,
    Embeddings,
    group_by_dimension,
    directions,
    to_float64_matrix,
    paired_dot_products,
    rescale_rows,
    vector_fingerprint,
)
from pelage.runtime import create_local_dataframe, materialize

_SUBSPACE_DIM = 4
_CODEWORDS = 256
_ROWS_PER_CENTROID = 16
_KMEANS_ITERATIONS = 8
_CALIBRATION_ROWS = 1024
_CALIBRATION_PAIRS = 4096
# Tolerance for float32 rounding error in the distance lookup tables.
_SLACK = 1e-2

# The ids and unit vectors of the rows held out from training.
_CalibrationSample = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer.

    ``centroids`` has shape (lists, dimensions) and ``codebooks`` has shape (subspaces, codewords, ``_SUBSPACE_DIM``).
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> Quantizer:
        centroids = _k_means(sample[: 4 * _ROWS_PER_CENTROID * n_lists], n_lists)
        pq_sample = sample[: _ROWS_PER_CENTROID * _CODEWORDS]
        residuals = _split_subspaces(
            pq_sample - centroids[_nearest_centroids(pq_sample, centroids)[:, 0]]
        )
        return cls(
            centroids,
            np.stack([_k_means(subvectors, _CODEWORDS) for subvectors in residuals]),
        )

    def encode(
        self, unit_vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's PQ codes and quantization error (the distance to its reconstruction)."""
        codes = []
        squared_error = np.zeros(len(unit_vectors), np.float32)
        for subvectors, codebook in zip(
            _split_subspaces(unit_vectors - self.centroids[list_ids]), self.codebooks
        ):
            codes.append(_nearest_centroids(subvectors, codebook)[:, 0])
            squared_error += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_error)

    def squared_distances(
        self, codes: np.ndarray, list_ids: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from encoded rows to unit vectors.

        Each pair takes one table lookup for the coarse centroid and one per subspace.
        """
        unique_lists, inverse = np.unique(list_ids, return_inverse=True)
        distances = _squared_distances(self.centroids[unique_lists], unit_vectors)[
            inverse
        ]
        subcentroids = _split_subspaces(self.centroids[list_ids])
        code_terms = np.zeros(len(codes), np.float32)
        for code, codebook, subcentroid, subvectors in zip(
            codes.T, self.codebooks, subcentroids, _split_subspaces(unit_vectors)
        ):
            distances += (-2 * codebook @ subvectors.T)[code]
            code_terms += np.einsum(
                "id,id->i", codebook[code], codebook[code] + 2 * subcentroid
            )
        return distances + code_terms[:, None]

    def sufficient_probes(
        self, held_out: np.ndarray, threshold: float, recall: float
    ) -> int:
        """Estimate the probe count needed to reach ``recall`` on worst-case pairs, exactly at the threshold.

        Synthetic pairs are generated by rotating ``held_out`` rows towards other rows by the threshold angle.
        Training rows would bias the estimate: each pulls a centroid towards itself, so its synthetic
        neighbour tends to fall in the same list.
        """
        rng = np.random.default_rng(0)
        anchors, targets = held_out[
            rng.integers(len(held_out), size=(2, _CALIBRATION_PAIRS))
        ]
        targets = targets + rng.normal(0, 1e-3, targets.shape)
        orthogonal = directions(
            targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
        )
        rotated = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal

        required_probes = []
        for chunk in iter_slices(
            _CALIBRATION_PAIRS, VALUES_PER_CHUNK // len(self.centroids)
        ):
            distances = np.stack(
                [
                    _squared_distances(side[chunk], self.centroids)
                    for side in (anchors, rotated)
                ]
            )
            neighbour_list_distances = np.take_along_axis(
                distances, distances.argmin(axis=2, keepdims=True)[::-1], axis=2
            )
            required_probes.append(
                (distances <= neighbour_list_distances).sum(axis=2).min(axis=0)
            )
        return int(
            np.quantile(np.concatenate(required_probes), recall, method="higher")
        )

    def probe_ranks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based rank of every inverted list in each vector's probe order."""
        return (
            _squared_distances(unit_vectors, self.centroids)
            .argsort(axis=1)
            .argsort(axis=1)
            + 1
        )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_values: int = 1 << 23,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster embeddings by linking pairs whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (the number of directly linked rows), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether its id equals ``component_id``).
    There are no false positives. Enough lists are probed to reach ``recall`` for pairs at the threshold,
    with higher recall for more similar pairs. The probe count is calibrated on held-out rows, using their
    ground-truth links across the whole table.

    Identical vectors, including duplicate rows, are always linked. Null, zero and non-finite vectors are never
    linked. A separate index is built for each vector dimension. Its quantizer is trained on a sample of at most
    ``sample_values`` scalar values, and every row is indexed. ``block_rows`` does not affect the result.
    """
    validated = Embeddings.of(embeddings, id_col, vector_col)
    grouped_df = group_exact_duplicates(
        validated.usable.withColumn("fingerprint", vector_fingerprint())
    )
    schema = f"id long, copies long, vector {validated.vector_type}, probes array<int>, codes binary, error float"
    link_summary_df = create_local_dataframe(
        embeddings.sparkSession, [], LINK_SUMMARY_SCHEMA
    )
    for distinct_df, dimension, n_rows in group_by_dimension(
        grouped_df.where("is_original").select("id", "copies", "vector")
    ):
        sample_rows = max(sample_values // dimension, _CODEWORDS)
        quantizer_bc, n_probes = _fit_index(
            distinct_df, n_rows, sample_rows, threshold, recall
        )
        indexed_df = materialize(
            map_batches(
                distinct_df, _index, schema, quantizer=quantizer_bc, n_probes=n_probes
            )
        )
        link_summary_df = link_summary_df.union(
            _find_links(indexed_df, quantizer_bc, threshold, block_rows)
        )

    singletons_df = validated.unusable.select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
    clusters_df = (
        assign_clusters(grouped_df, link_summary_df)
        .select(*singletons_df.columns)
        .union(singletons_df)
    )
    return clusters_df.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    ).withColumnRenamed("id", id_col)


def _fit_index(
    distinct_df: DataFrame,
    n_rows: int,
    sample_rows: int,
    threshold: float,
    recall: float,
) -> tuple[Broadcast[Quantizer], int]:
    """Return a quantizer trained on at most ``sample_rows`` rows and the probe count for held-out ``recall``."""
    sample_table = bounded_sample(distinct_df, n_rows, sample_rows + _CALIBRATION_ROWS)
    n_train = min(
        sample_rows,
        sample_table.num_rows - min(sample_table.num_rows // 4, _CALIBRATION_ROWS),
    )
    sample, held_out = np.split(
        directions(to_float64_matrix(sample_table["vector"])), [n_train]
    )
    quantizer = Quantizer.fit(
        sample, min(math.isqrt(n_rows), n_train // _ROWS_PER_CENTROID + 1)
    )
    sc = distinct_df.sparkSession.sparkContext
    quantizer_bc = sc.broadcast(quantizer)
    if len(quantizer.centroids) == 1:
        return quantizer_bc, 1

    calibration_bc = sc.broadcast((sample_table["id"].to_numpy()[n_train:], held_out))
    empirical_probes = _tune_probe_count(
        distinct_df, calibration_bc, quantizer_bc, threshold, recall
    )
    return quantizer_bc, max(
        quantizer.sufficient_probes(held_out, threshold, recall), empirical_probes
    )


def _tune_probe_count(
    df: DataFrame,
    trial: Broadcast[_CalibrationSample],
    quantizer: Broadcast[Quantizer],
    threshold: float,
    recall: float,
) -> int:
    """Return the probe count that reaches ``recall`` on brute-force links between the calibration rows and ``df``.

    Both micro- and macro-averaged (per-row) recall must meet the target, so a large cluster cannot mask small ones.
    """
    schema = "row long, probes long, n long"
    kwargs = {"quantizer": quantizer, "threshold": threshold}
    counts_df = map_batches(
        df.select("id", "vector"), _count_true_links, schema, trial=trial, **kwargs
    )
    # Collects at most one count per calibration row and inverted list.
    table = counts_df.groupBy("row", "probes").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return 1
    table = table.sort_by([("probes", "ascending"), ("row", "ascending")])
    query_idx, probes, counts = (column.to_numpy() for column in table.columns)
    fractions = counts / np.bincount(query_idx, counts)[query_idx]
    return int(
        max(
            np.quantile(probes, recall, method="inverted_cdf", weights=weights)
            for weights in (counts, fractions)
        )
    )


def _count_true_links(
    batches: Batches,
    trial: Broadcast[_CalibrationSample],
    quantizer: Broadcast[Quantizer],
    threshold: float,
) -> Batches:
    """Count each calibration row's ground-truth links by the minimum probes needed to find them from either side."""
    query_ids, query_vectors = trial.value
    query_ranks = quantizer.value.probe_ranks(query_vectors)
    query_lists = query_ranks.argmin(axis=1)
    stride = query_ranks.shape[1] + 1
    for batch in batches:
        for chunk in iter_slices(
            batch.num_rows, VALUES_PER_CHUNK // max(query_ranks.shape)
        ):
            ids = batch["id"][chunk].to_numpy()
            unit_vectors = directions(to_float64_matrix(batch["vector"][chunk]))
            is_linked = (unit_vectors @ query_vectors.T >= threshold) & (
                ids[:, None] != query_ids
            )
            has_link = is_linked.any(axis=1)
            ranks = quantizer.value.probe_ranks(unit_vectors[has_link])
            match_idx, query_idx = np.nonzero(is_linked[has_link])
            match_lists = ranks.argmin(axis=1)[match_idx]
            required_probes = np.minimum(
                ranks[match_idx, query_lists[query_idx]],
                query_ranks[query_idx, match_lists],
            )
            keys, counts = np.unique(
                query_idx * stride + required_probes, return_counts=True
            )
            yield pa.record_batch(
                {"row": keys // stride, "probes": keys % stride, "n": counts}
            )


def _find_links(
    indexed_df: DataFrame,
    quantizer: Broadcast[Quantizer],
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Find links in two passes: shuffle PQ codes to all probed lists, then vectors only where they have candidates."""
    indexed_df = indexed_df.withColumn("home", F.col("probes")[0])
    members_df = indexed_df.selectExpr(
        "id", "vector", "probes", "home AS cell", "false AS visitor"
    )
    queries_df = indexed_df.selectExpr(
        "id", "codes", "error", "home", "explode(probes) AS cell", "true AS visitor"
    )
    entries_df = members_df.unionByName(queries_df, allowMissingColumns=True)
    schema = "id long, cell int, visitor boolean"
    candidates_df = map_tiles(
        entries_df,
        _filter_candidates,
        schema,
        F.lit(1),
        block_rows,
        quantizer=quantizer,
        threshold=threshold,
    )
    rerank_df = materialize(
        indexed_df.join(broadcast_if_small(candidates_df.distinct()), "id")
    )
    return map_tiles(
        rerank_df,
        _rerank,
        LINK_SUMMARY_SCHEMA,
        F.lit(1),
        block_rows,
        quantizer=quantizer,
        threshold=threshold,
    )


def _index(batches: Batches, quantizer: Broadcast[Quantizer], n_probes: int) -> Batches:
    for batch in filter(len, batches):
        unit_vectors = directions(to_float64_matrix(batch["vector"]))
        probes = _nearest_centroids(unit_vectors, quantizer.value.centroids, n_probes)
        codes, errors = quantizer.value.encode(unit_vectors, probes[:, 0])
        packed_codes = to_binary_array(
            codes, np.arange(len(codes) + 1) * codes.shape[1]
        )
        yield pa.record_batch(
            [*batch.columns, from_matrix(probes, pa.int32()), packed_codes, errors],
            [*batch.column_names, "probes", "codes", "error"],
        )


def _find_candidate_pairs(
    members: pa.RecordBatch,
    queries: pa.RecordBatch,
    quantizer: Quantizer,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (member, query) row indices for the pairs that the PQ distance bound cannot prune."""
    member_ids = members["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    unit_vectors = directions(to_float64_matrix(members["vector"]))
    query_lists = queries["home"].to_numpy()
    codes = flatten_bytes(queries["codes"])[0].reshape(len(query_lists), -1)
    squared_radii = np.square(
        math.sqrt(2 - 2 * threshold) + _SLACK + queries["error"].to_numpy()
    )[:, None]
    list_idx, is_reciprocal = _find_reciprocal_probes(
        to_matrix(members["probes"]), query_lists
    )
    for chunk in iter_slices(
        len(member_ids), VALUES_PER_CHUNK // max(len(query_lists), _CODEWORDS)
    ):
        query_idx, member_idx = np.nonzero(
            quantizer.squared_distances(codes, query_lists, unit_vectors[chunk])
            <= squared_radii
        )
        member_idx += chunk.start
        # Vectors that probe each other's lists are paired twice. Keep only the pair in the larger id's list.
        keep_mask = (query_ids[query_idx] < member_ids[member_idx]) | ~is_reciprocal[
            member_idx, list_idx[query_idx]
        ]
        yield member_idx[keep_mask], query_idx[keep_mask]


def _filter_candidates(
    tiles: Tiles, quantizer: Broadcast[Quantizer], threshold: float
) -> Batches:
    for tile in tiles:
        has_candidate = [np.zeros(side.num_rows, bool) for side in tile]
        for member_idx, query_idx in _find_candidate_pairs(
            *tile, quantizer.value, threshold
        ):
            has_candidate[0][member_idx] = has_candidate[1][query_idx] = True
        for side, mask in zip(tile, has_candidate):
            yield side.select(["id", "cell", "visitor"]).filter(mask)


def _rerank(tiles: Tiles, quantizer: Broadcast[Quantizer], threshold: float) -> Batches:
    for members, queries in tiles:
        member_vectors = rescale_rows(to_float64_matrix(members["vector"]))
        query_vectors = rescale_rows(to_float64_matrix(queries["vector"]))
        member_sq_norms = np.square(member_vectors).sum(axis=1)
        query_sq_norms = np.square(query_vectors).sum(axis=1)
        accumulator = LinkAccumulator(members, queries)
        for member_idx, query_idx in _find_candidate_pairs(
            members, queries, quantizer.value, threshold
        ):
            dot_products = paired_dot_products(
                member_vectors, member_idx, query_vectors, query_idx
            )
            is_linked = (
                dot_products
                / np.sqrt(member_sq_norms[member_idx] * query_sq_norms[query_idx])
                >= threshold
            )
            accumulator.add(member_idx[is_linked], query_idx[is_linked])
        yield accumulator.to_batch()


def _find_reciprocal_probes(
    probes: np.ndarray, query_lists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index into the distinct ``query_lists`` and a mask of which members probe each list."""
    unique_lists, inverse = np.unique(query_lists, return_inverse=True)
    rows, columns = np.nonzero(np.isin(probes, unique_lists))
    is_probed = np.zeros((len(probes), len(unique_lists)), bool)
    is_probed[rows, np.searchsorted(unique_lists, probes[rows, columns])] = True
    return inverse, is_probed


def _split_subspaces(matrix: np.ndarray) -> np.ndarray:
    padded = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % _SUBSPACE_DIM)))
    return padded.reshape(len(matrix), -1, _SUBSPACE_DIM).transpose(1, 0, 2).copy()


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.einsum("id,id->i", left, left)[:, None]
    distances += np.einsum("id,id->i", right, right)
    return distances


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, with the closest first and the rest unordered."""
    nearest = np.empty((len(points), k), np.int32)
    for chunk in iter_slices(len(points), VALUES_PER_CHUNK // 8 // len(centroids)):
        distances = _squared_distances(points[chunk], centroids)
        if k == 1:
            nearest[chunk, 0] = distances.argmin(axis=1)
        else:
            nearest[chunk] = np.argpartition(distances, [0, k - 1], axis=1)[:, :k]
    return nearest


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first ``k`` points. Assumes the points are in random order."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
