from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pelage.arrays import from_matrix
from pelage.llm import queries
from pelage.llm.cross_polytope import (
    CrossPolytopeTables,
    hadamard_transform,
    nearest_neighbours,
)
from pelage.llm.product_quantization import Quantizer, cluster_embeddings
from pelage.llm.vectors import directions
from tests.llm.support import brute_force_components, sorted_rows, table

DIMENSION = 22
INVALID_VECTORS = [
    None,
    [],
    [0.0] * DIMENSION,
    *(
        [1.0] * (DIMENSION - 1) + [value]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ),
]
WRONG_DIMENSION_ROW = 200_000, [1.0] * (DIMENSION + 1)


def embeddings(spark, matrix, extra_rows=()):
    rows = [*enumerate(matrix.tolist()), *extra_rows]
    return table(spark, rows, "vec_id long, embedding array<double>")


def make_invalid_rows():
    return list(enumerate(INVALID_VECTORS * 2, 100_000))


def generate_clustered_vectors(n_rows: int) -> np.ndarray:
    """Generate clusters near the similarity threshold, a dense cluster (a third of the rows) and exact duplicates."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(n_rows // 4, DIMENSION)).repeat(4, axis=0)
    matrix += 0.3 * rng.normal(size=matrix.shape)
    matrix[: n_rows // 3] = matrix[0] + 0.05 * rng.normal(size=(n_rows // 3, DIMENSION))
    matrix *= rng.lognormal(size=(n_rows, 1))
    matrix[-30:] = matrix[-1]
    return rng.permutation(matrix)


def find_exact_neighbours(
    ids: np.ndarray, matrix: np.ndarray, k: int
) -> dict[int, list[int]]:
    neighbours = {}
    for query_index in np.flatnonzero(ids % 20 == 0):
        order = np.lexsort((ids, -(matrix * matrix[query_index]).sum(axis=1)))
        neighbours[ids[query_index]] = ids[order[order != query_index][:k]].tolist()
    return neighbours


def compute_recall(
    neighbours_df, ids: np.ndarray, matrix: np.ndarray, k: int = 20
) -> float:
    """Return recall@k, asserting that each query's results are complete, exactly scored and sorted."""
    hits_by_query = defaultdict(list)
    vectors = dict(zip(ids, matrix))
    for hit in neighbours_df.orderBy("rank").collect():
        assert hit.score == pytest.approx(
            vectors[hit.query_id] @ vectors[hit.vec_id], rel=1e-12, abs=1e-12
        )
        hits_by_query[hit.query_id].append(hit)
    exact = find_exact_neighbours(ids, matrix, k)
    assert hits_by_query.keys() == exact.keys()
    for query_id, hits in hits_by_query.items():
        assert [hit.rank for hit in hits] == list(range(1, len(exact[query_id]) + 1))
        assert hits == sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
        assert len({query_id, *(hit.vec_id for hit in hits)}) == len(hits) + 1
    return np.mean(
        [
            hit.vec_id in exact[query_id]
            for query_id, hits in hits_by_query.items()
            for hit in hits
        ]
    )


def test_near_duplicates_against_brute_force(spark):
    matrix = generate_clustered_vectors(900)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    n_links, components = np.array(
        brute_force_components(range(len(matrix)), lambda a, b: is_similar[a, b])
    ).T

    df = embeddings(spark, matrix, [*make_invalid_rows(), WRONG_DIMENSION_ROW])
    result = cluster_embeddings(df).orderBy("vec_id").toPandas()
    valid = result[: len(matrix)]
    invalid = result[len(matrix) :]
    assert (valid.n_links <= n_links).all() and (
        components[valid.component_id] == components
    ).all()
    assert valid.n_links[n_links < 10].sum() >= 0.97 * n_links[n_links < 10].sum() > 0
    assert valid.n_links.sum() >= 0.999 * n_links.sum()
    assert (result.kept == (result.vec_id == result.component_id)).all()
    assert (
        len(invalid) == 2 * len(INVALID_VECTORS) + 1
        and invalid.kept.all()
        and not invalid.n_links.any()
    )

    small_block_result = (
        cluster_embeddings(df.repartition(5), block_rows=25)
        .orderBy("vec_id")
        .toPandas()
    )
    assert small_block_result.equals(result)


def measure_pair_recall(
    spark, data_dir, n_pairs: int = 3000, dimension: int = 384, sample_rows: int = 512
) -> float:
    """Return recall on uniformly distributed high-dimensional pairs just above the similarity threshold.

    Most of the pairs fall outside the training sample.
    """
    anchors, noise = np.random.default_rng(0).normal(size=(2, n_pairs, dimension))
    anchors = directions(anchors)
    orthogonal = directions(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    matrix = np.vstack([anchors, 0.901 * anchors + np.sqrt(1 - 0.901**2) * orthogonal])
    path = f"{data_dir}/pairs.parquet"
    pq.write_table(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": from_matrix(matrix)}),
        path,
    )
    result = cluster_embeddings(
        spark.read.parquet(path), sample_values=sample_rows * dimension
    ).toPandas()
    assert (
        len(result) == 2 * n_pairs
        and (result.component_id % n_pairs == result.vec_id % n_pairs).all()
    )
    return (~result.kept).sum() / n_pairs


def test_out_of_sample_high_dimensional_vectors_meet_recall_target(spark, tmp_path):
    assert measure_pair_recall(spark, tmp_path) >= 0.985


def test_verified_links_correct_underestimated_probe_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Quantizer, "sufficient_probes", lambda *_: 1)
    assert measure_pair_recall(spark, tmp_path) >= 0.98


def test_links_extreme_magnitude_vectors_and_duplicate_rows(spark):
    rows = [
        (1, [1e200, 2e200]),
        (2, [1e-200, 2e-200]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
    ]
    result = cluster_embeddings(embeddings(spark, np.empty(0), rows))
    assert sorted_rows(result) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (3, 1, 3, True),
    ]


def test_vectors_of_a_less_common_dimension_match_each_other(spark):
    df = embeddings(
        spark, np.eye(4), [(20, [1.0, 2.0]), (21, [1.0, 2.0]), (22, [2.0, 5.0])]
    )
    linked_rows = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert sorted(map(tuple, cluster_embeddings(df).collect())) == [
        *((n, 0, n, True) for n in range(4)),
        *linked_rows,
    ]
    result = nearest_neighbours(df, F.col("vec_id") % 20 == 0)
    assert sorted_rows(result) == [
        (0, 1, 1, 0),
        (0, 2, 2, 0),
        (0, 3, 3, 0),
        (20, 1, 22, 12),
        (20, 2, 21, 5),
    ]


def test_lookup_table_distances_are_within_quantization_error():
    unit_vectors = directions(np.random.default_rng(0).normal(size=(2000, DIMENSION)))
    quantizer = Quantizer.fit(unit_vectors, 10)
    list_ids = np.arange(200) % 10
    codes, errors = quantizer.encode(unit_vectors[:200], list_ids)
    approximate = np.sqrt(
        quantizer.squared_distances(codes, list_ids, unit_vectors[200:400])
    )
    exact = np.linalg.norm(unit_vectors[:200, None] - unit_vectors[200:400], axis=2)
    assert (
        np.abs(approximate - exact) <= errors[:, None] + 1e-4
    ).all() and errors.mean() < 0.45


@pytest.mark.parametrize(
    "rows",
    [[], make_invalid_rows(), [(0, [1.0, 2.0])]],
    ids=["empty", "unusable", "single"],
)
def test_input_without_comparable_pairs_has_no_matches(spark, rows):
    df = embeddings(spark, np.empty(0), rows)
    assert sorted_rows(cluster_embeddings(df)) == [
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    ]
    assert nearest_neighbours(df, F.lit(True)).count() == 0


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.kron(
        np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]]
    ) / np.sqrt(8)
    columns = np.random.default_rng(0).normal(size=(5, 8)).T
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


def test_probe_sequence_starts_at_primary_bucket_and_covers_all_buckets():
    hash_tables = CrossPolytopeTables.random(DIMENSION, n_tables=1, bits=8, seed=0)
    unit_vectors = directions(np.random.default_rng(0).normal(size=(50, DIMENSION)))
    all_buckets = hash_tables.buckets(unit_vectors, 256)
    assert (np.sort(all_buckets) == np.arange(256)).all()
    assert (hash_tables.buckets(unit_vectors, 1) == all_buckets[:, :1]).all()
    assert (hash_tables.buckets(unit_vectors, 9) == all_buckets[:, :9]).all()


def test_neighbour_recall_on_clustered_vectors_with_varying_norms(spark):
    matrix = generate_clustered_vectors(3000)
    df = embeddings(
        spark,
        matrix,
        [*make_invalid_rows(), WRONG_DIMENSION_ROW, (40, matrix[40].tolist())],
    )
    result = nearest_neighbours(
        df, F.col("vec_id") % 20 == 0, bucket_rows=16, trial_queries=60, block_rows=300
    )
    assert compute_recall(result, np.arange(len(matrix)), matrix) >= 0.9


def test_outlier_query_returns_k_neighbours(spark):
    matrix = 1 + 0.001 * np.random.default_rng(0).normal(size=(1000, DIMENSION))
    matrix[20] *= -1
    result = nearest_neighbours(embeddings(spark, matrix), F.col("vec_id") % 20 == 0)
    assert compute_recall(result, np.arange(len(matrix)), matrix) >= 0.9


@pytest.mark.parametrize("n_rows", [5, 70])
def test_breaks_ties_by_smallest_id(spark, n_rows):
    matrix = np.full((n_rows, 3), 0.1)
    result = nearest_neighbours(embeddings(spark, matrix), F.col("vec_id") % 20 == 0)
    assert compute_recall(result, np.arange(n_rows), matrix) == 1


def test_queries_meet_recall_target_on_sample_embeddings(spark, folder_of):
    data_dir = folder_of("sf0.1")
    arrow_table = pq.read_table(f"{data_dir}/embeddings.parquet")
    ids = arrow_table["vec_id"].to_numpy()
    matrix = np.array(arrow_table["embedding"].to_pylist())
    assert (
        compute_recall(queries.embedding_neighbours(spark, data_dir), ids, matrix)
        >= 0.9
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    n_links = (unit_vectors @ unit_vectors.T >= 0.9).sum() - len(ids)
    n_rows, n_found = (
        queries.embedding_duplicates(spark, data_dir)
        .select(F.count("*"), F.sum("n_links"))
        .first()
    )
    assert n_rows == len(ids) and 0.9 * n_links <= n_found <= n_links
