from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pelage.llm.neighbourhoods import find_neighbourhoods, compute_blocking_keys
from pelage.runtime import create_local_dataframe, materialize
from tests.llm.support import sorted_rows

THRESHOLDS = [
    Fraction(1, 5),
    Fraction(1, 2),
    Fraction(4, 5),
    Fraction(9, 10),
    Fraction(1),
]


def hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def has_common_key(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    return bool(
        np.isin(
            compute_blocking_keys(left, threshold),
            compute_blocking_keys(right, threshold),
        ).any()
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.integers(0, 1000),
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from(THRESHOLDS),
)
def test_sets_at_similarity_threshold_share_blocking_key(
    seed, n_shared, left_fraction, threshold
):
    union = hashes(seed, int(n_shared / threshold))
    n_left_only = round(left_fraction * (len(union) - n_shared))
    assert has_common_key(
        union[: n_left_only + n_shared], union[n_left_only:], threshold
    )


@pytest.mark.parametrize("threshold", THRESHOLDS[1:])
@pytest.mark.parametrize("size", [10, 32, 40, 70])
def test_sets_share_blocking_key_after_adversarial_deletions(size, threshold):
    original = remaining = hashes(size, size)
    keys = compute_blocking_keys(original, threshold)
    while len(remaining) - 1 >= threshold * size:
        subsets = (np.delete(remaining, i) for i in range(len(remaining)))
        remaining = min(
            subsets,
            key=lambda subset: np.isin(
                compute_blocking_keys(subset, threshold), keys
            ).sum(),
        )
        assert has_common_key(original, remaining, threshold)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_frequent_element_causes_few_blocking_key_collisions(threshold):
    hash_sets = [
        np.append(hashes(seed, 150 + seed % 300), hashes(0, 1))
        for seed in range(1, 600)
    ]
    keys = np.concatenate(
        [
            np.unique(compute_blocking_keys(hash_set, threshold))
            for hash_set in hash_sets
        ]
    )
    assert len(keys) - len(np.unique(keys)) < len(hash_sets) / 50


@pytest.mark.parametrize("rows_per_batch", [1, 3, 1000])
def test_shared_keys_connect_sets_within_and_across_batches(
    spark, configure, rows_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    chain_rows = [(set_id, [set_id, set_id + 1]) for set_id in range(6)]
    hot_key_rows = [(set_id, [-1, set_id]) for set_id in range(100, 140)]
    isolated_rows = [(50, [50]), (50, [50]), (51, []), (52, [52, 52])]
    sets_df = materialize(
        create_local_dataframe(
            spark,
            chain_rows + hot_key_rows + isolated_rows,
            "id long, keys array<long>",
        ).repartition(2)
    )
    expected = [(set_id, 0) for set_id, _ in chain_rows] + [
        (set_id, 100) for set_id, _ in hot_key_rows
    ]
    assert sorted_rows(find_neighbourhoods(sets_df)) == sorted(expected, key=repr)


def test_large_key_arrays_are_not_truncated(spark):
    sets_df = spark.range(2, numPartitions=1).selectExpr(
        "id", "sequence(id * 600000, (id + 1) * 600000) AS keys"
    )
    assert sorted_rows(
        find_neighbourhoods(sets_df.selectExpr("id", "reverse(keys) AS keys"))
    ) == [(0, 0), (1, 0)]
