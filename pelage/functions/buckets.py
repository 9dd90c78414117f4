"""Deterministic hash-based assignment of items to splits, folds and samples."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import accumulate, groupby
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_BUCKETS = 100
DEFAULT_SEED = 42


def hash_bucket(
    item_id: Column | str, seed: Column | int | str = DEFAULT_SEED
) -> Column:
    """Hash the seed and id to a bucket from 0 to 99.

    Unlike ``rand``, the result is stable across retries, repartitioning and newly added rows.
    """
    digest = F.md5(F.concat(F.lit(seed).cast("string"), F.lit(":"), item_id))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_BUCKETS
    ).cast("int")


def lookup_by_bucket(bucket: Column, value_fn: Callable[[int], Any]) -> Column:
    """Return ``value_fn(bucket)`` from a precomputed lookup table.

    A long ``when`` chain would be equivalent, but once the optimizer pushes a filter through it, the
    id is rehashed for every condition.
    """
    runs = groupby(range(NUM_BUCKETS), value_fn)
    lookup_table = F.concat(
        *(F.array_repeat(F.lit(value), len(list(run))) for value, run in runs)
    )
    return F.get(lookup_table, bucket)


def assign_split(bucket: Column, percentages: Mapping[str, int]) -> Column:
    """Map a bucket to a split name. Splits get consecutive bucket ranges in the order of ``percentages``."""
    if sum(percentages.values()) != NUM_BUCKETS or min(percentages.values()) < 0:
        raise ValueError(
            f"Shares must be percentages that add up to {NUM_BUCKETS}: {dict(percentages)}"
        )
    *leading_splits, last_split = percentages
    upper_bounds = accumulate(percentages.values())
    return F.coalesce(
        *(
            F.when(bucket < end, name)
            for name, end in zip(leading_splits, upper_bounds)
        ),
        F.lit(last_split),
    )
