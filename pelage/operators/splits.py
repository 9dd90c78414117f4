"""Split items into training, validation and test sets.

A single assignment is stored in a ``split`` column. Experiments that split the same items several ways,
such as cross-validation, use a ``splits`` array instead. Each array index is a *draw*, which tasks and
models reference through their ``draw`` column. Items are never duplicated across draws.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.functions.buckets import (
    NUM_BUCKETS,
    DEFAULT_SEED,
    hash_bucket,
    lookup_by_bucket,
    assign_split,
)
from pelage.functions.names import photo_number_sort_key
from pelage.operators.ordering import rank_within, top_n_per_group
from pelage.operators.sharing import join_lookup_table

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNUSED = "unused"

HOLDOUT_SHARES = {TRAIN: 80, TEST: 20}
VALIDATION_SHARES = {TRAIN: 60, VALIDATION: 20, TEST: 20}


def split_randomly(
    items: DataFrame,
    shares: Mapping[str, int] = HOLDOUT_SHARES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``bucket`` and ``split`` columns, determined only by the item ID and the seed."""
    bucketed = items.withColumn("bucket", hash_bucket("item_id", seed))
    return bucketed.withColumn("split", assign_split(F.col("bucket"), shares))


def rank_by_photo_number(items: DataFrame) -> DataFrame:
    """Add ``class_rank``, ranking items within each class by the photo number in their name, then by ID."""
    with_sort_key = items.withColumn("_number", photo_number_sort_key("item_id"))
    return rank_within(
        with_sort_key, ["label"], ["_number", "item_id"], "class_rank"
    ).drop("_number")


def split_by_class_rank(items: DataFrame, n_train: int) -> DataFrame:
    """Assign the first ``n_train`` items of each class by photo number to training, and the rest to test.

    Only each class's cutoff sort key is computed, which avoids shuffling feature vectors.
    """
    sort_key = F.struct(photo_number_sort_key("item_id").alias("number"), "item_id")
    train_keys = top_n_per_group(
        items.select("label", sort_key.alias("place")), ["label"], ["place"], n_train
    )
    cutoffs = train_keys.groupBy("label").agg(F.max("place").alias("_last"))
    split = F.when(sort_key <= F.col("_last"), TRAIN).otherwise(TEST)
    return (
        join_lookup_table(items, cutoffs, "label")
        .withColumn("split", split)
        .drop("_last")
    )


def split_into_folds(
    items: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add k-fold cross-validation splits. Each draw tests on one fold and trains on the others."""

    def get_splits(bucket: int) -> list[str]:
        return [
            TEST if fold == bucket * n_folds // NUM_BUCKETS else TRAIN
            for fold in range(n_folds)
        ]

    return items.withColumn(
        "splits", lookup_by_bucket(hash_bucket("item_id", seed), get_splits)
    )


def split_by_sizes(
    items: DataFrame, percents: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add one draw per training size (percent of all items), with nested training sets and a shared test set."""
    max_percent = HOLDOUT_SHARES[TRAIN]
    if not all(0 < percent <= max_percent for percent in percents):
        raise ValueError(f"Training sizes must lie between 1 and {max_percent} percent")

    def get_splits(bucket: int) -> list[str]:
        return [
            TEST if bucket >= max_percent else TRAIN if bucket < percent else UNUSED
            for percent in percents
        ]

    return items.withColumn(
        "splits", lookup_by_bucket(hash_bucket("item_id", seed), get_splits)
    )


def get_split_assignments(items: DataFrame) -> Column:
    """Return an array column of each item's split per draw, even if there is only one draw."""
    return F.col("splits") if "splits" in items.columns else F.array("split")


def filter_by_split(items: DataFrame, split_name: str) -> DataFrame:
    """Filter items to one split. With multiple draws, add a boolean ``draws`` mask of the draws that match."""
    if "splits" not in items.columns:
        return items.where(F.col("split") == split_name)
    draw_mask = F.transform("splits", lambda split: split.eqNullSafe(split_name))
    return items.where(F.array_contains("splits", split_name)).withColumn(
        "draws", draw_mask
    )
