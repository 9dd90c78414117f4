"""Deduplication for tables with large rows and mostly unique keys, such as a log of file writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.operators.ordering import Order, first_per_group
from pelage.runtime import materialize
from pelage.settings import SIDE_TABLE_BYTES

# Size in bytes of one 64-bit Bloom filter word when stored in a broadcast table.
_WORD_BYTES = 32


def deduplicate_by_key(df: DataFrame, key: str, order_by: Order) -> DataFrame:
    """Keep the first row per key according to ``order_by``, avoiding a sort and shuffle for unique keys.

    Duplicate keys are found from the key column alone and broadcast as a Bloom filter of bounded size.
    Only rows that match the filter go through a window, where false positives do not affect the result.
    """
    word_index, mask = _bloom_filter_position(
        key, max(SIDE_TABLE_BYTES.get(df.sparkSession) // _WORD_BYTES, 1)
    )
    duplicate_keys = df.groupBy(key).count().where("count > 1")
    bloom_filter = F.broadcast(
        materialize(
            duplicate_keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    might_be_duplicate = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    deduplicated = first_per_group(
        df.join(bloom_filter, might_be_duplicate, "left_semi"), [key], order_by
    )
    return df.join(bloom_filter, might_be_duplicate, "left_anti").union(deduplicated)


def _bloom_filter_position(key: str, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of the two bits it sets in that word."""
    mask = F.expr(f"shiftleft(1L, hash(1, {key})) | shiftleft(1L, hash(2, {key}))")
    return F.pmod(F.xxhash64(key), F.lit(n_words)), mask
