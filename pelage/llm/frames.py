"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.batches import Batches
from pelage.runtime import materialize, get_parallelism, ship_package
from pelage.settings import LOOKUP_BYTES, MB

# Upper bound on the size of one fixed-width value in a broadcast hash table.
_VALUE_BYTES = 32
_SAMPLE_HASH_RANGE = 1 << 40
_TASKS_PER_CORE = 32
_TASK_BYTES = 512 * MB


def id_and_text_columns(id_col: str, text_col: str) -> list[Column]:
    """Return the id and text columns, cast and aliased to the schema that text operators use internally."""
    return [
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
    ]


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, **kwargs
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``, forwarding ``kwargs``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def estimate_task_count(spark: SparkSession, n_pieces: int, n_bytes: int) -> int:
    """Estimate the task count for chunks that are sized to fit worker memory and too numerous for one task each."""
    target_tasks = max(
        _TASKS_PER_CORE * get_parallelism(spark), math.ceil(n_bytes / _TASK_BYTES)
    )
    return max(min(n_pieces, target_tasks), 1)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame of fixed-width columns and hint a broadcast join if it fits, otherwise sort-merge."""
    df = materialize(df)
    estimated_bytes = df.count() * len(df.columns) * _VALUE_BYTES
    return (
        F.broadcast(df)
        if estimated_bytes <= LOOKUP_BYTES.get(df.sparkSession)
        else df.hint("merge")
    )


def exclude_ids(
    docs: DataFrame, rejected_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose id is not in ``rejected_df``, preserving the schema."""
    ids_df = broadcast_if_small(rejected_df.select(F.col(id_col).alias("rejected_id")))
    return docs.join(ids_df, docs[id_col] == ids_df["rejected_id"], "left_anti")


def bounded_sample(df: DataFrame, total_rows: int, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` of the ``total_rows`` in ``df``, selected and ordered by a hash of ``id``."""
    sampled_df = df.where(
        _sample_hash() < _SAMPLE_HASH_RANGE * max_rows / max(total_rows, 1)
    )
    return sampled_df.orderBy(_sample_hash(), "id").limit(max_rows).toArrow()


def stratified_sample(df: DataFrame, sizes: Sequence[int]) -> pa.Table:
    """Sample one row for each of the ``sizes[stratum]`` ids with the lowest hashes in each 0-based ``stratum``.

    Strata are counted first so that a map-side filter can limit the shuffle to about twice the sample size.
    """
    counts = dict(df.groupBy("stratum").count().collect())
    cutoffs = [
        _SAMPLE_HASH_RANGE * (2 * size + 64) / counts.get(stratum, 1)
        for stratum, size in enumerate(sizes)
    ]
    sampled_df = df.withColumn("draw", _sample_hash()).where(
        F.col("draw") < F.lit(cutoffs)[F.col("stratum")]
    )
    rows = sampled_df.dropDuplicates(["stratum", "id"]).toArrow().sort_by("draw")
    return pa.concat_tables(
        rows.filter(pc.field("stratum") == stratum)[:size]
        for stratum, size in enumerate(sizes)
    )


def _sample_hash() -> Column:
    return F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(_SAMPLE_HASH_RANGE))
