"""Distribute side tables to executors: broadcast small ones, and use shared files or salted joins for large ones."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.runtime import new_shared_path, materialize, get_parallelism, ship_package
from pelage.settings import LOOKUP_BYTES, SIDE_TABLE_BYTES
from pelage.storage import Location

# Estimated size of a row's non-vector columns (labels, keys and counts).
_ROW_OVERHEAD_BYTES = 512
_MAX_SALTS = 256


@dataclass(frozen=True)
class SideTable:
    """A table (e.g. of models) that Python code can iterate over in order, in bounded batches.

    Tables within the size limit are held in memory. Larger ones are spilled to Parquet files in the
    shared directory and streamed on read.
    """

    rows: pa.Table | None = None
    files: tuple[Location, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, values_per_row: int = 0) -> SideTable:
        """Materialize ``df``, then collect it or spill it to Parquet depending on its estimated size."""
        spark = df.sparkSession
        row_bytes = 8 * values_per_row + _ROW_OVERHEAD_BYTES
        ship_package(spark)
        df = materialize(df)
        if df.count() * row_bytes <= SIDE_TABLE_BYTES.get(spark):
            return cls(rows=df.toArrow().combine_chunks())

        spill_dir = Location.of(spark, new_shared_path(spark, "side-table"))
        df.write.parquet(str(spill_dir))
        file_names = sorted(
            entry.name
            for entry in spill_dir.children()
            if entry.name.startswith("part-")
        )
        return cls(files=tuple(spill_dir / name for name in file_names))

    @classmethod
    def broadcast(cls, df: DataFrame, values_per_row: int) -> Broadcast[SideTable]:
        """Broadcast the rows if they are within the size limit, otherwise only their file paths."""
        return df.sparkSession.sparkContext.broadcast(cls.of(df, values_per_row))

    @property
    def is_empty(self) -> bool:
        return self.rows is not None and self.rows.num_rows == 0

    def batches(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        if self.rows is not None:
            yield from (
                batch for batch in self.rows.to_batches(batch_size) if batch.num_rows
            )
        for file in self.files:
            with file.open() as stream:
                yield from pq.ParquetFile(stream).iter_batches(
                    batch_size, use_threads=False
                )


def join_lookup_table(
    facts: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large fact table to a lookup table on a key that may be heavily skewed, such as the label.

    If the lookup table's estimated size is within the limit, it is broadcast to avoid shuffling the
    fact table. Otherwise the join key is salted to spread hot keys across Spark tasks.
    """
    spark = facts.sparkSession
    join_keys = [key] if isinstance(key, str) else list(key)
    lookup = materialize(lookup)
    size_bytes = (
        lookup.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= LOOKUP_BYTES.get(spark):
        return facts.join(F.broadcast(lookup), join_keys, how)
    n_salts = min(get_parallelism(spark), _MAX_SALTS)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*facts.columns), F.lit(n_salts))
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
