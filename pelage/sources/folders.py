"""Distributed listing, reading and writing of folders that hold one file per photo.

Spark's built-in file sources keep the full listing in one process and skip some file names. Here the
listing is a regular DataFrame.
"""

from __future__ import annotations

import math
import posixpath
from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pelage.runtime import (
    materialize,
    get_parallelism,
    ship_package,
    limit_arrow_batch_size,
)
from pelage.settings import MB
from pelage.storage import TEMP_FILE_PREFIX, Entry, Location

# After this many entries, a listing task defers unvisited folders and entries to the next stage.
ENTRIES_PER_TASK = 50_000

_FILES_PER_TASK = 20_000
_BYTES_PER_TASK = 128 * MB
_FILES_PER_BATCH = 256

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
_FILES_SCHEMA = "path string, modified_at timestamp, content binary"


def list_folder(
    spark: SparkSession, folder: str, entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list the files in ``folder`` with their relative ``path``, ``n_bytes`` and ``modified_at``."""
    ship_package(spark)
    root = Location.of(spark, folder)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_paths = (
            start_path for batch in batches for start_path in batch["path"].to_pylist()
        )
        entries = (
            entry
            for start_path in start_paths
            for entry in _walk(root, start_path, entries_per_task)
        )
        while chunk := list(islice(entries, _FILES_PER_TASK)):
            yield pa.record_batch(list(zip(*chunk)), schema=_LISTING_SCHEMA)

    listing_dfs = []
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        listing_dfs.append(
            materialize(
                pending_df.mapInArrow(
                    list_partition, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        pending_df = listing_dfs[-1].where("is_folder IS NOT FALSE").select("path")
        if pending_df.isEmpty():
            break
        pending_df = pending_df.repartition(get_parallelism(spark))
    files_df = reduce(DataFrame.union, listing_dfs).where("NOT is_folder")
    return files_df.selectExpr(
        "path", "n_bytes", "timestamp_micros(modified_ns div 1000) AS modified_at"
    )


def read_folder(
    spark: SparkSession, folder: str, suffix: str = "", must_match: bool = False
) -> DataFrame:
    """Read the files under ``folder`` that end in ``suffix`` as ``path``, ``modified_at`` and ``content``.

    Content is null if a file was deleted after listing or permission is denied. With ``must_match``,
    raise ``FileNotFoundError`` if the folder contains files but none of them ends in ``suffix``.
    """
    root = Location.of(spark, folder)
    listing_df = list_folder(spark, folder)
    files_df = listing_df.where(F.col("path").endswith(suffix))
    n_files, total_bytes = files_df.select(F.count("*"), F.sum("n_bytes")).first()
    if must_match and not n_files and (unmatched_file := listing_df.first()):
        raise FileNotFoundError(
            f"{folder} holds no {suffix} file, only others such as {unmatched_file.path}"
        )
    n_partitions = max(
        get_parallelism(spark),
        n_files / _FILES_PER_TASK,
        (total_bytes or 0) / _BYTES_PER_TASK,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                contents = [
                    _read_content(root / path) for path in chunk["path"].to_pylist()
                ]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

    paths_df = files_df.select("path", "modified_at").repartition(
        math.ceil(n_partitions), "path"
    )
    return paths_df.mapInArrow(read_partition, _FILES_SCHEMA)


def read_files(df: DataFrame, folder: str) -> DataFrame:
    """Read the files in the ``path`` column, relative to ``folder``, with the schema of :func:`read_folder`.

    No listing is needed, so even a single flat folder is spread across all tasks. Missing files are skipped.
    """
    spark = df.sparkSession
    ship_package(spark)
    root = Location.of(spark, folder)
    paths_df = materialize(df.select("path"))
    n_partitions = max(
        get_parallelism(spark), math.ceil(paths_df.count() / _FILES_PER_TASK)
    )
    schema = to_arrow_schema(StructType.fromDDL(_FILES_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            (path, (root / path).as_file())
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        files = (
            (path, entry.modified_ns // 1000, _read_content(root / path))
            for path, entry in entries
            if entry
        )
        while chunk := list(islice(files, _FILES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return paths_df.repartition(n_partitions, "path").mapInArrow(
        read_partition, _FILES_SCHEMA
    )


def write_folder(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``path`` under ``folder`` and return the number of files.

    Each file is replaced atomically, so task retries and reruns are idempotent.
    """
    ship_package(files_df.sparkSession)
    root = Location.of(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                (root / path).write([content.as_buffer()])
            yield pa.record_batch({"written": [batch.num_rows]})

    binary_df = files_df.select("path", F.col("content").cast("binary"))
    with limit_arrow_batch_size(files_df.sparkSession):
        return (
            binary_df.mapInArrow(write_partition, "written bigint")
            .select(F.sum("written"))
            .first()[0]
            or 0
        )


def _walk(root: Location, start_path: str, remaining_entries: int) -> Iterator[Entry]:
    """Yield the files at or under ``start_path`` by relative path, plus any paths deferred to the next stage."""
    if start_path and (file := (root / start_path).as_file()):
        yield file._replace(name=start_path)
        return
    pending_folders = deque([start_path])
    while pending_folders and remaining_entries > 0:
        folder = pending_folders.popleft()
        for entry in (root / folder).children(inspected=remaining_entries):
            remaining_entries -= 1
            path = posixpath.join(folder, entry.name)
            if entry.is_folder and remaining_entries > 0:
                pending_folders.append(path)
            elif not entry.name.startswith(TEMP_FILE_PREFIX):
                yield entry._replace(name=path)
    yield from (Entry(folder, True, 0, 0) for folder in pending_folders)


def _read_content(file: Location) -> bytes | None:
    try:
        return file.read()
    except (FileNotFoundError, PermissionError):
        return None
