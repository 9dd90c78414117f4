"""Spark session utilities for all jobs, including shared storage and distributing this package to workers."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pelage.settings import ARROW_BATCH_BYTES
from pelage.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which is also the checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = Path(tempfile.mkdtemp(prefix="pelage-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/pelage/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so it has a known size and needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit the byte size of Arrow batches sent to Python workers by actions in a ``with`` block.

    Spark's defaults suit narrow rows, and a worker uses several times the batch size in memory.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING, None)
    spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES.get(spark))
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_BYTES_SETTING)
        else:
            spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def get_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def repartition_if_needed(frame: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``frame`` across all cores before expensive per-row work if its scan has too few partitions.

    ``scan`` is the file scan that ``frame`` derives from and defaults to ``frame`` itself. An input
    that already has at least one partition per core is not shuffled.
    """
    parallelism = get_parallelism(frame.sparkSession)
    num_partitions = (frame if scan is None else scan).rdd.getNumPartitions()
    return frame.repartition(parallelism) if num_partitions < parallelism else frame


def publish_archive(
    spark: SparkSession, extension: str, entries: dict[str, bytes]
) -> str:
    """Write a zip archive to the shared folder and return its URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for entry, content in entries.items():
            archive.writestr(entry, content)
    target = Location.of(spark, f"{new_shared_path(spark, 'code')}.{extension}")
    target.write([buffer.getvalue()])
    return quote(str(target), safe=":/@")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was already distributed to the workers with --py-files.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    modules = {
        module.relative_to(package_dir.parent).as_posix(): module.read_bytes()
        for module in package_dir.rglob("*.py")
    }
    sc.addPyFile(publish_archive(spark, "zip", modules))
    _contexts_with_package.add(sc)
