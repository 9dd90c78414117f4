"""Readers that load each job input with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage import schemas
from pelage.functions.names import FEATURE_SUFFIX, PHOTO_SUFFIX
from pelage.operators.ordering import latest_write_order
from pelage.operators.repeats import deduplicate_by_key
from pelage.runtime import repartition_if_needed
from pelage.sources.folders import read_folder
from pelage.sources.stored import StoredTable
from pelage.storage import Location, escape_glob_path

FOLDER, LOG = "folder", "log"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain Parquet, or a :class:`StoredTable` written by one of the jobs."""
    table = StoredTable(spark, path, schema)
    if table.version() is not None:
        return table.read()
    return spark.read.schema(schema).parquet(escape_glob_path(path))


def read_photos(
    spark: SparkSession,
    source: str,
    source_type: str = FOLDER,
    suffix: str = PHOTO_SUFFIX,
) -> DataFrame:
    """Read the latest version of each photo from a ``FOLDER`` or a Parquet ``LOG`` of writes.

    Columns: ``path``, ``modified_at`` and the binary ``content``.
    """
    return _read_current_files(spark, source, source_type, suffix, schemas.PHOTO_WRITES)


def read_feature_files(
    spark: SparkSession,
    source: str,
    source_type: str = FOLDER,
    suffix: str = FEATURE_SUFFIX,
) -> DataFrame:
    """Read the latest version of each feature file from a ``FOLDER`` or a Parquet ``LOG`` of writes.

    Columns: ``path``, ``modified_at`` and the text ``content``.
    """
    files_df = _read_current_files(
        spark, source, source_type, suffix, schemas.FEATURE_WRITES
    )
    return files_df.withColumn("content", F.col("content").cast("string"))


def _read_current_files(
    spark: SparkSession, source: str, source_type: str, suffix: str, schema: str
) -> DataFrame:
    if source_type == LOG:
        writes_df = spark.read.schema(schema).parquet(escape_glob_path(source))
        latest_df = deduplicate_by_key(
            writes_df.where(F.col("path").endswith(suffix)),
            "path",
            latest_write_order(),
        )
        return repartition_if_needed(latest_df.drop("write_id"), scan=writes_df)
    if source_type != FOLDER:
        raise ValueError(
            f"A source is a {FOLDER!r} or a {LOG!r}, not a {source_type!r}"
        )
    if not Location.of(spark, source).is_folder():
        raise FileNotFoundError(f"No such folder: {source}")
    # Without must_match, a job run on the wrong folder would succeed and overwrite its results with empty ones.
    return read_folder(spark, source, suffix, must_match=True)
