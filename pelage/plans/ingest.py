"""Ingest, upsert and export the vectors in the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage import schemas
from pelage.functions import vectors
from pelage.functions.names import label_from_path
from pelage.operators.features import (
    OK,
    validate_vectors,
    has_valid_vector,
    label_status,
    parse_feature_files,
    to_feature_files,
)
from pelage.operators.ordering import first_per_group
from pelage.plans.dataset import DIMENSION, Dataset
from pelage.runtime import cached, new_shared_path, materialize, repartition_if_needed
from pelage.sources.folders import read_folder, write_folder
from pelage.sources.stored import StoredTable, write_table


class BadFeatureFile(ValueError):
    """Raised in strict mode for the first file, in path order, without a valid vector."""


def load_feature_files(
    files: DataFrame, output: str, dimension: int, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse feature files once into two tables under ``output``, and return both.

    ``features`` has the ``item_id``, ``label`` and ``features`` of every file with a valid vector.
    ``quarantine`` has the ``path`` and ``reason`` of every rejected file.
    """
    # Checkpoint instead of caching: Spark's cache would put thousands of wide rows in a single batch.
    parsed = materialize(parse_feature_files(files, dimension))
    quarantine = write_table(_select_rejected_files(parsed), f"{output}/quarantine")
    if strict and (first_rejected := quarantine.sort("path").first()):
        raise BadFeatureFile(f"{first_rejected.path}: {first_rejected.reason}")
    valid_rows = parsed.where(has_valid_vector()).selectExpr(
        "path AS item_id", "label", "features"
    )
    return write_table(valid_rows, f"{output}/features"), quarantine


def build_feature_table(df: DataFrame, output: str, dimension: int) -> DataFrame:
    """Validate typed vectors, writing valid labelled rows to ``features`` and the rest to ``quarantine``.

    Returns every input row with its ``status``. The input is read and validated once.
    """
    validated = materialize(
        validate_vectors(df.select("item_id", "label", "features"), dimension)
    )
    is_valid = F.col("status") == OK
    write_table(validated.where(is_valid).drop("status"), f"{output}/features")
    write_table(validated.where(~is_valid), f"{output}/quarantine")
    return validated


def vector_store(spark: SparkSession, path: str) -> StoredTable:
    """Return a stored feature table that is deduplicated to the latest extraction of each item."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["item_id"], [F.desc("extracted_at")])

    return StoredTable(spark, path, schemas.FEATURE_VECTORS, get_latest_records)


def merge_feature_files(
    store: StoredTable, files: DataFrame, quarantine_path: str, dimension: int
) -> DataFrame:
    """Upsert the valid feature files that are new or more recent than their stored vector.

    Only those rows are written; the stored vectors are neither read nor rewritten. Returns the
    ``item_id`` and ``action`` of each change.
    """
    with cached(parse_feature_files(files, dimension)) as parsed:
        write_table(_select_rejected_files(parsed), quarantine_path)
        incoming = parsed.where(has_valid_vector()).selectExpr(
            "path AS item_id", "label", "features", "modified_at AS extracted_at"
        )
        existing = store.read().selectExpr("item_id", "extracted_at AS stored_at")
        upserts = incoming.join(existing, "item_id", "left").where(
            "stored_at IS NULL OR stored_at < extracted_at"
        )
        changes = materialize(upserts)
    if not changes.isEmpty():
        store.add(changes)
    return changes.selectExpr(
        "item_id", "IF(stored_at IS NULL, 'inserted', 'updated') AS action"
    )


def scan_feature_files(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the feature files and return each file's validation status, with stored vector checksums."""
    files = Dataset(spark, tables).feature_files()
    output = output or new_shared_path(spark, "feature-files")
    features, quarantine = load_feature_files(files, output, dimension, strict)
    loaded = features.select(
        "item_id",
        "label",
        label_status().alias("status"),
        *vectors.checksums("features"),
    )
    rejected = quarantine.select(
        F.col("path").alias("item_id"),
        label_from_path("path").alias("label"),
        F.col("reason").alias("status"),
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def parse_feature_vector(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Parse the valid feature files into sparse long format, with one row per nonzero value."""
    parsed = parse_feature_files(Dataset(spark, tables).feature_files(), dimension)
    values = parsed.select(
        "path", F.posexplode_outer("features").alias("position", "value")
    )
    return values.where("value != 0")


def feature_table(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Build the clean feature table and return the validation status of every input row."""
    raw_vectors = Dataset(spark, tables).table("feature_vectors")
    validated = build_feature_table(
        raw_vectors, output or new_shared_path(spark, "feature-table"), dimension
    )
    return validated.select(
        "item_id",
        "label",
        "status",
        F.array_size("features").alias("n_values"),
        F.when(has_valid_vector(), vectors.count_nonzero("features")).alias(
            "n_nonzero"
        ),
        F.when(has_valid_vector(), vectors.norm("features")).alias("norm"),
    )


def feature_json(
    spark: SparkSession, tables: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the path and JSON text of each vector's feature file, for sinks other than a directory."""
    return to_feature_files(Dataset(spark, tables, dimension).vectors())


def write_feature_files(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Export one JSON file per vector, then read the files back and return their checksums."""
    output = output or new_shared_path(spark, "export")
    write_folder(
        to_feature_files(
            repartition_if_needed(Dataset(spark, tables, dimension).vectors())
        ),
        output,
    )
    files = read_folder(spark, output).withColumn(
        "content", F.col("content").cast("string")
    )
    parsed = parse_feature_files(files, dimension)
    return parsed.select("path", "label", *vectors.checksums("features"))


def upsert_feature_table(
    spark: SparkSession,
    tables: str,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Upsert the feature files into a stored copy of the feature table and return each row's action."""
    dataset = Dataset(spark, tables)
    output = output or new_shared_path(spark, "upsert")
    store = vector_store(spark, f"{output}/features")
    store.replace(dataset.table("feature_vectors"), version=0)
    changes = merge_feature_files(
        store, dataset.feature_files(), f"{output}/quarantine", dimension
    )
    checksum = F.when(
        vectors.is_valid_vector("features", dimension), vectors.weighted_sum("features")
    )
    merged = (
        store.read()
        .withColumn("weighted_sum", checksum)
        .join(changes, "item_id", "left")
    )
    return merged.selectExpr(
        "item_id",
        "coalesce(action, 'kept') AS action",
        "label",
        "extracted_at",
        "weighted_sum",
    )


def _select_rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(~has_valid_vector()).selectExpr("path", "status AS reason")
