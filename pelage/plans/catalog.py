"""Catalog queries that summarize a dataset from file names, timestamps and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.functions import names
from pelage.operators.ordering import get_latest_writes
from pelage.operators.tasks import add_class_positions, pair_classes
from pelage.plans.dataset import DIMENSION, Dataset


def discover_classes(files: DataFrame) -> DataFrame:
    """Return the classes parsed from feature file paths, with their ``position`` and ``n_files``."""
    paths = (
        files.select("path")
        .where(F.col("path").endswith(names.FEATURE_SUFFIX))
        .distinct()
    )
    labels = paths.select(names.label_from_path("path").alias("label"))
    file_counts = labels.groupBy("label").agg(F.count("*").alias("n_files"))
    return add_class_positions(file_counts.where(names.is_valid_label(F.col("label"))))


def list_feature_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every feature file path ever written, with its label, write count and latest modification time."""
    writes = Dataset(spark, tables_dir).table("feature_files")
    files = writes.groupBy("path").agg(
        F.count_distinct("write_id").alias("n_writes"),
        F.max("modified_at").alias("modified_at"),
    )
    return files.select(
        "path",
        names.file_name("path").alias("file_name"),
        names.label_from_path("path").alias("label"),
        "n_writes",
        "modified_at",
    )


def ordered_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each class in the feature files with its byte-order position and file count."""
    classes = discover_classes(Dataset(spark, tables_dir).table("feature_files"))
    return classes.select("label", "position", "n_files")


def class_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the one-vs-one tasks derived from the feature files, with each task's input file count."""
    classes = discover_classes(Dataset(spark, tables_dir).table("feature_files"))
    return pair_classes(classes).selectExpr(
        "first.label AS class1",
        "second.label AS class2",
        "first.n_files + second.n_files AS n_files",
    )


def distinct_classes(
    spark: SparkSession, tables_dir: str, dimension: int = DIMENSION
) -> DataFrame:
    """Return the classes that have valid vectors in the feature table, with their item counts."""
    items = Dataset(spark, tables_dir, dimension).items()
    return items.groupBy("label").agg(F.count("*").alias("n_items"))


def label_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each item's recorded label with the one parsed from its file name to detect labelling errors."""
    parsed_label = names.label_from_path("item_id")
    items = (
        Dataset(spark, tables_dir)
        .table("feature_vectors")
        .withColumn("name_label", parsed_label)
    )
    return items.selectExpr(
        "item_id", "label", "name_label", "label <=> name_label AS agrees"
    )


def extraction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each class's photo count, total photo bytes, and counts of missing, stale and orphaned feature files."""
    dataset = Dataset(spark, tables_dir)
    path = F.col("path")
    photo_writes = dataset.table("image_files").where(path.endswith(names.PHOTO_SUFFIX))
    # Replace the content with its length to reduce shuffle size. Both sides shuffle on the join key.
    photo_sizes = photo_writes.withColumns(
        {"path": names.feature_path("path"), "n_bytes": F.length("content")}
    ).drop("content")
    photos = get_latest_writes(photo_sizes).withColumnRenamed("modified_at", "photo_at")
    features = (
        dataset.table("feature_files")
        .where(path.endswith(names.PHOTO_SUFFIX + names.FEATURE_SUFFIX))
        .groupBy("path")
        .agg(F.max("modified_at").alias("feature_at"))
    )
    return (
        photos.join(features, "path", "full")
        .groupBy(names.label_from_path("path").alias("label"))
        .agg(
            F.expr("count(photo_at) AS n_images"),
            F.expr("coalesce(sum(n_bytes), 0) AS image_bytes"),
            F.expr("count_if(feature_at IS NULL) AS n_missing"),
            F.expr("count_if(feature_at < photo_at) AS n_stale"),
            F.expr("count_if(photo_at IS NULL) AS n_orphans"),
        )
    )
