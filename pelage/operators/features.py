"""Convert raw feature files or typed vectors to *items*: labelled, finite vectors of a fixed dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.functions import vectors
from pelage.functions.names import (
    FEATURE_SUFFIX,
    PHOTO_SUFFIX,
    is_valid_label,
    label_from_path,
)

OK = "ok"
NO_CLASS = "no_class"


def has_valid_vector() -> Column:
    """Return whether a row's ``status`` indicates a valid vector, with or without a label."""
    return F.col("status").isin(OK, NO_CLASS)


def label_status() -> Column:
    """Return the status of a row with a valid vector: ``ok`` if its label is valid, otherwise ``no_class``."""
    return F.when(is_valid_label(F.col("label")), OK).otherwise(NO_CLASS)


def parse_feature_files(
    files: DataFrame, dimension: int, name_suffix: str = PHOTO_SUFFIX + FEATURE_SUFFIX
) -> DataFrame:
    """Parse each file, replacing ``content`` with ``label``, ``status`` and ``features`` columns.

    The vector is read from the file's last non-blank line. The status is the first match among ``empty``,
    ``malformed``, ``wrong_length``, ``no_class`` and ``ok``; ``features`` is null for all but the last two.
    """
    line, values = F.col("_line"), F.col("_values")
    status = (
        F.when(line.isNull() | (line == ""), "empty")
        .when(~vectors.all_finite(values), "malformed")
        .when(F.array_size(values) != dimension, "wrong_length")
        .otherwise(label_status())
    )
    return (
        files.withColumn("label", label_from_path("path", name_suffix))
        .withColumn("_line", vectors.last_nonblank_line("content"))
        .withColumn("_values", vectors.parse_vector(line))
        .withColumn("status", status)
        .withColumn("features", F.when(has_valid_vector(), values))
        .drop("content", "_line", "_values")
    )


def to_feature_table(
    source: DataFrame,
    item_id: Column | str,
    label: Column | str,
    features: Column | str,
) -> DataFrame:
    """Rename and cast the given columns to match the feature table schema."""
    renamed = source.select(item_id, label, features).toDF(
        "item_id", "label", "features"
    )
    return renamed.select(
        F.col("item_id").cast("string"),
        F.col("label").cast("string"),
        F.col("features").cast("array<double>"),
    )


def validate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Add a ``status`` column: ``no_vector``, ``wrong_length``, ``bad_value``, ``no_class`` or ``ok``."""
    status = (
        F.when(F.col("features").isNull(), "no_vector")
        .when(F.array_size("features") != dimension, "wrong_length")
        .when(~vectors.all_finite("features"), "bad_value")
        .otherwise(label_status())
    )
    return df.withColumn("status", status)


def filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Keep rows with a valid vector for scoring, regardless of their label."""
    return df.where(vectors.is_valid_vector("features", dimension))


def filter_labelled_items(df: DataFrame, dimension: int) -> DataFrame:
    """Keep rows with a valid label and vector for training or evaluation."""
    return filter_valid_vectors(df.where(is_valid_label(F.col("label"))), dimension)


def to_feature_files(df: DataFrame) -> DataFrame:
    """Convert each vector to a file row, with the ``item_id`` as ``path`` and a plain JSON array as ``content``."""
    content = vectors.vector_to_json("features")
    return df.select(F.col("item_id").alias("path"), content.alias("content"))
