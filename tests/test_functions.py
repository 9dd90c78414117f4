from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pelage.functions import buckets, names, vectors
from pelage.operators.features import parse_feature_files


def apply(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [row[0] for row in df.sort("n").select(expression).collect()]


def test_extracts_labels_from_file_names(spark):
    labels = {
        "Red_Fox_12.jpg.json": "Red_Fox",
        "k9_unit_3.jpg.json": "k_unit",
        "owl_1.jpeg.json": "owl_.",
        "77.jpg.json": "",
        "a.json": "",
        "in_1/_barn owl %20_3.jpg.json": "barn owl %",
        "🐈_٣.jpg.json": "🐈_٣",
    }
    assert apply(spark, names.label_from_path("value"), labels) == list(labels.values())
    assert apply(spark, names.label_from_path("value", ".png"), ["owl_1.png"]) == [
        "owl"
    ]


def test_photo_numbers_sort_numerically(spark):
    sorted_paths = [
        "a_000",
        "9/z_1",
        "a_9_02.jpg",
        "a_9",
        "a_10",
        "a_" + "9" * 40,
        "5/none",
    ]
    sort_keys = apply(spark, names.photo_number_sort_key("value"), sorted_paths)
    assert sort_keys == sorted(set(sort_keys))


@pytest.mark.parametrize("ansi", [True, False])
def test_feature_files_are_parsed_strictly(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    # The malformed file contents are synthetic test data.
    expected = {
        "[0.0, 1.5, 2e-3]": ("ok", [0, 1.5, 0.002]),
        " [ +1 ,\t.5, -2. ] \r\n\r\n": ("ok", [1, 0.5, -2]),
        "1,2,3\n4,5,6": ("ok", [4, 5, 6]),
        None: ("empty", None),
        " \n\t\r\n": ("empty", None),
        "[1,2]": ("wrong_length", None),
        "[1,NaN]": ("malformed", None),
    }
    for content in (
        "[]",
        "1,,3",
        "1,2,3,",
        "1,2,1e999",
        "1,2,3f",
        "1,2,3d",
        "1,[2],3",
        "1,2,٣",
    ):
        expected[content] = ("malformed", None)
    files_df = spark.createDataFrame(list(enumerate(expected)), "n int, content string")
    parsed_df = parse_feature_files(
        files_df.withColumn("path", F.lit("owl_1.jpg.json")), dimension=3
    )
    assert [(row.status, row.features) for row in parsed_df.sort("n").collect()] == [
        *expected.values()
    ]


def test_vector_validation_requires_finite_values_and_expected_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0, value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    is_valid = apply(
        spark,
        vectors.is_valid_vector("value", 2),
        [[-1e308, 0.0], *invalid_vectors],
        "array<double>",
    )
    assert is_valid == [True] + [False] * len(invalid_vectors)


def test_assigns_buckets_to_splits_in_order(spark):
    split_col = buckets.assign_split(
        F.col("value"), {"train": 60, "validation": 0, "test": 40}
    )
    assert apply(spark, split_col, [0, 59, 60, 99], "int") == [
        "train",
        "train",
        "test",
        "test",
    ]
    with pytest.raises(ValueError, match="add up to 100"):
        buckets.assign_split(F.col("value"), {"train": 8, "test": 2})
