"""Test that operators replacing window functions and broadcasts return the same rows on every code path."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Window
from pyspark.sql import functions as F

from pelage.operators import metrics, multiclass, ordering, scoring, tasks
from pelage.operators.repeats import deduplicate_by_key
from pelage.operators.sharing import SideTable, join_lookup_table
from pelage.operators.transforms import PcaProjection, Standardizer
from pelage.plans import evaluation, prediction
from pelage.plans.dataset import Dataset
from pelage.plans.sql import evaluation as evaluation_sql
from pelage.plans.sql import prediction as prediction_sql
from pelage.settings import LOOKUP_BYTES, SIDE_TABLE_BYTES
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame whose hot key spans most of the seven shuffle partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 7)
    return spark.range(3000, numPartitions=3).selectExpr(
        "id",
        "IF(id % 3 > 0, 'hot', string(id % 50)) AS name",
        "pmod(hash(id), 400) AS place",
        "IF(id % 11 = 0, pmod(hash(id, 1), 1000), NULL) AS value",
    )


@pytest.mark.parametrize("keys", [["name"], []], ids=["grouped", "whole table"])
def test_rank_within_matches_window_function(skewed, keys):
    order_by = [F.desc("place"), "id"]
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_rows(
        ordering.rank_within(skewed, keys, order_by, "n"), collect_rows(expected)
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_matches_window_function(skewed, count):
    row_number = F.row_number().over(Window.partitionBy("name").orderBy("place", "id"))
    expected = skewed.withColumn("rank", row_number).where(F.col("rank") <= count)
    assert_rows(
        ordering.top_n_per_group(skewed, ["name"], ["place", "id"], count),
        collect_rows(expected),
    )


def test_running_minimum_matches_window_function(skewed):
    running_min = F.min("value").over(Window.partitionBy("name").orderBy("place", "id"))
    result = ordering.running_minimum(
        skewed, ["name"], ["place", "id"], "value", "least"
    )
    assert_rows(result, collect_rows(skewed.withColumn("least", running_min)))


def test_running_totals_match_window_function(skewed):
    running_total = F.sum("id").over(Window.partitionBy("name").orderBy("place", "id"))
    result = ordering.running_totals(
        skewed.withColumn("n", F.col("id")), ["name"], ["place", "id"], ["n"]
    )
    assert_rows(result, collect_rows(skewed.withColumn("n", running_total)))


@pytest.mark.parametrize(
    "limit", [SIDE_TABLE_BYTES.default, 64], ids=["roomy filter", "full filter"]
)
def test_deduplicate_by_key_matches_window_function(skewed, configure, limit):
    configure(SIDE_TABLE_BYTES.key, limit)
    df = skewed.withColumn("name", F.expr("IF(id < 1000, name, string(id))"))
    expected = ordering.first_per_group(df, ["name"], ["place", "id"])
    assert_rows(deduplicate_by_key(df, "name", ["place", "id"]), collect_rows(expected))


@pytest.mark.parametrize(
    "limit", [SIDE_TABLE_BYTES.default, 0], ids=["fetched", "written"]
)
def test_side_table_is_computed_once(spark, configure, limit):
    configure(SIDE_TABLE_BYTES.key, limit)
    row_counter = spark.sparkContext.accumulator(0)
    df = spark.range(2000).mapInArrow(
        lambda batches: (row_counter.add(len(b)) or b for b in batches), "id bigint"
    )
    assert (
        sum(map(len, SideTable.of(df, 4096).batches(100))) == row_counter.value == 2000
    )


def test_auc_over_many_ranges_matches_pairwise_auc(skewed, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    scored_df = skewed.selectExpr(
        "name AS class1",
        "(place - 200) * IF(id % 2 = 0, 1D, -1D) AS score",
        "id % 70 < place / 20 AND name != '3' AS positive",
        "id % 4 = 0 AS correct",
    )
    expected = []
    for label, group in scored_df.toPandas().groupby("class1"):
        positives = group.score[group.positive].to_numpy()
        negatives = group.score[~group.positive].to_numpy()
        auc = (
            (np.sign(positives[:, None] - negatives).mean() + 1) / 2
            if len(positives) and len(negatives)
            else None
        )
        expected.append(
            (label, len(positives), len(negatives), group.correct.sum(), auc)
        )
    assert_rows(metrics.ranking_metrics(scored_df), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit", [LOOKUP_BYTES.default, 0], ids=["broadcast", "salted"]
)
def test_join_lookup_table_matches_regular_join(spark, skewed, configure, how, limit):
    configure(LOOKUP_BYTES.key, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], "name string, n int"
    )
    assert_rows(
        join_lookup_table(skewed, lookup_df, "name", how),
        collect_rows(skewed.join(lookup_df, "name", how)),
    )


@pytest.mark.parametrize(("limit", "in_files"), [(10_000, True), (10_000_000, False)])
def test_side_table_spills_to_files_only_above_size_limit(
    skewed, configure, limit, in_files
):
    configure(SIDE_TABLE_BYTES.key, limit)
    table = SideTable.of(skewed.sort(F.desc("id")))
    assert (table.rows is None) == (len(table.files) > 1) == in_files
    assert [n for batch in table.batches(100) for n in batch["id"].to_pylist()] == [
        *range(3000)
    ][::-1]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (evaluation.evaluate_models, evaluation_sql.EVALUATE_MODELS),
        (evaluation.class_metrics, evaluation_sql.CLASS_METRICS),
        (prediction.predict_svm, prediction_sql.PREDICT_SVM),
        (prediction.vote_class, prediction_sql.VOTE_CLASS),
    ],
    ids=["evaluate", "rank", "predict", "vote"],
)
def test_query_matches_sql_when_models_are_streamed_from_files(
    spark, awkward, configure, monkeypatch, query, sql
):
    configure(SIDE_TABLE_BYTES.key, 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 101)
    monkeypatch.setattr(scoring, "MODELS_PER_PRODUCT", 16)
    monkeypatch.setattr(multiclass, "MODELS_PER_PRODUCT", 2)
    assert_matches_sql(query(spark, awkward), sql, awkward)


def test_task_label_indices_match_string_indexer(spark, awkward):
    examples = tasks.build_task_examples(Dataset(spark, awkward).split_items())
    for task_key in ("Abel_vs._All", "barn owl_vs._All", "Abel_vs._k_unit"):
        task_df = examples.where(F.col("task_key") == task_key)
        indexer = StringIndexer(inputCol="task_label", outputCol="index")
        rows = (
            indexer.fit(task_df.where("split = 'train'")).transform(task_df).collect()
        )
        assert rows and all(row.label_index == row["index"] for row in rows)
        assert all(len(row.features) == 128 for row in rows)


def test_transforms_handle_constant_features(spark):
    train_df = spark.createDataFrame(
        [([0.1, 3.0],), ([0.1, 5.0],)] * 3, "features array<double>"
    )
    test_df = spark.createDataFrame([([9.0, 6.0],)], "features array<double>")
    scaled = Standardizer.fit(train_df, 2).apply(test_df).first().features
    assert scaled == pytest.approx([0, 2, 1])
    assert PcaProjection.fit(train_df, 2, components=1).kept_variance == pytest.approx(
        1
    )
    assert (
        PcaProjection.fit(
            train_df.where("features[1] = 3"), 2, components=1
        ).kept_variance
        is None
    )
