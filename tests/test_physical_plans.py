"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pelage.plans import catalog, evaluation, ingest, prediction, preparation
from pelage.plans.dataset import Dataset


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count(node_name: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_file_listing_prunes_content_column(spark, awkward, plan_of):
    assert "content" not in plan_of(catalog.list_feature_files(spark, awkward))


def test_coverage_reuses_partitioning_and_does_not_shuffle_content(
    spark, awkward, plan_of
):
    plan = plan_of(catalog.extraction_coverage(spark, awkward))
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert len(exchange_inputs) == 3 and not any(
        "content" in columns for columns in exchange_inputs
    )


def test_overwritten_files_are_dropped_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(Dataset(spark, awkward).photos())
    assert "StringEndsWith(path,.jpg)" in plan and "row_number(), 1, Partial" in plan


def count_shuffled_rows(plan, column: str) -> int:
    """Count the shuffle records written by an executed plan's exchanges that include ``column``."""
    node_name = plan.nodeName()
    children = plan.children()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        return count_shuffled_rows(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan(),
            column,
        )
    child_total = sum(
        count_shuffled_rows(children.apply(index), column)
        for index in range(children.size())
    )
    if node_name == "Exchange" and column in plan.schema().fieldNames():
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()
    return child_total


def test_content_is_shuffled_only_for_duplicate_paths(spark, tmp_path):
    spark.range(0, 1000, 1, 8).selectExpr(
        "id AS write_id",
        "concat(id % 990, '.jpg') AS path",
        "timestamp(id) AS modified_at",
        "binary('x') AS content",
    ).write.parquet(str(tmp_path / "image_files.parquet"))
    photos = Dataset(spark, str(tmp_path)).photos()
    assert len(photos.collect()) == 990
    assert (
        count_shuffled_rows(photos._jdf.queryExecution().executedPlan(), "content")
        == 20
    )


@pytest.mark.parametrize(
    "query", [evaluation.sampled_accuracy, prediction.prediction_outcomes]
)
def test_counts_use_single_scan_and_shuffle_at_most_one_row_per_model(
    spark, awkward, plan_of, query
):
    result = query(spark, awkward)
    assert plan_of(result).count("feature_vectors.parquet") == 1
    result.collect()
    n_models = Dataset(spark, awkward).models().count()
    assert (
        0
        < count_shuffled_rows(result._jdf.queryExecution().executedPlan(), "sum")
        <= n_models
    )


def test_feature_table_does_not_rescan_source(spark, awkward, plan_of):
    assert "feature_vectors.parquet" not in plan_of(
        ingest.feature_table(spark, awkward)
    )


def test_single_task_selection_uses_predicate_pushdown_without_join(
    spark, awkward, plan_of
):
    ovo_plan = plan_of(
        preparation.filter_class_pair(spark, awkward, pair=("Abel", "k_unit"))
    )
    ova_plan = plan_of(preparation.relabel_one_vs_all(spark, awkward, class1="Abel"))
    assert "In(label, [Abel,k_unit])" in ovo_plan and "Join" not in ovo_plan + ova_plan


def test_worst_mistakes_applies_partial_limit_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(evaluation.worst_mistakes(spark, awkward))
    assert "row_number(), 10, Partial" in plan and count("ArrowEvalPython", plan) == 1


@pytest.mark.parametrize(
    "query",
    [
        prediction.predict_svm,
        prediction.vote_class,
        preparation.labeled_points,
        evaluation.error_count_by_item,
    ],
)
def test_items_join_models_and_tasks_without_shuffle(spark, awkward, plan_of, query):
    plan = plan_of(query(spark, awkward))
    assert count("Exchange", plan) == 0 and "extracted_at" not in plan
