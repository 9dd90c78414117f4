"""Test that approximate results stay within their error bounds and JSON output round-trips exactly."""

from __future__ import annotations

import json
import math

from pelage.plans import evaluation, ingest
from pelage.plans.sql.evaluation import EVALUATE_MODELS, WRITE_BEST_REPORT
from tests.support import plain
from tests.support.compare import collect_rows, run_sql


def test_margin_quantiles_are_observed_scores_within_rank_tolerance(spark, tables):
    dataset = plain.load_table_dataset(tables)
    scores_by_group = {
        (label, side): dataset.vectors[row_mask] @ weights
        for label, weights in plain.get_saved_class_weights(tables).items()
        for side, row_mask in (
            ("own", dataset.labels == label),
            ("rest", dataset.labels != label),
        )
        if row_mask.any()
    }
    result = evaluation.margin_quantiles(spark, tables).collect()
    assert sorted((row.class1, row.side) for row in result) == sorted(scores_by_group)
    for label, side, n_items, *quantiles in result:
        scores = scores_by_group[label, side]
        rank_tolerance = 0.01 * n_items + 1
        assert n_items == len(scores) and quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = (scores < value - 1e-9).sum() + 1
            max_rank = (scores <= value + 1e-9).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * n_items
                <= max_rank + rank_tolerance
            )


def test_sampled_accuracy_is_within_error_bound(spark, tables):
    exact = {row[0]: row for row in collect_rows(run_sql(EVALUATE_MODELS, tables))}
    result = evaluation.sampled_accuracy(spark, tables).collect()
    sample_sizes = {}
    assert sorted(row.model_id for row in result) == sorted(exact)
    for model_id, n_items, n_sampled, estimate, error_bound in result:
        _, task_key, expected_n_items, _, accuracy, _ = exact[model_id]
        assert n_items == expected_n_items
        assert n_sampled == sample_sizes.setdefault(task_key, n_sampled)
        assert abs(n_sampled - n_items / 10) <= 2 * math.sqrt(n_items) + 3
        if n_sampled:
            assert abs(estimate - accuracy) <= error_bound == 3 / math.sqrt(n_sampled)
        else:
            assert estimate is None and error_bound is None


def test_full_sample_returns_exact_accuracy(spark, awkward):
    result = evaluation.sampled_accuracy(spark, awkward, percent=100).collect()
    exact = {
        row[0]: (row[2], row[4])
        for row in collect_rows(run_sql(EVALUATE_MODELS, awkward))
    }
    assert {
        row.model_id: (row.n_sampled, row.accuracy_estimate) for row in result
    } == exact


def test_feature_json_round_trips_exactly(spark, tables):
    rows = plain.read(tables, "feature_vectors")
    expected = {
        row["item_id"]: row["features"]
        for row in rows
        if plain.is_valid_vector(row["features"])
    }
    files = ingest.feature_json(spark, tables).collect()
    assert {path: json.loads(content) for path, content in files} == expected


def test_report_entries_round_trip_exactly(spark, tables):
    fields = ("Accuracy", "numIter", "stepSize", "regParam")
    best_results = collect_rows(run_sql(WRITE_BEST_REPORT, tables))
    entries = evaluation.report_entries(spark, tables).collect()
    expected = {key: dict(zip(fields, values)) for key, *values in best_results}
    assert {key: json.loads(entry) for key, entry in entries} == expected
