"""Evaluation metrics computed from predictions."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.arrays import group_indices_by_label
from pelage.operators.ordering import running_totals
from pelage.operators.sharing import join_lookup_table
from pelage.runtime import materialize, get_parallelism, ship_package

_BINS_PER_DOUBLING = 32
_SCORES_PER_TASK = 1_000_000


def confusion(predictions: DataFrame) -> DataFrame:
    """Return ``n_items`` per ``label`` and ``predicted_class``, and their ``share`` of the label's items."""
    counts = predictions.groupBy("label", "predicted_class").agg(
        F.count("*").alias("n_items")
    )
    label_total = F.sum("n_items").over(Window.partitionBy("label"))
    return counts.withColumn("share", F.col("n_items") / label_total)


def per_class_metrics(
    predictions: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for every class in ``label`` or ``predicted_class``.

    ``top_recall`` is the fraction of a label's items whose ``top`` classes include that label. If
    there is no ``top`` column, it falls back to ``predicted_class``.
    """
    top_expr = "top" if "top" in predictions.columns else "array(predicted_class)"
    unpivoted = predictions.selectExpr(
        *group_columns,
        f"""stack(2, label, true, label = predicted_class, array_contains({top_expr}, label),
                     predicted_class, false, false, false) AS (label, is_actual, hit, top_hit)""",
    )
    counts = unpivoted.groupBy(*group_columns, "label").agg(
        F.expr("count_if(is_actual) AS n_items"),
        F.expr("count_if(NOT is_actual) AS n_predicted"),
        F.expr("count_if(hit) AS n_correct"),
        F.expr("count_if(top_hit) AS n_in_top"),
    )
    return counts.selectExpr(
        *group_columns,
        "label",
        "n_items",
        "n_predicted",
        "n_correct",
        "try_divide(n_correct, n_predicted) AS precision",
        "try_divide(n_correct, n_items) AS recall",
        "2 * n_correct / (n_items + n_predicted) AS f1",
        "try_divide(n_in_top, n_items) AS top_recall",
    )


def overall_metrics(predictions: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute ``n_items``, ``accuracy`` and the support-weighted F1 for each group."""
    return (
        per_class_metrics(predictions, group_columns)
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(n_items) AS n_items"),
            F.expr("sum(n_correct) / sum(n_items) AS accuracy"),
            F.expr("sum(f1 * n_items) / sum(n_items) AS weighted_f1"),
        )
    )


def ranking_metrics(scored: DataFrame) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``n_correct`` and the exact ``auc`` for each ``class1``.

    ``scored`` has a ``score`` and the flags ``positive`` and ``correct``. The AUC is the fraction of
    (positive, negative) pairs ranked correctly, with ties counting half. To avoid generating pairs or
    sorting a class in one task, equal scores are aggregated and each range partition is scanned
    separately. Each partition's positives are then counted against the negatives of all lower ranges.
    """
    ship_package(scored.sparkSession)
    score_counts = scored.groupBy("class1", "score").agg(
        F.expr("count_if(positive) AS n_positive"),
        F.expr("count_if(NOT positive) AS n_negative"),
        F.expr("count_if(correct) AS n_correct"),
    )
    # Sorting all classes together, on the score alone, lets Spark use its radix sort.
    partial_stats = (
        score_counts.repartitionByRange("score")
        .sortWithinPartitions("score")
        .mapInArrow(
            _compute_partial_auc_stats, f"{score_counts.schema.toDDL()}, wins double"
        )
    )
    preceding_window = (
        Window.partitionBy("class1")
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_stats.withColumn(
            "negatives_below",
            F.coalesce(F.sum("n_negative").over(preceding_window), F.lit(0)),
        )
        .groupBy("class1")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_positive", "n_negative", "n_correct")
            ),
            F.expr("sum(wins + double(n_positive) * negatives_below) AS wins"),
        )
        .withColumn("auc", F.expr("try_divide(wins, double(n_positive) * n_negative)"))
        .drop("wins")
    )


def find_best_thresholds(scored: DataFrame) -> DataFrame:
    """Return, per ``class1``, the score ``threshold`` that maximizes F1 for ``positive``, and its ``train_f1``.

    Candidates are all midpoints between adjacent distinct scores, and ties go to the highest threshold.
    The first pass builds a histogram to prune bins that cannot contain the optimum. The second scans the
    remaining scores in range partitions of bounded size. ``scored`` must yield the same scores in both passes.
    """
    count_exprs = F.expr("count_if(positive) AS hits"), F.expr("count(*) AS accepted")
    binned = scored.select(
        "class1", "score", "positive", _score_bin(F.col("score")).alias("bin")
    )
    bins = materialize(
        _flag_candidate_bins(
            binned.groupBy("class1", "bin").agg(
                F.max("score").alias("score"), *count_exprs
            )
        )
    )
    candidate_bins = bins.where("contends")
    n_scores = candidate_bins.select(F.sum("accepted")).first()[0] or 0
    n_tasks = max(
        math.ceil(n_scores / _SCORES_PER_TASK), get_parallelism(scored.sparkSession)
    )
    # Salt the first aggregation to handle skew, because one score may make up much of the data.
    salt = F.pmod(F.spark_partition_id(), F.lit(n_tasks)).alias("part")
    candidate_counts = (
        join_lookup_table(
            binned, candidate_bins.select("class1", "bin"), ["class1", "bin"]
        )
        .select("class1", "score", "positive", salt)
        .repartition(n_tasks, "class1", "score", "part")
        .groupBy("class1", "score", "part")
        .agg(*count_exprs)
        .repartition(n_tasks, "class1", "score")
        .groupBy("class1", "score")
        .agg(F.sum("hits").alias("hits"), F.sum("accepted").alias("accepted"))
    )
    score_counts = materialize(
        candidate_counts.unionByName(
            bins.where("NOT contends").select(candidate_counts.columns)
        )
    )
    class_totals = score_counts.groupBy("class1").agg(
        F.sum("hits").alias("n_positive"), F.sum("accepted").alias("n_items")
    )
    cumulative_counts = running_totals(
        score_counts, ["class1"], [F.desc("score")], ["hits", "accepted"], n_tasks
    )
    best = (
        join_lookup_table(cumulative_counts, class_totals, "class1")
        .where("n_positive > 0 AND accepted < n_items")
        .groupBy("class1")
        .agg(
            F.expr(
                "max(struct(2 * hits / (accepted + n_positive) AS f1, score)) AS best"
            )
        )
    )
    return (
        join_lookup_table(score_counts, best, "class1")
        .where("score < best.score")
        .groupBy("class1")
        .agg(
            F.expr("(max(score) + max(best.score)) / 2 AS threshold"),
            F.expr("max(best.f1) AS train_f1"),
        )
    )


def _score_bin(score: Column) -> Column:
    """Return a bin index that is non-decreasing in the score. Bins are logarithmic to suit scores of any scale."""
    # No double lies between 0 and 2 ** -1075.
    magnitude_bin = F.rint((F.log2(F.abs(score)) + 1075) * _BINS_PER_DOUBLING)
    return F.signum(score) * F.coalesce(magnitude_bin, F.lit(0.0))


def _flag_candidate_bins(bins: DataFrame) -> DataFrame:
    """Add ``contends``: whether a threshold inside the bin could match the best F1 at any bin boundary.

    The upper bound assumes that the threshold accepts all of the bin's positives and none of its negatives.
    """
    class_window = Window.partitionBy("class1")
    cumulative_window = class_window.orderBy(F.desc("bin")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    n_positive = F.sum("hits").over(class_window)
    n_items = F.sum("accepted").over(class_window)
    true_positives = F.sum("hits").over(cumulative_window)
    predicted_positives = F.sum("accepted").over(cumulative_window)
    f1_bounds = {
        "reached": F.when(
            predicted_positives < n_items,
            2 * true_positives / (predicted_positives + n_positive),
        ).otherwise(0.0),
        "at_best": F.try_divide(
            2 * true_positives,
            predicted_positives - F.col("accepted") + F.col("hits") + n_positive,
        ),
    }
    is_candidate = (F.col("at_best") > 0) & (
        F.col("at_best") >= F.max("reached").over(class_window)
    )
    return bins.withColumns(f1_bounds).select(
        *bins.columns, F.coalesce(is_candidate, F.lit(False)).alias("contends")
    )


def _compute_partial_auc_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a sorted partition to one row per class: minimum score, counts, and concordant pairs within it."""
    count_columns = ("n_positive", "n_negative", "n_correct")
    stats_by_class: dict[str, dict] = {}
    for batch in batches:
        for label, row_indices in group_indices_by_label(batch["class1"]):
            initial = {"class1": label, "score": batch["score"][row_indices[0]].as_py()}
            stats = stats_by_class.setdefault(
                label, initial | dict.fromkeys(count_columns, 0) | {"wins": 0.0}
            )
            score_counts = {
                column: batch[column].to_numpy()[row_indices]
                for column in count_columns
            }
            negatives_below = (
                stats["n_negative"]
                + np.cumsum(score_counts["n_negative"])
                - score_counts["n_negative"] / 2
            )
            stats["wins"] += float(score_counts["n_positive"] @ negatives_below)
            for column in count_columns:
                stats[column] += int(score_counts[column].sum())
    if stats_by_class:
        yield pa.RecordBatch.from_pylist(list(stats_by_class.values()))
