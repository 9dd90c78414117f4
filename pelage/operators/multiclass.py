"""Naming one class out of many, from linear scores or from pairwise votes.

Each rule is a column function: ``items.withColumn("best", rule("features"))``. A vector meets all
models inside its own task, so no (item, model) rows exist and nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.arrays import from_matrix, iter_row_slices, deterministic_dot, to_matrix
from pelage.operators.scoring import MODELS_PER_PRODUCT
from pelage.operators.sharing import SideTable

DecisionRule = Callable[[Column | str], Column]

_RANKING_SCHEMA = "struct<predicted_class: string, score: double, probability: double, top: array<string>>"
_VOTE_SCHEMA = "struct<predicted_class: string, votes: int, n_tied: int>"
_VECTORS_PER_SLICE = 1024


def highest_score_rule(
    classes: DataFrame,
    dimension: int,
    places: int = 1,
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DecisionRule:
    """Rank the classes by their linear score for the prepared vector, ties in byte order.

    ``classes`` has one row per ``class1``, with ``weights`` and optionally an ``intercept``. The
    result is a struct of the ``predicted_class``, its ``score``, its softmax ``probability`` and the
    ``top`` classes up to ``places``. Without classes its fields are null.
    """
    intercept = (
        "intercept" if "intercept" in classes.columns else F.lit(0.0).alias("intercept")
    )
    ordered = classes.select("class1", "weights", intercept).sort("class1")
    bank = SideTable.broadcast(ordered, dimension)
    if bank.value.is_empty:
        return lambda features: F.lit(None).cast(_RANKING_SCHEMA)

    def rank(features: pa.Array) -> pa.Array:
        vectors = prepare(to_matrix(features))
        top_scores = np.empty((len(vectors), 0))
        top_classes = np.empty((len(vectors), 0), np.intp)
        log_total = np.full(len(vectors), -np.inf)
        names = []
        for chunk in bank.value.batches(MODELS_PER_PRODUCT):
            scores = deterministic_dot(vectors, to_matrix(chunk["weights"]))
            scores += chunk["intercept"].to_numpy()
            log_total = np.logaddexp(log_total, _log_sum_exp(scores))
            numbers = np.broadcast_to(len(names) + np.arange(len(chunk)), scores.shape)
            names += chunk["class1"].to_pylist()
            # Earlier classes stand further left, so a stable sort breaks ties in byte order.
            scores = np.hstack([top_scores, scores])
            numbers = np.hstack([top_classes, numbers])
            order = np.argsort(-scores, axis=1, kind="stable")[:, :places]
            top_scores = np.take_along_axis(scores, order, axis=1)
            top_classes = np.take_along_axis(numbers, order, axis=1)
        top_names = np.array(names, object)[top_classes]
        return _to_struct_array(
            predicted_class=pa.array(top_names[:, 0], pa.string()),
            score=pa.array(top_scores[:, 0]),
            probability=pa.array(np.exp(top_scores[:, 0] - log_total)),
            top=from_matrix(top_names, pa.string()),
        )

    return _make_rule_udf(rank, _RANKING_SCHEMA)


def majority_vote_rule(voters: DataFrame, dimension: int) -> DecisionRule:
    """Let every pairwise model vote for the label that it predicts.

    The result is a struct of the ``predicted_class``, its ``votes``, and ``n_tied``, the classes with
    that many. Ties go to the first in byte order. Without voters its fields are null.
    """
    bank = SideTable.broadcast(voters.select("label0", "label1", "weights"), dimension)
    if bank.value.is_empty:
        return lambda features: F.lit(None).cast(_VOTE_SCHEMA)

    def elect(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        tally: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(len(vectors), np.int32)
        )
        for chunk in bank.value.batches(MODELS_PER_PRODUCT):
            ballots = to_matrix(chunk["weights"]) @ vectors.T > 0
            labels = chunk["label0"].to_pylist(), chunk["label1"].to_pylist()
            for label0, label1, for_label1 in zip(*labels, ballots):
                tally[label0] += ~for_label1
                tally[label1] += for_label1
        names = sorted(tally)
        votes = np.array([tally[name] for name in names])
        most = votes.max(axis=0)
        return _to_struct_array(
            predicted_class=pa.array(names).take(votes.argmax(axis=0)),
            votes=pa.array(most),
            n_tied=pa.array((votes == most).sum(axis=0, dtype=np.int32)),
        )

    return _make_rule_udf(elect, _VOTE_SCHEMA)


def classify(rows: DataFrame, rule: DecisionRule) -> DataFrame:
    """Add the fields of a rule's result as columns. A rule without models leaves no rows."""
    answered = rows.withColumn("_answer", rule("features")).where(
        F.col("_answer").isNotNull()
    )
    return answered.select(*rows.columns, "_answer.*")


def _make_rule_udf(decide: Callable[[pa.Array], pa.Array], result: str) -> DecisionRule:
    """Apply ``decide`` to slices of each batch, which bounds its matrices of vectors by models."""

    @F.arrow_udf(result)
    def rule(features: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decide(part) for part in iter_row_slices([features], _VECTORS_PER_SLICE)]
        )

    # Stops the optimizer from copying the call into each filter or column that uses its result.
    return rule.asNondeterministic()


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    highest = scores.max(axis=1)
    return highest + np.log(np.exp(scores - highest[:, None]).sum(axis=1))


def _to_struct_array(**fields: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
