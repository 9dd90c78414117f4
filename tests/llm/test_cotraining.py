from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pelage.llm import cotraining, queries
from pelage.llm.cotraining import score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def is_high_quality(number: int) -> bool:
    return number % 4 != 0


def page(number: int) -> tuple:
    # The spam is synthetic test data.
    text = generate_text(number, 40 + number % 90)
    if is_high_quality(number):
        return number, text, "north", f"journal{number % 3}"
    spam_variants = [
        text.upper().replace(" ", "!!! "),
        text.replace(" ", " $$$ "),
        f"{text.split()[0]} " * 80,
    ]
    return number, spam_variants[number % 3], None, f"farm{number % 5}"


def test_classifies_documents_from_seed_labels_and_pseudo_labels(spark, monkeypatch):
    learn_calls = []
    original_learn = cotraining._ViewTrainingSet.learn
    monkeypatch.setattr(
        cotraining._ViewTrainingSet,
        "learn",
        lambda self, rows: (
            learn_calls.append((self.view, rows)),
            original_learn(self, rows),
        ),
    )
    labels_df = table(
        spark,
        [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(40)],
        LABEL_SCHEMA,
    )
    actual = score_quality(
        documents(spark, map(page, range(600))), labels_df, growth=0.5
    ).collect()
    assert len(actual) == 600 and all(
        row.kept == is_high_quality(row.doc_id) for row in actual
    )
    for view in ("content_score", "metadata_score"):
        assert (
            np.mean(
                [(row[view] > 0.5) == is_high_quality(row.doc_id) for row in actual]
            )
            > 0.95
        )

    for view in ("content", "metadata"):
        pseudo_labels = [
            row
            for student_view, rows in learn_calls
            if student_view == view
            for row in rows.to_pylist()
        ]
        assert len({row["id"] for row in pseudo_labels}) == len(pseudo_labels) == 3 * 20
        assert all(
            row["id"] >= 40
            and row["teacher"] != view
            and row["label"] == is_high_quality(row["id"])
            for row in pseudo_labels
        )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rows = [
        *map(page, range(60)),
        page(5),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, generate_text(0, 500_000), "north", "journal1"),
    ]
    label_rows = [
        *((doc_id, int(is_high_quality(doc_id))) for doc_id in range(40)),
        (1, 0),
        (2, None),
        (100, 1),
        (999, 0),
    ]
    labels_df = table(spark, label_rows, LABEL_SCHEMA)
    actual = sorted_rows(score_quality(documents(spark, rows, 2), labels_df))
    assert actual == sorted_rows(score_quality(documents(spark, rows, 5), labels_df))
    scores = {row[0]: row[1] for row in actual}
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] for doc_id in (100, 101, 102)] == [0, 0, 0] and scores[
        200
    ] > 0.5


@pytest.mark.parametrize(
    ("verdicts", "kept"), [([], True), ([(1, 1), (2, 1)], True), ([(1, 0)], False)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, verdicts, kept):
    scores_df = score_quality(
        documents(spark, map(page, range(8))), table(spark, verdicts, LABEL_SCHEMA)
    )
    assert sorted_rows(scores_df.select("kept")) == [(kept,)] * 8


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            documents(spark, []), table(spark, [(1, 1)], LABEL_SCHEMA)
        ).count()
        == 0
    )


def test_held_out_accuracy_on_sample_dataset(spark, sample):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample, name)
        for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_labelled=150
    )
    held_out_df = scores_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    is_correct = (F.col("kept").cast("int") == F.col("quality")).cast("int")
    assert all(
        row[1] >= 0.9
        for row in held_out_df.groupBy("quality").agg(F.avg(is_correct)).collect()
    )
    assert queries.document_quality(spark, sample).count() == docs_df.count()
