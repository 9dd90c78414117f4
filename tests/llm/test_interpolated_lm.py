from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pelage.llm import frames, interpolated_lm, queries
from pelage.llm.interpolated_lm import fit_mixture_weights, score_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sorted_rows,
    tokenize_words,
)

START, END = " start", " end"


def corpus() -> list[tuple[int, str | None]]:
    rng = random.Random(0)
    phrases = [generate_text(seed, 4) for seed in range(40)]
    texts = [
        f"{' '.join(rng.choices(phrases, k=12))} {generate_text(seed, 9)}"
        for seed in range(100, 190)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "la " * 3000]))
    return [*rows, rows[1]]


def events(text: str | None, order: int) -> list[list[tuple]]:
    """Return, for each token, the n-grams of length 1 to ``order`` that end at that token."""
    tokens = [*[START] * order, *tokenize_words(text), END]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order + 1, len(tokens) + 1)
    ]


def count(texts: list[str | None], order: int) -> Counter:
    ngrams = [
        ngram for text in texts for event in events(text, order) for ngram in event
    ]
    return Counter([*ngrams, *((*ngram[:-1], None) for ngram in ngrams)])


def reference_estimates(
    event: list[tuple], counts: Counter, vocab_size: int
) -> tuple[int, list[float]]:
    bucket, probs = 0, [1 / (vocab_size + 1)]
    for ngram in event:
        if context_count := counts[(*ngram[:-1], None)]:
            bucket = 64 * len(ngram) + context_count.bit_length() - 1
            probs = [*probs, counts[ngram] / context_count]
    return bucket, probs


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 1 << 20), (3, 9000), (4, 1 << 20)]
)
def test_scores_and_weights_match_reference_model(
    spark, monkeypatch, order, block_bytes
):
    captured_weights = []
    original_learn = interpolated_lm._learn_weights
    monkeypatch.setattr(
        interpolated_lm,
        "_learn_weights",
        lambda *args: captured_weights.append(original_learn(*args))
        or captured_weights[0],
    )
    actual = score_texts(
        documents(spark, corpus()),
        F.col("doc_id") % 5 != 0,
        order,
        block_bytes=block_bytes,
    ).collect()

    texts_by_id = dict(corpus())
    training_texts = [text for doc_id, text in corpus() if doc_id % 5]
    counts = count(training_texts, order)
    n_tokens = counts[(None,)]
    vocab_size = sum(len(ngram) == 1 for ngram in counts) - 1
    assert len(actual) == len(corpus())
    for row in actual:
        doc_events = events(texts_by_id[row.doc_id], order)
        unigram_counts = [counts[event[0]] for event in doc_events]
        assert row[1:5] == (
            row.doc_id % 5 == 0,
            len(doc_events),
            np.count_nonzero(unigram_counts),
            n_tokens,
        )
        base_score = sum(
            math.log10((n + 0.1) / (n_tokens + 0.1 * (vocab_size + 1)))
            for n in unigram_counts
        )
        estimates = (
            reference_estimates(event, counts, vocab_size) for event in doc_events
        )
        score = sum(
            math.log10(captured_weights[0][bucket, : len(probs)] @ probs)
            for bucket, probs in estimates
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )

    held_out_probs = defaultdict(list)
    for text in training_texts:
        leave_one_out_counts = counts - count([text], order)
        for bucket, probs in (
            reference_estimates(event, leave_one_out_counts, vocab_size)
            for event in events(text, order)
        ):
            held_out_probs[bucket].append(probs)
    log_likelihood = best_log_likelihood = 0
    for bucket, rows in held_out_probs.items():
        probs = np.array(rows)
        log_likelihood += np.log(
            probs @ captured_weights[0][bucket, : probs.shape[1]]
        ).sum()
        best_log_likelihood += np.log(
            probs @ fit_mixture_weights(probs, np.ones(len(probs)))
        ).sum()
    assert log_likelihood == pytest.approx(
        best_log_likelihood, rel=1e-3
    ) and np.allclose(captured_weights[0].sum(axis=1), 1)


def test_scores_are_unchanged_with_many_blocks_per_task(spark, monkeypatch):
    def compute_scores(block_bytes):
        return sorted_rows(
            score_texts(
                documents(spark, corpus()),
                F.col("doc_id") % 5 != 0,
                block_bytes=block_bytes,
            )
        )

    large_block_scores = compute_scores(1 << 20)
    monkeypatch.setattr(frames, "_TASKS_PER_CORE", 1)
    assert compute_scores(3000) == large_block_scores


def test_expectation_maximisation_recovers_known_mixture():
    components = np.array([[0.7, 0.1, 0.1], [0.2, 0.8, 0.1], [0.1, 0.1, 0.8]])
    weights = fit_mixture_weights(components, 1e6 * components @ [0.2, 0.5, 0.3])
    assert weights == pytest.approx([0.2, 0.5, 0.3], abs=1e-3)


def test_text_exceeding_block_size_is_scored_without_truncation(spark):
    rows = [(1, generate_text(0, 200_000)), (2, generate_text(1, 50))]
    actual = (
        score_texts(documents(spark, rows), F.col("doc_id") == 1, block_bytes=300_000)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in actual] == [200_001, 51] and all(
        -math.inf < row.score < 0 for row in actual
    )


def test_empty_training_set(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
    scores_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), F.col("lang") == "north"
    )
    assert sorted_rows(scores_df) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    actual = queries.language_model_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
        for row in actual
    )
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )
