from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pelage.llm import language_id, queries
from pelage.llm.language_id import (
    fit_language_models,
    identify_languages,
    filter_languages,
)
from pelage.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    sorted_rows,
)

TRAINING_ROWS = [
    *(
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 8)
    ),
    (100, None, "north"),
    (101, "", "south"),
    (102, "zzz qqq", None),
    (103, None, "silent"),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(data: bytes):
        padded = b"\xff" * order + data
        return (
            (byte, [padded[i + skip : i + order] for skip in range(order + 1)])
            for i, byte in enumerate(data)
        )

    tree = defaultdict(Counter)
    for example in training_texts:
        for byte, backoff_contexts in iter_contexts(example.encode()):
            for context in backoff_contexts:
                tree[context][byte] += 1

    bits = 0.0
    for byte, backoff_contexts in iter_contexts(text.encode()):
        excluded = set()
        for counts in filter(None, map(tree.get, backoff_contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return fit_language_models(documents(spark, TRAINING_ROWS))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(spark, order, monkeypatch):
    fitted_models = fit_language_models(documents(spark, TRAINING_ROWS), order)
    assert list(fitted_models.trees) == sorted(SYLLABLES)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(999, 60, lang) for lang in SYLLABLES),
        "",
    ]
    training_sets = [
        [text or "" for _, text, doc_lang in TRAINING_ROWS if doc_lang == lang]
        for lang in fitted_models.trees
    ]
    expected = [
        [
            reference_code_length(training_texts, text or "", order)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert np.allclose(
        fitted_models.code_lengths(pa.array(texts)), expected, rtol=1e-12
    )
    monkeypatch.setattr(language_id, "_WINDOW_BYTES", 13)
    assert np.allclose(
        fitted_models.code_lengths(pa.array(texts)), expected, rtol=1e-12
    )


def test_prediction_uses_full_text(spark, models):
    rows = [
        (
            1,
            f"{generate_text(1, 20_000, 'north')} {generate_text(2, 400_000, 'south')}",
        ),
        *[(2, generate_text(3, 6, "east"))] * 2,
    ]
    predictions_df = identify_languages(documents(spark, rows), models).where(
        "score > 0.99"
    )
    assert sorted_rows(predictions_df.select("doc_id", "lang_pred")) == [
        (1, "south"),
        (2, "east"),
        (2, "east"),
    ]


def test_texts_without_letters_are_undetermined(spark, models):
    texts = [*EDGE_CASE_TEXTS, "Ⅻ ²³ _", "漢", "𐐀"]
    for row in identify_languages(documents(spark, enumerate(texts)), models).collect():
        if any(map(str.isalpha, texts[row.doc_id] or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert tuple(row)[1:] == ("und", 0, None)


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = identify_languages(docs_df, fit_language_models(docs_df))
    assert sorted_rows(predictions_df.select("lang_pred", "score")) == [("a", 0.5)] * 2


def test_large_trees_are_not_truncated(spark):
    # The random text is synthetic test data.
    data = np.random.default_rng(0).integers(33, 127, 700_000, np.uint8).tobytes()
    padded = b"\xff" * 3 + data
    n_entries = sum(
        len({padded[i + skip : i + 4] for i in range(len(data))}) for skip in range(4)
    )
    fitted_models = fit_language_models(documents(spark, [(1, data.decode(), "noise")]))
    assert len(fitted_models.trees["noise"].keys) == n_entries > 1_000_000


def test_pruning_retains_frequent_contexts(spark, models):
    pruned_models = fit_language_models(
        documents(spark, TRAINING_ROWS), max_entries=400
    )
    sizes = [
        sum(len(tree.keys) for tree in model_set.trees.values())
        for model_set in (pruned_models, models)
    ]
    assert sizes[0] <= 400 < sizes[1]
    bits = pruned_models.code_lengths(
        pa.array([generate_text(999, 30, lang) for lang in sorted(SYLLABLES)])
    )
    assert np.isfinite(bits).all() and bits.argmin(axis=1).tolist() == [0, 1, 2]


def test_pruning_retains_low_resource_languages(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 50_000, "north"), "north"),
            (2, generate_text(2, 12, "east"), "east"),
        ],
    )
    assert list(fit_language_models(docs_df, max_entries=200).trees) == [
        "east",
        "north",
    ]
    with pytest.raises(ValueError, match="cannot even hold"):
        fit_language_models(docs_df, max_entries=5)


def test_filter_keeps_requested_languages_without_shuffle(spark, models):
    valid_rows = [
        (doc_id, generate_text(900 + doc_id, 30, lang))
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    invalid_texts = [None, "", "123 456 !!!", "誰も教えなかった文字で書かれた文"]
    docs_df = materialize(
        documents(spark, [*valid_rows, valid_rows[0], *enumerate(invalid_texts, 10)])
    )
    filtered_df = filter_languages(docs_df, models)
    assert sorted_rows(filtered_df) == sorted_rows(docs_df.where("doc_id < 10"))
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert sorted_rows(filter_languages(docs_df, models, ["south"])) == sorted_rows(
        docs_df.where("doc_id = 1")
    )


def test_empty_training_set(spark):
    empty_models = fit_language_models(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_models).count() == 0
    assert sorted_rows(
        identify_languages(documents(spark, [(1, "words")]), empty_models)
    ) == [(1, "und", 0, None)]
    assert filter_languages(documents(spark, [(1, "words")]), empty_models).count() == 0


def test_held_out_accuracy_on_sample_dataset(spark, sample):
    docs_df = queries.read_corpus_table(spark, sample, "documents").select(
        "doc_id", "lang"
    )
    actual = queries.document_languages(spark, sample).join(docs_df, "doc_id").collect()
    assert len(actual) == docs_df.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in actual if row.held_out]) >= 0.97
    )
