from __future__ import annotations

import random
from fractions import Fraction

import pytest

from pelage.llm import jaccard_join, queries, sql
from pelage.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    generate_text,
    sorted_rows,
    run_duckdb_query,
    tokenize_words,
)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit}"
        ] * rng.randint(0, 2)
    return " ".join(words)


def corpus() -> list[tuple[int, str | None]]:
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two", "ha " * 500, "ha " * 7]
    for seed, n_words in enumerate([12, 30, 60, 100, 250, 900]):
        original = generate_text(seed, n_words)
        texts += [
            original,
            original.upper(),
            *(
                apply_random_edits(original, n, n * n_words // 400 + 1)
                for n in range(20)
            ),
        ]
    words = generate_text(50, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [" ".join(words[:length]) for length in range(1, 60)]
    texts += [
        f"{generate_text(60, 70)} {generate_text(seed, seed - 97)}"
        for seed in range(100, 130)
    ]
    texts += [
        generate_text(70, 40_000),
        apply_random_edits(generate_text(70, 40_000), 1, 50),
    ]
    rows = list(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[30], rows[0]]


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    tokenized = [tokenize_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]

    def is_similar(i: int, j: int) -> bool:
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        return n_shared > 0 and n_shared >= Fraction(str(threshold)) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        )

    components = brute_force_components([row[0] for row in rows], is_similar)
    return sorted(
        (
            (row[0], len(shingles), component_id, degree)
            for row, shingles, (degree, component_id) in zip(
                rows, shingle_sets, components
            )
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [(3, 0.9, 1 << 23), (5, 0.8, 16_000), (1, 0.5, 1 << 23), (2, 1.0, 1 << 23)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, block_bytes
):
    monkeypatch.setattr(jaccard_join, "_SETS_PER_POOL", 8)
    clusters_df = cluster_by_jaccard(
        documents(spark, corpus()), width, threshold, block_bytes=block_bytes
    )
    assert sorted_rows(clusters_df) == brute_force_jaccard_join(
        corpus(), width, threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:11])), (3, " ".join(words[:10]))]
    assert sorted_rows(cluster_by_jaccard(documents(spark, rows), 3, 0.9)) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    ]


def test_large_near_duplicate_cluster_preserves_links_across_tiles(spark):
    rows = [(doc_id, f"{generate_text(0, 200)} tail{doc_id}") for doc_id in range(600)]
    clusters_df = cluster_by_jaccard(documents(spark, rows), block_bytes=60_000)
    assert sorted_rows(clusters_df.groupBy("component_id", "n_links").count()) == [
        (0, 599, 600)
    ]


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(0, 300)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 0, 1)),
        (3, apply_random_edits(text, 0, 1)),
        (8, generate_text(1, 300)),
        (9, None),
        (10, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df) == sorted_rows(
        docs_df.where("doc_id != 5").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample):
    assert sorted_rows(queries.text_duplicates(spark, sample)) == run_duckdb_query(
        sample, "documents", sql.TEXT_DUPLICATES_SQL
    )
