from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from pelage.llm.queries import read_corpus_table
from pelage.sources.stored import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    table,
)


def write_tables(spark, data_dir, doc_rows, label_rows) -> str:
    documents(spark, doc_rows).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, label_rows, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(n, 150, languages[n % 3]), languages[n % 3], "ab"[n % 5 == 0])
        for n in range(90)
    ]
    # The spam and numeric-only documents are synthetic test data.
    spam_rows = [
        (n, generate_text(n, 150).upper().replace(" ", "!!! "), "north", "a")
        for n in range(100, 130)
    ]
    numeric_rows = [
        (n, " ".join(str(n * k) for k in range(150)), None, "a")
        for n in range(200, 206)
    ]
    duplicate_rows = [
        (300, *clean_rows[0][1:]),
        (301, clean_rows[1][1] + " more", *clean_rows[1][2:]),
        clean_rows[2],
    ]
    blank_rows = list(enumerate(EDGE_CASE_TEXTS[:3], 400))
    label_rows = [(row[0], 1) for row in clean_rows[:45] + numeric_rows] + [
        (row[0], 0) for row in spam_rows[:15]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + spam_rows + numeric_rows + duplicate_rows + blank_rows,
        label_rows,
    )

    chunks_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    stage_outputs = {
        name: read_table(spark, str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        df.dtypes == read_corpus_table(spark, data_dir, "documents").dtypes
        for df in stage_outputs.values()
    )
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }
    assert id_counts["quality"] == Counter(
        row[0] for row in clean_rows + numeric_rows + duplicate_rows
    )
    assert id_counts["language"] == Counter(
        row[0] for row in clean_rows + duplicate_rows
    )
    assert id_counts["near_duplicates"] == Counter(row[0] for row in clean_rows)
    assert all(id_counts["mixing"][n] == 3 for n in range(0, 90, 5))
    assert (
        id_counts["mixing"].keys() < id_counts["near_duplicates"].keys()
        and id_counts["mixing"].total() == 90
    )
    assert (
        Counter(chunk.doc_id for chunk in chunks_df.where("start = 0").collect())
        == id_counts["mixing"]
    )


def test_filter_drops_unknown_language_in_known_script_and_keeps_clean_documents(spark):
    # The unknown language (a known one with every second word reversed) and the gibberish are synthetic.
    def generate_unknown_language_text(seed: int) -> str:
        return " ".join(
            word[::-1] if n % 2 else word
            for n, word in enumerate(generate_text(seed, 150).split())
        )

    gibberish = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=900))
    clean_rows = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["north", "south"] * 50)
    ]
    clean_rows += [
        (100, generate_text(100, 3), "north"),
        (101, generate_text(101, 150), None),
        (102, generate_text(102, 150, "east"), "east"),
    ]
    outlier_rows = [
        (200, generate_unknown_language_text(200), None),
        (201, generate_unknown_language_text(201), "north"),
        *[(202, gibberish, "south")] * 40,
    ]
    filtered_df = corpus_pipeline.filter_by_language(
        spark, documents(spark, clean_rows + outlier_rows), ""
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in clean_rows
    ]


def test_failed_run_resumes_without_reusing_stale_output(spark, tmp_path, monkeypatch):
    data_dir = write_tables(spark, tmp_path, [(1, "")], [])
    output_dir = str(tmp_path / "out")

    def make_append_stage(suffix):
        return lambda _spark, docs_df, _data_dir: docs_df.withColumn(
            "text", F.concat("text", F.lit(suffix))
        )

    def run_pipeline(suffixes, resume):
        stages = [
            (f"stage{i}", make_append_stage(suffix))
            for i, suffix in enumerate(suffixes)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return [
            row.text
            for row in corpus_pipeline.run(
                spark, data_dir, output_dir, resume
            ).collect()
        ]

    assert run_pipeline("abc", resume=True) == ["abc"]
    with pytest.raises(PySparkException, match="made up"):
        run_pipeline(
            ["A", F.raise_error("failure made up for the test"), "C"], resume=False
        )
    assert run_pipeline("xyz", resume=True) == ["Ayz"]
    assert run_pipeline("123", resume=True) == ["Ayz"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
