"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.cotraining import score_quality
from pelage.llm.frames import exclude_ids
from pelage.llm.jaccard_join import drop_near_duplicates
from pelage.llm.language_id import (
    fit_language_models,
    fit_language_baselines,
    filter_languages,
)
from pelage.llm.queries import MIXER, pack_documents, read_corpus_table
from pelage.runtime import new_shared_path, repartition_if_needed
from pelage.sources.stored import StoredTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including those with null or blank text."""
    scores = score_quality(
        repartition_if_needed(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return exclude_ids(docs, scores.where(~F.col("kept")))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language is more likely than all others combined.

    Also drop documents whose bits per byte far exceed the held-out baseline for their predicted language.
    Models are trained on documents with a language label. If there are none, the input is returned unchanged.
    """
    repartitioned = repartition_if_needed(docs)
    models = fit_language_models(repartitioned)
    return (
        filter_languages(
            repartitioned,
            models,
            min_score=0.5,
            yardsticks=fit_language_baselines(repartitioned),
        )
        if models.trees
        else docs
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(
        repartition_if_needed(docs), shingle_words=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to 3x) so each source reaches its target share of words."""
    return MIXER.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids. ``copy`` distinguishes repeated documents."""
    return pack_documents(repartition_if_needed(docs))


STAGES = [
    ("quality", filter_by_quality),
    ("language", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a Parquet table at ``<output>/<stage name>``.

    All tables from one run share a version. With ``resume``, the latest run in ``output`` continues after its
    last completed stage. Resuming is only correct if the input has not changed since that run.
    """
    output = output or new_shared_path(spark, "corpus")
    tables = [StoredTable(spark, f"{output}/{name}") for name, _ in STAGES]
    latest_version = max({table.version() for table in tables} - {None}, default=-1)
    version = latest_version if resume and latest_version >= 0 else latest_version + 1

    docs = read_corpus_table(spark, sf_dir, "documents")
    for table, (_, stage) in zip(tables, STAGES):
        if table.version() != version:
            table.replace(stage(spark, docs, sf_dir), version)
        docs = table.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped run has finished",
    )
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("pelage corpus").getOrCreate(),
        options.tables,
        options.output,
        options.resume,
    )


if __name__ == "__main__":
    main()
