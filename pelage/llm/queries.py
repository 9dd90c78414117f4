"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm.cotraining import score_quality
from pelage.llm.cross_polytope import nearest_neighbours
from pelage.llm.hilbert_sharding import stored_size, write_shards
from pelage.llm.interpolated_lm import score_texts
from pelage.llm.jaccard_join import cluster_by_jaccard
from pelage.llm.language_id import fit_language_models, identify_languages
from pelage.llm.mixing import SourceMixer, repeating_weights
from pelage.llm.product_quantization import cluster_embeddings
from pelage.llm.retrieval_packing import pack_by_retrieval
from pelage.llm.warc import read_warc, write_warc
from pelage.runtime import new_shared_path, repartition_if_needed
from pelage.storage import escape_glob_path

TOKENIZER_FILE = "byte_bpe_50k.json"
MIXER = SourceMixer(repeating_weights([1, 2, 3]), budget=1.0, max_passes=3)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        escape_glob_path(f"{data_dir.rstrip('/')}/{table_name}.parquet")
    )


def fold(n_folds: int) -> Column:
    """Assign each document to a deterministic fold by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9 and flag one to keep per cluster."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back the record metadata."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        output_dir or new_shared_path(spark, "warc"),
    )
    return read_warc(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on two thirds of the corpus."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    held_out = fold(3) == 1
    predictions_df = identify_languages(
        docs, fit_language_models(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per segment. The default tokenizer is in ``$TOKENIZER_DIR``."""
    tokenizer_file = (
        tokenizer_file
        or f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"
    )
    segments_df = pack_by_retrieval(docs, tokenizer_file, window=1024, end_id=0)
    return segments_df.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "token_ids",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack related documents together and return the sequence and offset of each document segment."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    return pack_documents(docs, tokenizer_file).drop("token_ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labelled and unlabelled documents."""
    docs = repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))
    return score_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling through 1, 2, 3."""
    return MIXER.plan(read_corpus_table(spark, data_dir, "documents"))


def hilbert_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 24 equal-sized shards, clustered by source, language and length, and return the shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        docs,
        output_dir or new_shared_path(spark, "shards"),
        ["source", "lang", "n_chars"],
        24,
    )
    return sharded_df.select(
        "doc_id",
        stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        repartition_if_needed(read_corpus_table(spark, data_dir, "documents")),
        shingle_words=3,
        threshold=0.9,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_texts(
        repartition_if_needed(read_corpus_table(spark, data_dir, "documents")),
        fold(10) != 0,
        order=3,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    return nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"),
        F.col("vec_id") % 20 == 0,
        k=20,
    )
