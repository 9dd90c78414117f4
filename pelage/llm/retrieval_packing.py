"""Pack related documents into the same training sequence using BM25 retrieval.

Term statistics are computed over the whole corpus. Documents are sorted so that those sharing high-weight
terms are close together, then range-partitioned into equal-sized shards, each with its own inverted index.
The first document in a context window is the seed: it is used to query the index for the most similar
unpacked documents, which fill the window in descending score order. A document that overflows continues
in the next window and becomes its seed, so only the last window of a shard needs padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pelage.llm.batches import (
    Batches,
    lengths_to_offsets,
    row_sizes,
    to_binary_array,
    rebatch_by_text_size,
)
from pelage.llm.bm25 import TOPIC_BITS, CorpusStatistics, InvertedIndex
from pelage.llm.frames import id_and_text_columns, map_batches, estimate_task_count
from pelage.llm.runs import MAX_KEY_RANGES, KeyRanges
from pelage.llm.tokens import Encoder
from pelage.llm.words import HashedWords
from pelage.settings import MB
from pelage.storage import Location

_PIECE_SCHEMA = "id long, copy int, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
_TIE_BITS = 63 - TOPIC_BITS


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = 8 * MB,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the results into sequences of ``window`` tokens.

    Returns one row per document piece: the document's id and ``doc_tokens``, the piece's ``start`` and
    ``length`` within the document, its ``sequence_id`` and ``offset`` within that sequence, and ``token_ids``
    as little-endian 32-bit integers. Within a shard, candidates are ranked by BM25 using all of the seed's
    terms as the query.

    Null text is treated as empty and produces only ``end_id``. Duplicate rows are all packed, with a
    zero-based ``copy`` index, and share a window only when no other documents remain. Identical texts with
    different ids are each other's nearest neighbours, so deduplicate those first. Score ties are broken by
    the smaller id, and the result is independent of input partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(*id_and_text_columns(id_col, text_col)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    definition = spark.sparkContext.broadcast(
        Location.of(spark, tokenizer_file).read().decode()
    )
    statistics = spark.sparkContext.broadcast(CorpusStatistics.of(texts))

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        # Shards of a very large corpus exceed the target size, so index them one chunk at a time.
        for chunk in rebatch_by_text_size(batches, 2 * shard_bytes):
            batch = chunk.sort_by([("id", "ascending"), ("position", "ascending")])
            token_ids, doc_offsets = _get_encoder(definition.value).encode(
                batch["text"]
            )
            documents = [
                np.append(tokens, np.uint32(end_id))
                for tokens in np.split(token_ids, doc_offsets[1:-1])
            ]
            index = InvertedIndex(HashedWords.of(batch["text"]), statistics.value)
            order = _greedy_order(
                index, np.diff(doc_offsets) + 1, batch["copy"].to_numpy(), window
            )
            rows = batch.drop_columns("text").take(order)
            pieces = _split_into_sequences(
                rows, [documents[row] for row in order], window, next_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    duplicates_window = Window.partitionBy("shard", "position", "id").orderBy("text")
    return (
        _partition_into_shards(texts, statistics, shard_bytes)
        .withColumn("copy", F.row_number().over(duplicates_window) - 1)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
        .withColumnRenamed("id", id_col)
    )


def _partition_into_shards(
    texts: DataFrame, statistics: Broadcast[CorpusStatistics], shard_bytes: int
) -> DataFrame:
    """Add a topic-based sort key, ``position``, and repartition by the ``shard`` whose key range contains it.

    Ties within a topic are broken by a hash of id and text, so even a large group of duplicate texts is
    split evenly. Positions are computed twice because that is cheaper than shuffling the texts twice.
    """
    salted_df = texts.withColumn(
        "tie", F.shiftrightunsigned(F.xxhash64("id", "text"), 64 - _TIE_BITS)
    )

    def compute_positions(batch: pa.RecordBatch) -> np.ndarray:
        return (
            statistics.value.topics(HashedWords.of(batch["text"])) << _TIE_BITS
            | batch["tie"].to_numpy()
        )

    def compute_key_weights(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"key": compute_positions(batch), "weight": row_sizes(batch)}
            )

    def assign_shards(batches: Batches, runs: KeyRanges) -> Batches:
        for batch in rebatch_by_text_size(batches):
            positions = compute_positions(batch)
            columns = [
                batch["id"],
                batch["text"],
                positions,
                runs.containing(positions),
            ]
            yield pa.record_batch(columns, ["id", "text", "position", "shard"])

    n_bytes = statistics.value.n_bytes
    n_shards = min(math.ceil(n_bytes / shard_bytes), MAX_KEY_RANGES)
    ranges = KeyRanges.of(
        map_batches(salted_df, compute_key_weights, "key long, weight long"), n_shards
    )
    sharded_df = map_batches(
        salted_df,
        assign_shards,
        "id long, text string, position long, shard int",
        runs=ranges,
    )
    return sharded_df.repartitionById(
        estimate_task_count(texts.sparkSession, len(ranges.starts), n_bytes), "shard"
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _greedy_order(
    index: InvertedIndex, lengths: np.ndarray, copy_indices: np.ndarray, window: int
) -> list[int]:
    """Return a shard's row indices in greedy packing order. Input rows must be sorted by id.

    Rows with the highest copy index take priority, so duplicates do not accumulate at the end.
    """
    first_copy_rows = np.arange(len(lengths)) - copy_indices
    zero_scores = np.zeros(len(lengths))
    unused = np.ones(len(lengths), bool)
    in_window = np.zeros(len(lengths), bool)
    base_priority = copy_indices.astype(float)
    order = []
    window_tokens = 0
    scores = zero_scores
    priority = base_priority
    while len(order) < len(lengths):
        candidates = np.flatnonzero(unused & ~in_window)
        row = int(
            candidates[priority[candidates].argmax()]
            if len(candidates)
            else unused.argmax()
        )
        order.append(row)
        unused[row] = False
        n_full_windows, window_tokens = divmod(
            window_tokens + int(lengths[row]), window
        )
        if n_full_windows:
            in_window[:], scores, priority = False, zero_scores, base_priority
        if window_tokens:
            in_window |= first_copy_rows == first_copy_rows[row]
            # Use this row as the seed if the window has none or the row does not match the current one.
            if not scores[row]:
                scores = index.scores(row)
                priority = base_priority + scores / (1 + scores)
    return order


def _split_into_sequences(
    rows: pa.RecordBatch,
    documents: list[np.ndarray],
    window: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Concatenate the documents' tokens and split them into pieces at every document or window boundary."""
    token_ids = np.concatenate(documents).astype("<u4", copy=False)
    doc_offsets = lengths_to_offsets(
        np.array([len(document) for document in documents])
    )
    boundaries = np.union1d(doc_offsets, np.arange(0, len(token_ids), window))
    piece_starts = boundaries[:-1]
    doc_indices = np.searchsorted(doc_offsets, piece_starts, "right") - 1
    return pa.record_batch(
        {
            "id": rows["id"].take(doc_indices),
            "copy": rows["copy"].take(doc_indices),
            "start": piece_starts - doc_offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + piece_starts // window,
            "offset": piece_starts % window,
            "token_ids": to_binary_array(token_ids, 4 * boundaries),
        }
    )
