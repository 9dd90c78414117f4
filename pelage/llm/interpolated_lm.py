"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of the uniform distribution and the maximum-likelihood
estimates of each order. The weights are bucketed by the length of the longest observed context
and the log2 of its count. They are fitted by expectation-maximisation (EM) on leave-one-out
counts: each training text is subtracted from the counts in turn and predicted from the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.llm.batches import as_numpy
from pelage.llm.frames import id_and_text_columns
from pelage.llm.ngram_counts import CountedBlock, CountedCorpus, eager_shuffle_cleanup
from pelage.settings import MB

_MAX_ORDER = 7
_LEVELS = 64
# Held-out estimates are aggregated into a log-scale histogram so that EM iterations do not rescan the corpus.
_STEPS_PER_BIT = 2
_STEP_BITS = 7
_ZERO_STEP = (1 << _STEP_BITS) - 1
_MAX_ITERATIONS = 500
_BASE_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class _CorpusSizes:
    n_texts: int
    n_tokens: int
    n_types: int

    @property
    def uniform(self) -> float:
        """Uniform probability over the vocabulary plus the unknown token."""
        return 1 / (self.n_types + 1)


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 6 * MB,
) -> DataFrame:
    """Train a model on the documents matching ``is_training``, and use it to score all documents.

    Tokens are words, with A to Z lowercased, plus one end-of-text token. Returns one row per input row: the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (training corpus size),
    ``base_score`` (log10 probability under add-0.1 unigrams), ``score`` (under the model) and ``perplexity``.

    Null text is treated as empty and has only the end-of-text token. Rows are not deduplicated. Rows where
    ``is_training`` is null are held out. With no training data, every token is unknown and scores are 0.
    N-grams are identified by 64-bit hashes. ``block_bytes`` limits how much data a task holds in memory.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {_MAX_ORDER}, not {order}")
    texts_df = docs.select(
        *id_and_text_columns(id_col, text_col),
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )
    corpus = CountedCorpus.of(texts_df, order, block_bytes)
    sizes = _CorpusSizes(corpus.n_texts, corpus.n_tokens, corpus.n_types)
    scored_df = corpus.map_blocks(
        partial(_score_block, sizes=sizes, weights=_learn_weights(corpus, sizes)),
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return scored_df.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_col
    )


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of ``estimates`` by EM, given each row's frequency in ``counts``.

    Add-one smoothing keeps every weight above zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * (counts / (estimates @ weights) @ estimates) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    return weights


def _learn_weights(corpus: CountedCorpus, sizes: _CorpusSizes) -> np.ndarray:
    """Return one row of interpolation weights per bucket: the uniform weight, then one for each n-gram order."""
    order = corpus.order

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        histogram, bucket = histogram.sort_by("cell"), histogram["bucket"][0].as_py()
        shifts = _STEP_BITS * (order - 1 - np.arange(bucket // _LEVELS))
        steps = histogram["cell"].to_numpy()[:, None] >> shifts & _ZERO_STEP
        estimates = np.where(steps == _ZERO_STEP, 0, np.exp2(-steps / _STEPS_PER_BIT))
        weights = fit_mixture_weights(
            np.insert(estimates, 0, sizes.uniform, axis=1), histogram["n"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    with eager_shuffle_cleanup(corpus.parts.sparkSession):
        fitted_weights = (
            corpus.map_blocks(
                partial(_count_held_out, sizes=sizes), "cell long, n long"
            )
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .withColumn("bucket", F.shiftright("cell", _STEP_BITS * order))
            .groupBy("bucket")
            .applyInArrow(fit_bucket, "bucket long, weights array<double>")
            .collect()
        )
    # Buckets with no held-out tokens default to equal weights over their available estimates.
    component_mask = np.tri(order + 1).repeat(_LEVELS, axis=0)
    weight_table = component_mask / component_mask.sum(axis=1, keepdims=True)
    for bucket, weights in fitted_weights:
        weight_table[bucket, : len(weights)] = weights
    return weight_table


def _estimate_probabilities(
    block: CountedBlock, sizes: _CorpusSizes, delete_own: bool
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimate for each order (0 if the context is unseen)."""
    tokens = block.tokens
    context_counts = np.repeat(
        sizes.n_tokens - delete_own * tokens.lengths, tokens.lengths
    )
    buckets = np.zeros(len(context_counts), np.int32)
    estimates = []
    for n in range(1, len(block.totals) + 1):
        counts = block.counts(n, delete_own)
        context_seen = context_counts > 0
        np.copyto(
            buckets, n * _LEVELS + np.frexp(context_counts)[1] - 1, where=context_seen
        )
        estimates.append(
            np.divide(
                counts, context_counts, out=np.zeros(len(counts)), where=context_seen
            )
        )
        context_counts = tokens.previous(counts, sizes.n_texts - delete_own)
    return buckets, estimates


def _count_held_out(block: CountedBlock, sizes: _CorpusSizes) -> pa.RecordBatch:
    """Count training tokens per histogram cell. A cell key packs the bucket followed by each quantised estimate."""
    is_training = np.repeat(as_numpy(block.texts["training"]), block.tokens.lengths)
    buckets, estimates = _estimate_probabilities(block, sizes, delete_own=True)
    cells = buckets[is_training].astype(np.int64)
    for estimate in estimates:
        surprisal = -np.log2(np.maximum(estimate[is_training], 1e-30), dtype=np.float32)
        cells = cells << _STEP_BITS | np.rint(_STEPS_PER_BIT * surprisal).clip(
            0, _ZERO_STEP
        ).astype(np.int64)
    return pa.record_batch(list(np.unique(cells, return_counts=True)), ["cell", "n"])


def _score_block(
    block: CountedBlock, sizes: _CorpusSizes, weights: np.ndarray
) -> pa.RecordBatch:
    buckets, estimates = _estimate_probabilities(block, sizes, delete_own=False)
    model_probs = sum(
        column[buckets] * estimate
        for column, estimate in zip(weights.T, [sizes.uniform, *estimates])
    )
    unigram_counts = np.rint(estimates[0] * sizes.n_tokens)
    base_probs = (unigram_counts + _BASE_PSEUDO_COUNT) / (
        sizes.n_tokens + _BASE_PSEUDO_COUNT * (sizes.n_types + 1)
    )
    starts = block.tokens.offsets[:-1]
    return pa.record_batch(
        {
            "id": block.texts["id"],
            "held_out": ~as_numpy(block.texts["training"]),
            "n_tokens": block.tokens.lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), sizes.n_tokens),
            "base_score": np.add.reduceat(np.log10(base_probs), starts),
            "score": np.add.reduceat(np.log10(model_probs), starts),
        }
    )
