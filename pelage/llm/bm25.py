"""BM25 (Robertson and Zaragoza, 2009): corpus-wide term statistics and a per-shard inverted index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    row_sizes,
    run_starts,
    rebatch_by_text_size,
)
from pelage.llm.frames import map_batches
from pelage.llm.words import HashedWords

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Document frequencies are counted in a fixed-size hash table, whose last three slots hold corpus totals.
_SLOT_BITS = 20
_N_SLOTS = 1 << _SLOT_BITS
# Terms in at least 1 / _DENSE_TERM_DIVISOR of a shard's documents are faster to score as dense weight rows.
_DENSE_TERM_DIVISOR = 16

TOPIC_BITS = 2 * _SLOT_BITS


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics. ``precedence`` is each term's rank in an IDF-weighted random permutation."""

    idf: np.ndarray
    precedence: np.ndarray
    mean_words: float
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusStatistics:
        partial_counts = map_batches(
            docs.select("text"), _count_terms, "slot int, n long"
        )
        slot_totals = (
            partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(_N_SLOTS + 3, np.int64)
        counts[slot_totals["slot"].to_numpy()] = slot_totals["n"].to_numpy()
        n_docs, n_words, n_bytes = counts[_N_SLOTS:].tolist()
        doc_freqs = np.minimum(counts[:_N_SLOTS], n_docs)
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        # Rank terms that occur in only one document last, since they cannot match another document.
        sort_keys = np.where(
            doc_freqs > 1,
            np.random.default_rng(0).exponential(size=_N_SLOTS) / idf,
            np.inf,
        )
        precedence = np.empty(_N_SLOTS, np.int32)
        precedence[np.argsort(sort_keys, kind="stable")] = np.arange(_N_SLOTS)
        return cls(
            idf.astype(np.float32),
            precedence,
            max(n_words, 1) / max(n_docs, 1),
            n_bytes,
        )

    def topics(self, words: HashedWords) -> np.ndarray:
        """Return a ``TOPIC_BITS``-bit signature per document, built from its first two terms by ``precedence``.

        This is a weighted MinHash: documents that share more high-IDF terms are more likely to have close signatures.
        """
        words = words.terminated()
        ranks = self.precedence[_term_slots(words.hashes)]
        starts = words.offsets[:-1]
        ranks[words.offsets[1:] - 1] = _N_SLOTS - 1
        min_ranks = np.minimum.reduceat(ranks, starts)
        ranks[ranks == np.repeat(min_ranks, words.lengths)] = _N_SLOTS - 1
        return min_ranks.astype(np.int64) << _SLOT_BITS | np.minimum.reduceat(
            ranks, starts
        )


class InvertedIndex:
    """BM25 inverted index for one shard. A document's query consists of all terms it shares with other documents.

    A common term's weights are a row of ``dense``, at most ``_DENSE_TERM_DIVISOR`` times as long as its posting list.
    """

    def __init__(self, words: HashedWords, statistics: CorpusStatistics):
        terms, rows, term_freqs = words.postings()
        length_norm = _K1 * (1 - _B + _B * words.lengths / statistics.mean_words)
        weights = (
            statistics.idf[_term_slots(terms)]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[rows])
        )
        doc_freqs = np.diff(run_starts(terms), append=len(terms))
        is_shared = np.repeat(doc_freqs > 1, doc_freqs)

        self.n_docs = len(words.lengths)
        self.rows = rows[is_shared]
        self.weights = weights[is_shared]
        self.frequencies = doc_freqs[doc_freqs > 1]
        self.starts = lengths_to_offsets(self.frequencies)
        term_ids = np.repeat(np.arange(len(self.frequencies)), self.frequencies)
        self.terms_by_row = term_ids[
            np.argsort(self.rows.astype(np.min_scalar_type(self.n_docs)), kind="stable")
        ]
        self.row_starts = lengths_to_offsets(
            np.bincount(self.rows, minlength=self.n_docs)
        )

        self.is_common = _DENSE_TERM_DIVISOR * self.frequencies >= self.n_docs
        self.dense_rows = np.cumsum(self.is_common) - 1
        self.dense = np.zeros(
            (np.count_nonzero(self.is_common), self.n_docs), np.float32
        )
        for row, term in zip(self.dense, np.flatnonzero(self.is_common)):
            postings = slice(self.starts[term], self.starts[term + 1])
            row[self.rows[postings]] = self.weights[postings]

    def scores(self, query_row: int) -> np.ndarray:
        """Return the BM25 score of every document, using the document at ``query_row`` as the query."""
        query_terms = self.terms_by_row[
            self.row_starts[query_row] : self.row_starts[query_row + 1]
        ]
        is_common = self.is_common[query_terms]
        common_terms = query_terms[is_common]
        rare_terms = query_terms[~is_common]
        postings = concat_ranges(self.starts[rare_terms], self.frequencies[rare_terms])
        rare_term_scores = np.bincount(
            self.rows[postings], self.weights[postings], self.n_docs
        )
        return rare_term_scores + self.dense[self.dense_rows[common_terms]].sum(axis=0)


def _term_slots(term_hashes: np.ndarray) -> np.ndarray:
    return (term_hashes >> 64 - _SLOT_BITS).view(np.int64)


def _count_terms(batches: Batches) -> Batches:
    counts = np.zeros(_N_SLOTS + 3, np.int64)
    for batch in rebatch_by_text_size(batches):
        words = HashedWords.of(batch["text"])
        bucketed_words = HashedWords(
            words.hashes >> 64 - _SLOT_BITS << 64 - _SLOT_BITS, words.offsets
        )
        np.add.at(counts, _term_slots(bucketed_words.postings()[0]), 1)
        counts[_N_SLOTS:] += batch.num_rows, len(words.hashes), row_sizes(batch).sum()
    slots = np.flatnonzero(counts)
    yield pa.record_batch({"slot": slots.astype(np.int32), "n": counts[slots]})
