"""Language identification using prediction by partial matching (PPM, escape method C, with exclusion).

Each language has a context tree built from the bytes of its training texts. A byte is encoded in the longest
context in which it was observed, after an escape from every longer context. The models are static (counts are
not updated during encoding), and the prediction is the language with the shortest total code length.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.arrays import group_indices_by_label
from pelage.llm.batches import (
    Batches,
    as_numpy,
    lookup_sorted,
    flatten_bytes,
    run_starts,
    iter_slices,
    rebatch_by_text_size,
)
from pelage.llm.frames import id_and_text_columns, map_batches
from pelage.operators.sharing import join_lookup_table
from pelage.runtime import materialize, ship_package
from pelage.settings import MB

UNDETERMINED = "und"

# Padding byte prepended to each text. It never occurs in valid UTF-8.
_START_BYTE = 0xFF
_MAX_ORDER = 6
_WINDOW_BYTES = 2 * MB
# A language's baseline is this quantile of bits per byte over its held-out texts.
_BASELINE_QUANTILE = 0.9
_MIN_HELD_OUT_TEXTS = 10
# Allow this multiple of the baseline plus a fixed margin, since one name or number can dominate a short text.
_TOLERANCE, _SPARE_BITS = 1.5, 256


class ContextTree:
    """Static context counts for one language, stored as sorted arrays.

    A key packs a leading 1, the context bytes and the next byte. Any byte observed after a context is also
    observed after its suffix, so an escape excludes exactly the bytes observed in the escaped context.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.counts = counts[order]
        starts = run_starts(self.keys >> 8)
        self.contexts = self.keys[starts] >> 8
        self.escapes = np.diff(starts, append=len(keys))
        self.totals = np.add.reduceat(self.counts, starts) + self.escapes
        depths = np.searchsorted(
            1 << 8 * np.arange(2, _MAX_ORDER + 2), self.keys, "right"
        )
        suffix_idx, _ = lookup_sorted(
            self.keys, _context_key(self.keys, np.maximum(depths - 1, 0))
        )
        self.excluded_in_suffix = np.add.reduceat(self.counts[suffix_idx], starts)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        for depth in range(order, -1, -1):
            keys = _context_key(ngrams[pending], depth)
            context_idx, has_context = lookup_sorted(self.contexts, keys >> 8)
            key_idx, has_byte = lookup_sorted(self.keys, keys)
            count = np.where(has_byte, self.counts[key_idx], self.escapes[context_idx])[
                has_context
            ]
            rows = pending[has_context]
            context_idx = context_idx[has_context]
            bits[rows] += np.log2((self.totals[context_idx] - excluded[rows]) / count)
            excluded[rows] = self.excluded_in_suffix[context_idx]
            pending = pending[~has_byte]
        bits[pending] += np.log2(256 - self.escapes[0])
        return bits


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language model (column)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, rows, starts in _iter_ngram_windows(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            valid_idx = np.flatnonzero(unique_ngrams & 0xFF != _START_BYTE)
            valid_idx = valid_idx[np.argsort(unique_ngrams[valid_idx])]
            ngram_bits = np.zeros(len(unique_ngrams))
            for lang_idx, tree in enumerate(self.trees.values()):
                ngram_bits[valid_idx] = tree.code_lengths(
                    unique_ngrams[valid_idx], self.order
                )
                bits[rows, lang_idx] += np.add.reduceat(ngram_bits[inverse], starts)
        return bits

    def only(self, lang: str) -> LanguageModels:
        return LanguageModels(self.order, {lang: self.trees[lang]})

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, probability and code length of the most likely language for each text."""
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        return (
            bits.argmin(axis=1),
            1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            min_bits,
        )


@dataclass(frozen=True)
class LanguageBaseline:
    """Baseline bits per byte for ``lang`` on one fold (``half``), with the ``model`` trained on the other fold."""

    half: int
    lang: str
    model: LanguageModels
    rate: float

    def admits(self, texts: pa.Array) -> np.ndarray:
        return (
            self.model.code_lengths(texts)[:, 0]
            <= _TOLERANCE * self.rate * _byte_lengths(texts) + _SPARE_BITS
        )


def fit_language_models(
    docs: DataFrame,
    order: int = 3,
    max_entries: int | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Fit one model per language by counting the bytes of labelled texts in contexts of up to ``order`` bytes.

    All counts are kept unless ``max_entries`` caps the combined size of the trees. In that case, the least
    frequent contexts within each language are pruned and their bytes back off to the next shorter context.
    Pruning never drops a language, however little training data it has.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {_MAX_ORDER}, not {order}")
    labelled = docs.select(
        F.col(lang_col).cast("string"), F.col(text_col).cast("string")
    ).toDF("lang", "text")
    ngrams = map_batches(
        labelled.dropna(), _count_ngrams, "lang string, gram long, n long", order=order
    )
    suffixes = F.array(
        *(_context_key(F.col("gram"), depth) for depth in range(order + 1))
    )
    context_counts = materialize(
        ngrams.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", F.explode(suffixes).alias("key"), "n")
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
    )
    table = (
        context_counts
        if max_entries is None
        else _select_frequent_contexts(context_counts, max_entries)
    ).toArrow()
    keys = table["key"].to_numpy()
    counts = table["n"].to_numpy()
    rows_by_lang = dict(group_indices_by_label(table["lang"].combine_chunks()))
    trees = {
        lang: ContextTree(keys[rows_by_lang[lang]], counts[rows_by_lang[lang]])
        for lang in sorted(rows_by_lang)
    }
    return LanguageModels(order, trees)


def fit_language_baselines(
    docs: DataFrame, order: int = 3, text_col: str = "text", lang_col: str = "lang"
) -> list[LanguageBaseline]:
    """Estimate each language's baseline bits per byte using two-fold cross-validation.

    Folds are assigned by text hash, so duplicates share a fold, and each fold is scored by models trained on the
    other. A language gets no baseline for a fold in which it has too few distinct texts for a reliable estimate.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string"), F.col(text_col).cast("string")
    ).toDF("lang", "text")
    baselines = []
    for fold in range(2):
        models = fit_language_models(
            labelled.where(_assign_fold("text") != fold), order
        )
        held_out = labelled.dropna().where(
            (_assign_fold("text") == fold) & _has_letter("text")
        )
        models_bc = docs.sparkSession.sparkContext.broadcast(models)
        schema = "lang string, digest long, rate double"
        rates = map_batches(
            held_out.withColumn("digest", F.xxhash64("text")),
            _compute_bits_per_byte,
            schema,
            models=models_bc,
        )
        # Round the rates to reduce their cardinality, which bounds the memory used by the exact percentile.
        rates_by_lang = rates.dropDuplicates(["lang", "digest"]).groupBy("lang")
        for lang, rate, n_texts in rates_by_lang.agg(
            F.percentile(F.round("rate", 2), _BASELINE_QUANTILE), F.count("*")
        ).collect():
            if n_texts >= _MIN_HELD_OUT_TEXTS:
                baselines.append(LanguageBaseline(fold, lang, models.only(lang), rate))
    return baselines


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict the language of each input row, returning the id, ``lang_pred``, ``score`` and ``code_bits``.

    The score is the predicted language's posterior probability under a uniform prior, and ties are broken
    by language name. Texts that are null or contain no letters are labelled ``und`` with score 0 and null
    ``code_bits``, as are all texts if ``models`` contains no languages.
    """
    texts = docs.select(
        *id_and_text_columns(id_col, text_col),
        _has_letter(text_col).alias("has_letter"),
    )
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    schema = "id long, lang_pred string, score double, code_bits double"
    return map_batches(texts, _identify, schema, models=models_bc).withColumnRenamed(
        "id", id_col
    )


def filter_languages(
    docs: DataFrame,
    models: LanguageModels,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
    yardsticks: Sequence[LanguageBaseline] = (),
) -> DataFrame:
    """Filter to rows in one of ``languages`` (default: any trained language), without modifying or shuffling them.

    A text is dropped if it is null, contains no letters, scores below ``min_score``, or cannot be compressed at
    all by its predicted language's model (e.g. an unseen script). If there are no models, the result is empty.

    The score is only relative to the other languages. If baselines are passed in ``yardsticks``, a text is also
    dropped if its code length far exceeds the baseline (e.g. gibberish or an unseen language in a known script).
    """
    if not models.trees:
        return docs.limit(0)
    ship_package(docs.sparkSession)
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    baselines_bc = docs.sparkSession.sparkContext.broadcast(list(yardsticks))
    lang_names = np.array(list(models.trees))
    is_allowed = np.array(
        [languages is None or lang in languages for lang in models.trees]
    )

    @F.arrow_udf("boolean")
    def should_keep(texts: pa.Array, folds: pa.Array) -> pa.Array:
        masks = []
        for batch in rebatch_by_text_size(
            [pa.record_batch({"text": texts, "half": folds})], _WINDOW_BYTES
        ):
            lang_idx, scores, bits = models_bc.value.identify(batch["text"])
            keep_mask = (
                is_allowed[lang_idx]
                & (scores >= min_score)
                & (bits < 8 * _byte_lengths(batch["text"]))
            )
            for baseline in baselines_bc.value:
                check_mask = (
                    keep_mask
                    & (lang_names == baseline.lang)[lang_idx]
                    & (as_numpy(batch["half"]) == baseline.half)
                )
                if check_mask.any():
                    keep_mask[check_mask] = baseline.admits(
                        batch["text"].filter(check_mask)
                    )
            masks.append(keep_mask)
        return pa.array(np.concatenate(masks))

    return docs.where(
        _has_letter(text_col)
        & should_keep(F.col(text_col).cast("string"), _assign_fold(text_col))
    )


def _assign_fold(text_col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(text_col).cast("string")), F.lit(2))


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.diff(flatten_bytes(texts)[1])


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _select_frequent_contexts(context_counts: DataFrame, max_entries: int) -> DataFrame:
    """Keep as many whole contexts as fit, ranked by relative frequency within their language (1 for the root)."""
    if context_counts.count() <= max_entries:
        return context_counts
    context = F.shiftright("key", 8)
    lang_sizes = (
        context_counts.where(context == 1).groupBy("lang").agg(F.sum("n").alias("size"))
    )
    rarity = F.ceil(
        4 * F.log2(F.col("size") / F.sum("n").over(Window.partitionBy("lang", context)))
    )
    bucketed = materialize(
        join_lookup_table(context_counts, lang_sizes, "lang").withColumn(
            "rarity", rarity
        )
    )
    buckets, n_entries = np.array(
        sorted(bucketed.groupBy("rarity").count().collect())
    ).T
    selected_buckets = buckets[np.cumsum(n_entries) <= max_entries]
    if not len(selected_buckets):
        raise ValueError(
            f"{max_entries} entries cannot even hold the byte frequencies of all languages"
        )
    return bucketed.where(F.col("rarity") <= int(selected_buckets[-1])).select(
        context_counts.columns
    )


def _context_key(
    ngrams: np.ndarray | Column, depth: np.ndarray | int
) -> np.ndarray | Column:
    """Return the key for each n-gram's last byte in the context of the preceding ``depth`` bytes."""
    marker = 1 << 8 * (depth + 1)
    return ngrams % marker + marker


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield byte n-grams packed as integers, in windows of bounded size regardless of text length.

    Each item holds the window's n-grams, the rows it overlaps, and each row's start offset in the window.
    N-grams that end in ``_START_BYTE`` are padding.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], 8), _START_BYTE)
    int64_view = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    starts = offsets[:-1] + 8 * np.arange(len(texts))
    for window in iter_slices(len(int64_view), _WINDOW_BYTES):
        rows = np.arange(
            np.searchsorted(starts, window.start, "right") - 1,
            np.searchsorted(starts, window.stop),
        )
        yield int64_view[window] & (1 << 8 * (order + 1)) - 1, rows, np.maximum(
            starts[rows] - window.start, 0
        )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in rebatch_by_text_size(batches, 4 * _WINDOW_BYTES):
        for lang, rows in group_indices_by_label(batch["lang"]):
            for ngrams, _, _ in _iter_ngram_windows(batch["text"].take(rows), order):
                ngrams, counts = np.unique(ngrams, return_counts=True)
                counts_batch = pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )
                yield counts_batch.filter(ngrams & 0xFF != _START_BYTE)


def _compute_bits_per_byte(
    batches: Batches, models: Broadcast[LanguageModels]
) -> Batches:
    for batch in rebatch_by_text_size(batches, 4 * _WINDOW_BYTES):
        for lang, rows in group_indices_by_label(batch["lang"]):
            if lang in models.value.trees:
                lang_batch = batch.take(rows)
                rates = models.value.only(lang).code_lengths(lang_batch["text"])[
                    :, 0
                ] / _byte_lengths(lang_batch["text"])
                yield lang_batch.select(["lang", "digest"]).append_column(
                    "rate", pa.array(rates)
                )


def _identify(batches: Batches, models: Broadcast[LanguageModels]) -> Batches:
    lang_names = pa.array(list(models.value.trees) or [UNDETERMINED])
    for batch in rebatch_by_text_size(batches, _WINDOW_BYTES):
        is_scorable = as_numpy(batch["has_letter"]) & bool(models.value.trees)
        lang_idx, scores, bits = (
            models.value.identify(batch["text"])
            if is_scorable.any()
            else np.zeros((3, len(is_scorable)), int)
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "lang_pred": pc.if_else(
                    is_scorable, lang_names.take(lang_idx), UNDETERMINED
                ),
                "score": np.where(is_scorable, scores, 0.0),
                "code_bits": pa.array(bits, pa.float64(), mask=~is_scorable),
            }
        )
