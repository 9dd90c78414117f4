"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

A source's target consists of full passes over it plus a remainder. Every document has a deterministic hash, and
the remainder is filled by documents whose hash is below a threshold. A histogram of sizes by source and hash
prefix locates the bucket containing the threshold, and only that bucket is refined. Documents are never
sorted or shuffled, and samples are nested: a larger target includes everything sampled for a smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.llm.words import WORD_PATTERN
from pelage.operators.ordering import rank_within
from pelage.operators.sharing import join_lookup_table
from pelage.runtime import materialize

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

_HASH_BITS = 60


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    def get_weight(source: Column, _: Column) -> Column:
        matches = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*matches, F.lit(float(default)))

    return get_weight


def repeating_weights(weights: Sequence[float]) -> Weights:
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        (index % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class SourceMixer:
    """Allocates ``budget`` times the corpus word count across sources, in proportion to ``weights``.

    Each source is capped at ``max_passes`` times its size, and any excess is redistributed to the others.
    Documents are never split, so a source deviates from its target by at most half a document.

    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled. Duplicate rows
    share a hash and are sampled equally often, but different texts with the same id, or a null id, are sampled
    independently. ``bucket_bits`` does not affect the result.
    """

    weights: Weights
    budget: float = 1.0
    max_passes: int = 3
    seed: int = 0
    bucket_bits: int = 12
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` for each input row."""
        doc_sizes = materialize(
            docs.select(F.col(self.id_col).alias("id"), *self._keys(), self._size())
        )
        copies = _copy_count(F.col("size") > 0)
        with_quotas = join_lookup_table(
            doc_sizes, self._quotas(doc_sizes), "source_key"
        )
        return with_quotas.select(
            F.col("id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` unchanged, each repeated as many times as it is sampled."""
        quotas = self._quotas(materialize(docs.select(*self._keys(), self._size())))
        has_words = F.col(self.text_col).rlike(WORD_PATTERN).alias("has_words")
        with_quotas = join_lookup_table(
            docs.select(F.struct("*").alias("row"), *self._keys(), has_words),
            quotas,
            "source_key",
        )
        repeats = F.explode(
            F.array_repeat(F.lit(0), _copy_count(F.col("has_words")).cast("int"))
        )
        return with_quotas.select("row", repeats).select("row.*")

    def _keys(self) -> list[Column]:
        """Return a non-null source key that sorts the null source last, and the document's sampling hash."""
        source_key = F.coalesce(
            F.concat(F.lit("0"), F.col(self.source_col).cast("string")), F.lit("1")
        )
        doc_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), self.id_col, self.text_col), 64 - _HASH_BITS
        )
        return [source_key.alias("source_key"), doc_hash.alias("draw")]

    def _size(self) -> Column:
        word_count = F.regexp_count(F.col(self.text_col), F.lit(WORD_PATTERN))
        return F.coalesce(word_count, F.lit(0)).cast("long").alias("size")

    def _quotas(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's size, target, number of full passes and hash threshold for one extra copy."""
        passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = self._targets(doc_sizes).withColumn("passes", passes)
        remainder = F.col("target") - F.col("passes") * F.col("source_size")
        thresholds = self._thresholds(
            doc_sizes, targets.select("source_key", remainder.alias("wanted"))
        )
        return targets.join(thresholds, "source_key", "left")

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute targets by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
        source_sizes = doc_sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        key = F.col("source_key")
        weight = self.weights(
            F.when(key != "1", F.substr(key, F.lit(2))), F.col("place") - 1
        )
        sources = materialize(
            rank_within(source_sizes, [], ["source_key"], "place").withColumn(
                "weight", weight
            )
        )

        cap = self.max_passes * F.col("source_size")
        words_per_weight = 0.0
        prev_n_capped = -1
        while True:
            is_capped = cap <= words_per_weight * F.col("weight")
            total_words, n_capped, capped_words, uncapped_weight = sources.select(
                F.sum("source_size"),
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if n_capped == prev_n_capped or not uncapped_weight:
                target = F.least(cap.cast("double"), words_per_weight * F.col("weight"))
                return sources.select(
                    "source_key", "source_size", target.alias("target")
                )
            words_per_weight = max(
                words_per_weight,
                (self.budget * total_words - capped_words) / uncapped_weight,
            )
            prev_n_capped = n_capped

    def _thresholds(self, doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
        """Find each source's hash threshold so that the documents below it come closest to the ``wanted`` size."""
        remaining = F.col("wanted")
        size = F.col("size")
        low = F.col("low")
        high = F.col("high")
        boundaries = remainders.where(remaining > 0).withColumns(
            {"low": F.lit(0), "high": F.lit(1 << _HASH_BITS)}
        )
        preceding_size = (
            F.sum("size").over(Window.partitionBy("source_key").orderBy("low")) - size
        )
        for shift in [*range(_HASH_BITS - self.bucket_bits, 0, -self.bucket_bits), 0]:
            boundaries = materialize(
                join_lookup_table(doc_sizes, boundaries.drop("size"), "source_key")
                .where(F.col("draw").between(low, high) & (size > 0))
                .groupBy("source_key", "wanted", F.shiftright("draw", shift))
                .agg(
                    F.sum("size").alias("size"),
                    F.min("draw").alias("low"),
                    F.max("draw").alias("high"),
                )
                .select(
                    "source_key",
                    "size",
                    "low",
                    "high",
                    (remaining - preceding_size).alias("wanted"),
                )
                .where((remaining >= 0) & (remaining < size))
            )
            if not boundaries.where(low < high).count():
                break
        return boundaries.select(
            "source_key",
            (low + (2 * remaining >= size).cast("long")).alias("threshold"),
        )


def _copy_count(has_words: Column) -> Column:
    extra_copy = F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)
    return F.when(has_words, F.col("passes") + extra_copy).otherwise(0)
