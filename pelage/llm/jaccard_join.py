"""Exact Jaccard similarity self-join on word shingles, using size bands and bitmap signatures.

Similar sets must have similar sizes, so each set is compared only within its own size band and the next.
Each shingle toggles one hashed bit in its document's bitmap. Every bit that differs between two bitmaps
implies a shingle present in only one of the sets, which gives an upper bound on their overlap. Comparing
bitmaps tile by tile prunes nearly all pairs, and only the remaining candidates have their sorted shingle
arrays shuffled and intersected.

Bands grow with the corpus, and their pair counts grow quadratically. Each band is therefore partitioned
into cells by neighbourhood, so that the number of cells grows instead. Matches never cross neighbourhoods.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pelage.llm.batches import (
    Batches,
    lookup_sorted,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    iter_slices,
    rebatch_by_text_size,
)
from pelage.llm.frames import (
    broadcast_if_small,
    id_and_text_columns,
    map_batches,
    exclude_ids,
)
from pelage.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    assign_clusters,
    group_exact_duplicates,
)
from pelage.llm.neighbourhoods import find_neighbourhoods, compute_blocking_keys
from pelage.llm.tiles import Tiles, map_tiles
from pelage.llm.words import HashedWords
from pelage.runtime import materialize
from pelage.settings import MB

_SIGNATURE_ARROW_SCHEMA = pa.schema(
    {"id": pa.int64(), "size": pa.int64(), "band": pa.int64()}
    | dict.fromkeys(["fingerprint", "bitmap", "next_bitmap"], pa.binary())
    | {"keys": pa.list_(pa.int64())}
)
_SIGNATURE_SCHEMA = "id long, size long, band long, fingerprint binary, bitmap binary, next_bitmap binary, keys array<long>"
_CANDIDATE_SCHEMA = "id long, size long, copies long, cell long, visitor boolean, bitmap binary, tile long, pivot long"
_SIZE_SORT_KEYS = [("size", "ascending"), ("id", "ascending")]
_ENTRY_BYTES = 64
# Fixed overhead, in shingles, added to each set's weight. This also caps the pair count in a tile of small sets.
_SET_OVERHEAD = 512
_PAIRS_PER_BLOCK = 1 << 17
_MEMBERS_PER_BLOCK = 32
_CELLS_PER_TILE = 16
# Small neighbourhoods are pooled up to about this many sets, across all bands, to amortise per-tile overhead.
_SETS_PER_POOL = 4096


class SizeBands:
    """Set size bands and bounds derived from a similarity threshold, using exact integer arithmetic."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        growth_factor = max(1 / self.threshold, Fraction(21, 20))
        starts = [1]
        while len(starts) < 3 or starts[-3] < 1 << 31:
            starts.append(int(starts[-1] * growth_factor) + 1)
        self.starts = starts

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, "right") - 1

    def max_difference(self, size_sum: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference size at which two sets still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sum * (denominator - numerator) // (denominator + numerator)

    def bitmap(self, shingles: np.ndarray, band: int) -> bytes:
        """Build a bitmap signature wide enough that unrelated sets in the band far exceed the Hamming distance limit."""
        n_bits = 64 * (3 + self.max_difference(2 * self.starts[band + 1]) // 16)
        flip_counts = np.bincount(
            (shingles % np.uint64(n_bits)).view(np.int64), minlength=n_bits
        )
        return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 * MB,
) -> DataFrame:
    """Cluster documents by linking all pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the minimum id in the connected
    component) and ``n_links`` (the number of other rows linked directly). A text with too few words forms one
    shingle. Null or blank text has no shingles or links. Duplicate rows are treated like any other exact duplicate.
    Shingles are compared by 64-bit hashes. ``block_bytes`` sets the tile size and does not affect the result.
    """
    bands = SizeBands(threshold)
    texts_df = docs.select(*id_and_text_columns(id_col, text_col))
    signatures_df = materialize(
        map_batches(
            texts_df,
            _compute_signatures,
            _SIGNATURE_SCHEMA,
            width=shingle_words,
            bands=bands,
        )
    )
    is_linkable = (F.col("size") > 0) & F.col("id").isNotNull()
    grouped_df = group_exact_duplicates(signatures_df.where(is_linkable).drop("keys"))

    entries_df = _assign_cells(
        grouped_df.where("is_original"), signatures_df.where(is_linkable), bands
    )
    weight = F.octet_length("bitmap") + _ENTRY_BYTES
    candidates_df = materialize(
        map_tiles(
            entries_df,
            _filter_candidates,
            _CANDIDATE_SCHEMA,
            weight,
            block_bytes,
            bands=bands,
        )
    )

    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidates_df.select("id").distinct()), "id", "left_semi"
    )
    shingles_df = map_batches(
        candidate_texts_df,
        _extract_shingles,
        "id long, size long, shingles binary",
        width=shingle_words,
    )
    cell = F.xxhash64(
        "cell", "tile", F.pmod(F.xxhash64("pivot"), F.lit(_CELLS_PER_TILE))
    )
    entries_df = materialize(
        candidates_df.withColumn("cell", cell)
        .drop("tile")
        .join(shingles_df.dropDuplicates(["id", "size"]), ["id", "size"])
    )
    weight = 8 * (F.col("size") + _SET_OVERHEAD)
    link_summary_df = map_tiles(
        entries_df,
        _verify_candidates,
        LINK_SUMMARY_SCHEMA,
        weight,
        block_bytes,
        bands=bands,
    )

    clustered_df = assign_clusters(grouped_df, link_summary_df).select(
        "id", "size", "component_id", "n_links"
    )
    singletons_df = signatures_df.where(~is_linkable).select(
        "id", "size", "id", F.lit(0)
    )
    return clustered_df.union(singletons_df).toDF(
        id_col, "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single row with the minimum id from each ``cluster_by_jaccard`` cluster."""
    is_representative = F.col(id_col) == F.col("component_id")
    affected_df = materialize(
        cluster_by_jaccard(docs, id_col=id_col, **options)
        .groupBy(id_col)
        .agg(F.max(is_representative).alias("stays"), F.count("*").alias("rows"))
        .where("not stays or rows > 1")
    )
    unaffected_df = exclude_ids(docs, affected_df, id_col)
    duplicate_ids_df = affected_df.where("stays")
    if not duplicate_ids_df.count():
        return unaffected_df
    deduped_df = docs.join(
        broadcast_if_small(duplicate_ids_df.select(id_col)), id_col, "left_semi"
    ).dropDuplicates([id_col])
    return unaffected_df.unionByName(deduped_df)


def _assign_cells(
    representatives_df: DataFrame, signatures_df: DataFrame, bands: SizeBands
) -> DataFrame:
    """Assign each set to cells in its pool: as a member of its band, and a visitor (probe side) of it and the next.

    Sets in singleton neighbourhoods cannot match another set, so they are skipped.
    """
    set_id = F.xxhash64("fingerprint")
    neighbourhoods_df = find_neighbourhoods(
        signatures_df.select(set_id.alias("id"), "keys")
    )
    neighbourhoods_df = broadcast_if_small(
        neighbourhoods_df.withColumnRenamed("id", "set_id")
    )
    pool = F.pmod(
        "neighbourhood", F.lit(neighbourhoods_df.count() // _SETS_PER_POOL + 1)
    )
    base_cell = pool * len(bands.starts) + F.col("band")
    assignments = [
        (base_cell, False, "bitmap"),
        (base_cell, True, "bitmap"),
        (base_cell + 1, True, "next_bitmap"),
    ]
    entry_structs = [
        F.struct(
            cell.alias("cell"),
            F.lit(is_visitor).alias("visitor"),
            F.col(bitmap_col).alias("bitmap"),
        )
        for cell, is_visitor, bitmap_col in assignments
    ]
    joined_df = representatives_df.withColumn("set_id", set_id).join(
        neighbourhoods_df, "set_id"
    )
    return materialize(
        joined_df.select("id", "size", "copies", F.inline(F.array(*entry_structs)))
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    ngrams = HashedWords.of(texts).ngrams(width)
    sets = []
    for hashes in np.split(ngrams.hashes, ngrams.offsets[1:-1]):
        hashes = np.sort(hashes[min(width, len(hashes)) - 1 :])
        sets.append(hashes[run_starts(hashes)])
    return sets


def _compute_signatures(batches: Batches, width: int, bands: SizeBands) -> Batches:
    for batch in rebatch_by_text_size(batches):
        sets = _shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        band_ids = np.maximum(bands.band(sizes), 0)
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        bitmaps = [
            list(map(bands.bitmap, sets, band.tolist()))
            for band in (band_ids, band_ids + 1)
        ]
        keys = [compute_blocking_keys(shingles, bands.threshold) for shingles in sets]
        yield pa.record_batch(
            [batch["id"], sizes, band_ids, fingerprints, *bitmaps, keys],
            _SIGNATURE_ARROW_SCHEMA,
        )


def _extract_shingles(batches: Batches, width: int) -> Batches:
    for batch in rebatch_by_text_size(batches):
        sets = _shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": list(map(len, sets)),
                "shingles": [shingles.tobytes() for shingles in sets],
            }
        )


def _find_candidate_pairs(
    members: pa.RecordBatch, visitors: pa.RecordBatch, bands: SizeBands
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that pass the size and bitmap filters, one block at a time.

    Both sides must be sorted by size and id. A visitor is paired only with members that sort after it.
    """
    sizes = members["size"].to_numpy()
    visitor_sizes = visitors["size"].to_numpy()
    ids = members["id"].to_numpy()
    visitor_ids = visitors["id"].to_numpy()
    bitmaps, visitor_bitmaps = (
        flatten_bytes(side["bitmap"])[0]
        .view(np.uint64)
        .reshape(side.num_rows, -1)
        .T.copy()
        for side in (members, visitors)
    )
    for rows in iter_slices(len(sizes), _MEMBERS_PER_BLOCK):
        min_size = int(sizes[rows.start])
        max_size = int(sizes[rows.stop - 1])
        visitor_start, visitor_stop = np.searchsorted(
            visitor_sizes, [int(min_size * bands.threshold), max_size + 1]
        )
        for start in range(
            visitor_start, visitor_stop, _PAIRS_PER_BLOCK // _MEMBERS_PER_BLOCK
        ):
            columns = slice(
                start, min(start + _PAIRS_PER_BLOCK // _MEMBERS_PER_BLOCK, visitor_stop)
            )
            limit = bands.max_difference(
                max_size + int(visitor_sizes[columns.stop - 1])
            )
            left, right, distances = _pairs_within_hamming_distance(
                bitmaps[:, rows], visitor_bitmaps[:, columns], limit
            )
            if len(left):
                left, right = left + rows.start, right + start
                size = sizes[left]
                visitor_size = visitor_sizes[right]
                sorts_after = np.where(
                    size == visitor_size,
                    ids[left] > visitor_ids[right],
                    size > visitor_size,
                )
                within_limit = np.maximum(
                    distances, size - visitor_size
                ) <= bands.max_difference(size + visitor_size)
                yield left[sorts_after & within_limit], right[
                    sorts_after & within_limit
                ]


def _pairs_within_hamming_distance(
    left: np.ndarray, right: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Return the column pairs that may be within Hamming distance ``limit``, with their exact distances.

    Distances are accumulated word by word for all pairs until few candidates remain, then completed only for those.
    """
    distances = np.zeros(
        (left.shape[1], right.shape[1]), np.min_scalar_type(64 * len(left))
    )
    for word in range(len(left)):
        distances += np.bitwise_count(left[word, :, None] ^ right[word])
        if (
            32 * (word + 1) > limit
            and 64 * np.count_nonzero(distances <= limit) < distances.size
        ):
            break
    rows, columns = np.divmod(np.flatnonzero(distances <= limit), distances.shape[1])
    remaining_counts = np.bitwise_count(
        left[word + 1 :, rows] ^ right[word + 1 :, columns]
    )
    return (
        rows,
        columns,
        distances[rows, columns] + remaining_counts.sum(axis=0, dtype=np.int64),
    )


def _filter_candidates(tiles: Tiles, bands: SizeBands) -> Batches:
    """Yield the entries that belong to a candidate pair. Entries connected by candidate pairs share a ``pivot``."""
    for members, visitors in tiles:
        members = members.sort_by(_SIZE_SORT_KEYS)
        visitors = visitors.sort_by(_SIZE_SORT_KEYS)
        accumulator = LinkAccumulator(members, visitors)
        for pairs in _find_candidate_pairs(members, visitors, bands):
            accumulator.add(*pairs)
        for side, nodes in (
            (members, accumulator.member_nodes),
            (visitors, accumulator.visitor_nodes),
        ):
            pivots = pa.array(accumulator.ids[accumulator.roots[nodes]])
            yield side.append_column("pivot", pivots).filter(
                accumulator.links[nodes] > 0
            )


def _verify_candidates(tiles: Tiles, bands: SizeBands) -> Batches:
    for members, visitors in tiles:
        members = members.sort_by(_SIZE_SORT_KEYS)
        visitors = visitors.sort_by(_SIZE_SORT_KEYS)
        member_sets, visitor_sets = _delta_encode_sets(members, visitors)
        lengths = np.array([len(shingles) for shingles in visitor_sets])
        offsets = lengths_to_offsets(lengths)
        values = np.concatenate(visitor_sets)
        sizes = members["size"].to_numpy()
        visitor_sizes = visitors["size"].to_numpy()

        accumulator = LinkAccumulator(members, visitors)
        for left, right in _find_candidate_pairs(members, visitors, bands):
            diff_sizes = lengths[right]
            for pair_idx in filter(
                len, np.split(np.arange(len(left)), run_starts(left))
            ):
                member_set = member_sets[left[pair_idx[0]]]
                visitor_idx = right[pair_idx]
                if len(member_set):
                    _, is_shared = lookup_sorted(
                        member_set,
                        values[
                            concat_ranges(offsets[visitor_idx], lengths[visitor_idx])
                        ],
                    )
                    n_shared = np.diff(
                        lengths_to_offsets(is_shared)[
                            lengths_to_offsets(lengths[visitor_idx])
                        ]
                    )
                    diff_sizes[pair_idx] += len(member_set) - 2 * n_shared
            is_match = diff_sizes <= bands.max_difference(
                sizes[left] + visitor_sizes[right]
            )
            accumulator.add(left[is_match], right[is_match])
        yield accumulator.to_batch()


def _delta_encode_sets(*sides: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Encode each set as its symmetric difference with a reference set from its ``pivot`` group.

    This preserves the symmetric difference between any two sets in a group, while reducing
    near-duplicates of a long text to the few shingles affected by their edits.
    """
    reference_sets: dict[int, np.ndarray] = {}
    for side in sides:
        sets = [
            np.frombuffer(value, np.uint64) for value in side["shingles"].to_pylist()
        ]
        yield [
            np.setxor1d(
                shingles, reference_sets.setdefault(pivot, shingles), assume_unique=True
            )
            for shingles, pivot in zip(sets, side["pivot"].to_pylist())
        ]
