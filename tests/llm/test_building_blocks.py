from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pelage.llm.batches import group_batches, rebatch_by_text_size
from pelage.llm.frames import stratified_sample, exclude_ids
from pelage.llm.links import connected_components, group_exact_duplicates
from pelage.llm.tiles import map_tiles
from pelage.llm.varints import encode_varints, decode_varints
from pelage.llm.words import HashedWords
from pelage.runtime import create_local_dataframe
from pelage.settings import LOOKUP_BYTES
from tests.llm.support import documents, sorted_rows, tokenize_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00 \t\n\x1c ", max_size=60), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_match(texts, n):
    ngrams = HashedWords.of(pa.array(["skipped", *texts], pa.string())[1:]).ngrams(n)
    tokenized = [tokenize_words(text) for text in texts]
    expected = [
        tuple(words[max(end - n, 0) : end])
        for words in tokenized
        for end in range(1, len(words) + 1)
    ]
    assert ngrams.lengths.tolist() == list(map(len, tokenized))
    assert (
        len(set(expected))
        == len(set(ngrams.hashes))
        == len(set(zip(expected, ngrams.hashes)))
    )


def test_long_words_are_hashed_without_truncation():
    prefix = "x" * 100_000
    texts = [
        prefix + "a",
        prefix + "b",
        prefix + "A",
        "aaaaaaaa" + "b" * 8 + "c" * 8,
        "aaaaaaaa" + "c" * 8 + "b" * 8,
    ]
    hashes = HashedWords.of(pa.array(texts)).hashes
    assert hashes[0] == hashes[2] and len(set(hashes)) == 4


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 2**14 - 1, 2**14]),
        min_size=1,
    )
)
def test_varints_round_trip_for_full_and_sliced_arrays(counts):
    encoded = encode_varints(
        np.array(counts), np.array([0, len(counts) // 2, len(counts)])
    )
    assert decode_varints(encoded).tolist() == counts
    assert decode_varints(encoded[1:]).tolist() == counts[len(counts) // 2 :]


def test_rebatching_preserves_rows():
    arrow_table = pa.table(
        {
            "key": [1, 1, 1, 2, 3, 3, 3],
            "text": ["x" * 900, None, "", "y" * 5000, "z", "z", "z"],
        }
    )
    batches = list(rebatch_by_text_size(arrow_table.to_batches(2), 1500))
    assert [batch.num_rows for batch in batches] == [3, 1, 3]
    assert pa.Table.from_batches(batches) == arrow_table
    assert [
        batch["key"].to_pylist()
        for batch in group_batches(arrow_table.to_batches(2), "key")
    ] == [[1] * 3, [2], [3] * 3]


def test_oversized_cell_is_split_and_covers_each_pair_once(spark):
    def list_tile_ids(tiles):
        for members, visitors in tiles:
            yield pa.record_batch(
                {
                    "members": [members["id"].to_pylist()],
                    "visitors": [visitors["id"].to_pylist()],
                }
            )

    rows = [(0 if i < 300 else i % 3 + 1, i, i % 4 == 0) for i in range(330)]
    entries_df = create_local_dataframe(
        spark, rows, "cell long, id long, visitor boolean"
    )
    tiles = map_tiles(
        entries_df,
        list_tile_ids,
        "members array<long>, visitors array<long>",
        F.lit(1),
        40,
    ).collect()
    pair_counts = Counter(
        (member, visitor)
        for tile in tiles
        for member in tile.members
        for visitor in tile.visitors
    )
    assert pair_counts == Counter(
        (a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and b[2] and not a[2]
    )
    assert max(len(side) for tile in tiles for side in tile) <= 60


def test_skewed_cell_is_split_even_if_it_fits_in_one_task(spark, configure):
    def count_pairs(tiles):
        return (
            pa.record_batch({"pairs": [members.num_rows * visitors.num_rows]})
            for members, visitors in tiles
        )

    configure("spark.sql.shuffle.partitions", 64)
    entries_df = spark.range(40_000).selectExpr(
        "0L AS cell", "id", "id % 2 = 0 AS visitor"
    )
    pair_counts = [
        tile.pairs
        for tile in map_tiles(
            entries_df, count_pairs, "pairs long", F.lit(1), 10**6
        ).collect()
    ]
    assert sum(pair_counts) == 20_000**2 and max(pair_counts) < sum(pair_counts) / 14


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
        (8001, 8000),
    ]
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "id long, other long")
        ).collect()
    )
    expected = dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        [*range(1001, 1500), 5000], 1000
    )
    assert actual == expected | {8001: 8000}


def test_large_duplicate_group_is_split_into_small_subgroups(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 1, -1, id) AS fingerprint")
    hot_key_df = group_exact_duplicates(df).where("fingerprint = -1")
    assert sorted_rows(hot_key_df.select("original", "copies").distinct()) == [
        (1, 10_000)
    ]
    assert hot_key_df.where("is_original").count() == 1
    assert hot_key_df.groupBy("delegate").count().select(F.max("count")).first()[0] < 50


def test_stratified_sample_respects_sizes_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 30, id) AS id", "int(id < 6 AND id % 3 > 0) AS stratum"
    )
    sample = stratified_sample(df, [50, 10, 10])
    assert (
        Counter(sample["stratum"].to_pylist()) == {0: 50, 1: 4}
        and len(sample["id"].unique()) == 54
    )
    assert stratified_sample(df.repartition(7), [50, 10, 10]) == sample


def test_exclude_ids_matches_with_and_without_broadcast(spark, configure):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(6)])
    rejected_df = docs_df.where("doc_id > 1")
    broadcast_rows = sorted_rows(exclude_ids(docs_df, rejected_df))
    configure(LOOKUP_BYTES.key, 0)
    shuffle_join_df = exclude_ids(docs_df, rejected_df)
    assert (
        broadcast_rows
        == sorted_rows(shuffle_join_df)
        == sorted_rows(docs_df.where("doc_id <= 1"))
    )
    assert (
        "Broadcast"
        not in shuffle_join_df._jdf.queryExecution().executedPlan().toString()
    )
