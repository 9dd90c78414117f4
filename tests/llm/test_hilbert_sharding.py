from __future__ import annotations

import datetime
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from pelage.llm import queries
from pelage.llm.hilbert_sharding import hilbert_index, shard_ranges, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, sorted_rows, table

DIMENSIONS = ["source", "lang", "n_chars"]


def corpus() -> list[tuple]:
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *("é" * rng.randint(1, 300) for _ in range(400))]
    rows = [
        (text, rng.choice(["de", "fr", None]), rng.choice([*"abcdefg", "", None]))
        for text in texts
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, *[("same " * 50, "de", "hot")] * 200])
    ]


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are consecutive and start at 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def row_size_bytes(row) -> int:
    return len((row.text or "").encode()) + 8


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 5), (2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.indices([1 << bits] * n_axes).reshape(n_axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_shards_preserve_rows_and_balance_bytes_regardless_of_file_size(
    spark, tmp_path
):
    rows = [*corpus(), corpus()[20]]
    docs_df = documents(spark, rows)
    sharded_df = write_shards(docs_df, str(tmp_path / "run[1]"), DIMENSIONS, 7)
    assert sorted_rows(sharded_df.drop("shard", "slot")) == sorted_rows(docs_df)
    actual = sharded_df.collect()
    shard_sizes = np.array(
        [sum(map(row_size_bytes, group_by_shard(actual)[shard])) for shard in range(7)]
    )
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(
        map(row_size_bytes, actual)
    )

    small_files_df = write_shards(
        sharded_df.repartition(5),
        str(tmp_path / "small"),
        DIMENSIONS,
        7,
        file_bytes=9000,
    )
    assert sorted_rows(small_files_df) == sorted_rows(sharded_df)
    files = list((tmp_path / "small").glob("*/*.parquet"))
    assert len(files) == 21 and all(
        (np.diff(pq.read_table(file)["slot"]) == 1).all() for file in files
    )


def test_balances_shards_by_row_count(spark, tmp_path):
    rows = [*corpus(), (-1, "long " * 400_000)]
    shards = group_by_shard(
        write_shards(
            documents(spark, rows), str(tmp_path / "out"), DIMENSIONS, 24, "rows"
        ).collect()
    )
    assert sorted(shards) == list(range(24)) and {
        len(shard_rows) for shard_rows in shards.values()
    } == {25, 26}


@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_with_duplicate_ids_are_distributed_evenly(spark, tmp_path, doc_id):
    docs_df = documents(
        spark, [(doc_id, f"text {i:03}", "de", "hot") for i in range(120)]
    )
    shards = group_by_shard(
        write_shards(docs_df, str(tmp_path / "out"), DIMENSIONS, 6).collect()
    )
    assert [len(shard_rows) for shard_rows in shards.values()] == [20] * 6


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    days = [
        datetime.date(2020, 1, 1) + datetime.timedelta(offset) for offset in range(32)
    ]
    rows = [
        (32 * x + y, "text", 1.5**x, day)
        for x in range(32)
        for y, day in enumerate(days)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, rating double, day date")
    shard_bounds = shard_ranges(
        write_shards(docs_df, str(tmp_path / "out"), ["rating", "day"], 16),
        ["rating", "day"],
    ).collect()
    assert all(
        sum(bounds.min_day <= day <= bounds.max_day for bounds in shard_bounds) == 4
        for day in days
    )
    assert all(
        sum(bounds.min_rating <= 1.5**x <= bounds.max_rating for bounds in shard_bounds)
        == 4
        for x in range(32)
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(n_rows)])
    assert (
        len(
            group_by_shard(
                write_shards(docs_df, str(tmp_path / "out"), DIMENSIONS, 24).collect()
            )
        )
        == n_rows
    )


def test_query_reports_sizes_and_checksums_of_written_rows(spark, sample):
    actual = queries.hilbert_shards(spark, sample).collect()
    docs = queries.read_corpus_table(spark, sample, "documents").collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (d.doc_id, row_size_bytes(d), zlib.crc32(d.text.encode())) for d in docs
    )
    assert sorted(group_by_shard(actual)) == list(range(24))
