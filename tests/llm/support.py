"""Small corpora and plain versions of the operators. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": ["sk", "or", "vin", "hal", "bjø", "ru", "ne", "stad"],
    "south": ["la", "mi", "ção", "te", "por", "ia", "do", "que"],
    "east": ["ка", "ли", "но", "ст", "ра", "ви", "ме", "до"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO",
    "123 456 !!!",
    "a b c \x00 d\x1ce",
    "É é 🦊 İ",
]
CONFLICTING_COLUMN_NAMES = (
    "id size score kept label row cell tile salt band copy copies fingerprint original component_id "
    "rejected_id source_key draw target position run tie held_out training block is_query vector"
).split()


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("unrelated") for name in CONFLICTING_COLUMN_NAMES}
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, n_partitions: int = 3
) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, schema).repartition(n_partitions)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return table(spark, padded_rows, DOCUMENT_SCHEMA, n_partitions)


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def run_duckdb_query(data_dir: str, table_name: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return sorted(conn.sql(query).fetchall(), key=repr)


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return each node's degree and the minimum ID in its connected component, in ``ids`` order."""
    degrees, components = [0] * len(ids), list(ids)
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            min_id, max_id = sorted([components[i], components[j]])
            if min_id != max_id:
                components = [
                    min_id if component == max_id else component
                    for component in components
                ]
    return list(zip(degrees, components))
