"""Test that each query expressible in SQL returns the same rows as its reference SQL statement."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import import_module

import pytest

from tests.support.compare import assert_matches_sql

_BATCH_MODULES = (
    "catalog",
    "ingest",
    "preparation",
    "training",
    "comparisons",
    "prediction",
    "evaluation",
    "tuning",
)
_MODULE_PAIRS = [(f"plans.{name}", f"plans.sql.{name}") for name in _BATCH_MODULES] + [
    (f"streaming.{name}", "streaming.sql")
    for name in ("features", "predictions", "lag")
]


def _iter_queries_with_sql() -> Iterator:
    for query_module_name, sql_module_name in _MODULE_PAIRS:
        query_module = import_module(f"pelage.{query_module_name}")
        for name, sql in vars(import_module(f"pelage.{sql_module_name}")).items():
            query = getattr(query_module, name.lower(), None)
            if name[0].isupper() and callable(query):
                yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(_iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)
