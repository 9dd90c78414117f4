"""Helpers for comparing results while ignoring row order."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    result: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, allowing floats to differ by ``tolerance``.

    Rows are aligned by sorting first on the non-float columns, which must match exactly.
    """
    float_mask = [dtype in ("double", "float") for _, dtype in result.dtypes]

    def sort_key(row: tuple) -> tuple:
        values = [(value is not None, 0 if value is None else value) for value in row]
        return [
            value for value, is_float in zip(values, float_mask) if not is_float
        ], values

    actual_rows = sorted(collect_rows(result), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    assert len(actual_rows) == len(expected_rows)
    assert all(len(row) == len(float_mask) for row in expected_rows)
    for name, is_float, actual_col, expected_col in zip(
        result.columns, float_mask, zip(*actual_rows), zip(*expected_rows)
    ):
        if is_float:
            assert [v is None for v in actual_col] == [
                v is None for v in expected_col
            ], name
            actual_col, expected_col = np.array(actual_col, float), np.array(
                expected_col, float
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            mismatches = [
                (a, b)
                for a, b, x, y in zip(
                    actual_rows, expected_rows, actual_col, expected_col
                )
                if x != y
            ]
            assert not mismatches[:3], name


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
