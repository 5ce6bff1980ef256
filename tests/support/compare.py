"""Helpers for comparing results regardless of row order and floating-point summation order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns, with nulls first."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance=1e-9,
) -> None:
    """Assert that the rows match, ignoring order.

    An expected table must have the same column names and types; expected dicts may have extra keys.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        columns = {
            field.name: pa.array([row[field.name] for row in expected], field.type)
            for field in actual.schema
        }
        expected = pa.table(columns)
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        if not _columns_match(left, right, tolerance):
            pairs = zip(left.to_pylist(), right.to_pylist())
            row_index = next(
                i for i, pair in enumerate(pairs) if not _values_match(*pair, tolerance)
            )
            actual_row = actual.slice(row_index, 1).to_pylist()
            expected_row = expected.slice(row_index, 1).to_pylist()
            raise AssertionError(
                f"{field.name} differs:\n  got    {actual_row}\n  wanted {expected_row}"
            )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _columns_match(
    left: pa.ChunkedArray, right: pa.ChunkedArray, tolerance: float
) -> bool:
    if not pa.types.is_floating(left.type):
        return left.equals(right)
    all_close = np.allclose(
        left.to_numpy(),
        right.to_numpy(),
        rtol=tolerance,
        atol=tolerance,
        equal_nan=True,
    )
    return all_close and left.is_null().equals(right.is_null())


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right
