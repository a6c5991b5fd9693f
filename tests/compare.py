"""Helpers for comparing results as multisets of rows and running reference SQL."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "bronze_states",
    "landed_snapshots",
    "state_events",
    "legacy_states",
    "area_shapes",
)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with the extracts in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def rows_of(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so rounding errors do not affect the order."""
    if isinstance(result, DataFrame | pa.Table):
        result = zip(*(column.to_pylist() for column in _to_arrow(result).columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_is_close, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order, types and rows all match."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
