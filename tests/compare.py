"""Helpers for order-insensitive result comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.schema import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with timestamps as epoch microseconds to avoid time zone effects."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], ordered=False
):
    """Assert that a result has exactly the expected rows."""
    actual, expected = to_tuples(actual), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str, ordered=False
):
    """Assert that a result matches the schema and rows of a DuckDB reference query."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual, to_tuples(expected), ordered)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> list[str]:
    def format_value(value) -> str:
        if isinstance(value, float) and math.isfinite(value):
            value = round(value, 6)
            return str(int(value) if value.is_integer() else value)
        return repr(value)

    return [*map(format_value, row), *map(repr, row)]
