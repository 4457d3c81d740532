"""Helpers for comparing Spark results with each other and with DuckDB results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardflow.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples."""
    return _sort_rows([tuple(row) for row in df.select(*columns or "*").collect()])


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert Counter(actual.collect()) == Counter(expected.collect())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _normalize_schema(actual) == _normalize_schema(expected), set(
        _normalize_schema(actual)
    ) ^ set(_normalize_schema(expected))
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_rows(actual), _rows(expected), strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "local time"
        return str(data_type).removeprefix("large_").removesuffix("_view")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return _sort_rows(
        list(zip(*(column.to_pylist() for column in columns), strict=True))
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value):
        if value is None:
            return (False, 0)
        return (True, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-14) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
