"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same archive."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logtimeline.queries.definitions import with_shared_views
from logtimeline.sources.archive import SCHEMAS


def run_sql(archive: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(archive, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(archive: str, query: str) -> list[tuple]:
    """Run a query with the shared views in scope and return its sorted rows."""
    return _to_sorted_rows(run_sql(archive, with_shared_views(query)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with naive UTC timestamps regardless of system time zone."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_matches_sql(df: DataFrame, archive: str, statement: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(run_sql(archive, statement))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_sorted_rows(actual), _to_sorted_rows(expected))
    return len(actual)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=_null_safe_sort_key),
        sorted(expected, key=_null_safe_sort_key),
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-13, abs_tol=1e-9)
    return got == wanted


def _normalize_types(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in _normalize_types(table).columns)),
        key=_null_safe_sort_key,
    )


def _null_safe_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
