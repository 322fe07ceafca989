"""Helpers for comparing DataFrames with expected rows and DuckDB reference queries."""

import math
from collections import Counter, namedtuple
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from adledger.plain_sql import with_shared_views


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame has the expected rows, ignoring order and float rounding error."""
    _assert_same_rows(_rows(df.toArrow()), expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_records(sql: str, data_dir: str) -> list[tuple]:
    """Run a query with the shared views available and return its rows as named tuples."""
    table = run_sql(with_shared_views(sql), data_dir)
    return list(map(namedtuple("Record", table.column_names)._make, _rows(table)))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a table has the same column names, types and rows as the query result."""
    expected = run_sql(sql, data_dir)
    assert _schema_string(actual) == _schema_string(expected)
    _assert_same_rows(_rows(actual), _rows(expected))


def _assert_same_rows(actual: Iterable[tuple], expected: Iterable[Sequence]) -> None:
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(expected_rows)


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        (value is not None, value) if not isinstance(value, float) else (2,)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
