"""Helpers for comparing Spark results with expected rows or DuckDB results over the same tables."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from funnelworks.sources.schemas import SCHEMAS

Result = DataFrame | pa.Table

# Exceptions a read or write can raise, depending on where it fails.
JOB_ERRORS = (OSError, PySparkException, Py4JJavaError)


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": "", "threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples, sorted in an engine-independent order."""
    columns = (
        column.to_pylist(maps_as_pydicts="strict")
        for column in _to_arrow(result).columns
    )
    return _sort_rows(zip(*columns))


def collect_single_row(result: Result) -> dict:
    (row,) = _to_arrow(result).to_pylist()
    return row


def collect_by_key(df: DataFrame, *columns: str) -> dict:
    """Collect the last given column into a dict keyed by the others (as a tuple if there are several)."""
    rows = collect_sorted_rows(df.select(*columns))
    values_by_key = {row[0] if len(columns) == 2 else row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows), "a key is repeated"
    return values_by_key


def assert_rows_equal(actual: Result, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a small tolerance for floats."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b)
    ]
    assert not mismatches[:3], f"{len(mismatches)} rows differ, shown as got and wanted"
    assert (
        actual_rows[len(expected_rows) :][:3] == expected_rows[len(actual_rows) :][:3]
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_duckdb(data_dir, query)
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, collect_sorted_rows(expected))


def _to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(a, b) -> bool:
    if isinstance(a, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, int | float) and not math.isnan(value):
            return (1, round(value, 6))
        return (0, repr(value))

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))
