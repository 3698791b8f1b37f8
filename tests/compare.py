"""Assertion helpers for comparing Spark results with expected rows and DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def table_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles use a tolerance; NaN equals NaN."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(table_rows(table), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched rows: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def run_sql(archive_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in an archive directory."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.from_arrow(pq.read_table(path)).create(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    actual: DataFrame | pa.Table, archive_dir: str, statement: str
) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the result of a DuckDB statement."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(archive_dir, statement)
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in t.schema] for t in (table, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(table, table_rows(expected))


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (float, int)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, so rounding errors cannot misalign rows."""
    exact_keys = [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]
    float_keys = [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys
