"""Helpers for building small tables and comparing results."""

import math
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.sources.journal import Journal
from tallyfit.sources.tables import SCHEMAS, create_local_dataframe, table_path


def table(spark, name, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def make_lines_df(spark, lines, name="song_lines", file="only") -> DataFrame:
    """Create a DataFrame of raw lines from a single source file, with IDs starting at 1."""
    return table(
        spark,
        name,
        [(line_id, file, line) for line_id, line in enumerate(lines, start=1)],
    )


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by exact-valued columns first so floating-point error can't change the order."""

    def get_sort_key(row):
        exact_values = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=get_sort_key)


def is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            is_close(*x, tolerance) for x in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
    return left == right


def assert_rows(
    result: DataFrame | pa.Table, expected, tolerance: float = 1e-7
) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that the result's columns, types and rows match DuckDB's output for ``sql``."""

    def get_schema(arrow_table):
        types = [
            getattr(type_, "value_type", type_) for type_ in arrow_table.schema.types
        ]
        return list(zip(arrow_table.column_names, types))

    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))


class Stopped(Exception):
    """Raised to simulate an application crash."""


def interrupt_at_commit(commit_number: int, after: bool = False):
    """Return a context manager that crashes a job just before or ``after`` its n-th journal commit."""
    original_record = Journal.record
    commit_counter = count(1)

    def record_or_crash(journal, state):
        should_crash = next(commit_counter) == commit_number
        if after or not should_crash:
            original_record(journal, state)
        if should_crash:
            raise Stopped

    return mock.patch.object(Journal, "record", record_or_crash)
