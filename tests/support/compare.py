"""Helpers to run DuckDB SQL on a data directory and compare tables, ignoring row order."""

from __future__ import annotations

from itertools import zip_longest

import duckdb
import pyarrow as pa
import pytest

from ticketmill.expected import expand_includes
from ticketmill.sources.datasets import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(expand_includes(sql)).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[dict]:
    return run_sql(sql, data_dir).to_pylist()


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as tuples sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, allowing a small tolerance for floats only."""
    for actual_row, expected_row in zip_longest(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == (
            expected_row
            and {name: _approx_if_float(value) for name, value in expected_row.items()}
        )


def _row_sort_key(row: dict) -> list[str]:
    """Build a sort key from the non-null, non-float values, which always include a row key."""
    return [
        repr(row[name])
        for name in sorted(row)
        if not isinstance(row[name], float | None)
    ]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-13) if isinstance(value, float) else value
