"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tranchebook.sources.schemas import TABLES
from tranchebook.statements import render_statement


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str, **settings: str) -> pa.Table:
    """Render the SQL statement ``name`` and run it in DuckDB."""
    return run_sql(render_statement(name, **settings), data_dir)


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, nulls first, by exact values and then by doubles, which may differ slightly."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        double_keys = [
            float(f"{value:.9g}") if isinstance(value, float) else -math.inf
            for value in row
        ]
        return [exact_keys, double_keys]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
