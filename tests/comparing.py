"""Helpers for inspecting results, plans and output files, and comparing results with DuckDB."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from claimsift.equivalent_sql import build_equivalent_sql
from claimsift.schemas import TABLES

# Run timestamp columns, which the equivalent SQL cannot reproduce.
RUN_TIMESTAMP_COLUMNS = {"flagged_at", "scored_at", "loaded_at", "processed_at"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(
    data_dir: str, sql_name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Return the rows of ``query``, with the named equivalent SQL available as the CTE ``result``."""
    return (
        connect(data_dir)
        .sql(f"WITH result AS ({build_equivalent_sql(sql_name)}) {query}")
        .fetchall()
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples, with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Map each data file under ``directory`` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql_name: str) -> None:
    """Assert that ``df`` has the same columns and rows as the named equivalent SQL."""
    connection = connect(data_dir)
    expected = connection.sql(build_equivalent_sql(sql_name))
    columns = [
        name
        for name in df.columns
        if name in expected.columns or name not in RUN_TIMESTAMP_COLUMNS
    ]
    assert columns == expected.columns
    assert_same_rows(collect_rows(df, *columns), expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [float(f"{value:.7g}") for value in floats], floats
