"""Helpers for comparing Spark results against DuckDB queries and expected rows."""

import math
from collections.abc import Callable, Iterable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tillworks.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``input_dir`` registered as views."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return conn


def assert_matches_sql(df: DataFrame, input_dir: Path | str, sql: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    with connect(input_dir) as conn:
        expected = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_rows(df, expected_rows)
    return len(expected_rows)


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match ``expected``, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error can only reorder otherwise tied rows."""
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    float_values = [
        (index, round(value, 6))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_values, float_values


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's DuckDB reference query, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def query(input_dir: Path | str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``input_dir``."""
    with connect(input_dir) as conn:
        return conn.sql(sql).df()
