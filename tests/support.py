"""Test helpers for comparing results and inspecting query plans."""

import contextlib
import io
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tablelearn.cli import Job


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_concurrently(
    spark: SparkSession, data_dir: str, jobs: Iterable[Job]
) -> Callable[[Job], pd.DataFrame]:
    """Run jobs concurrently, since small model fits spend most of their time waiting.

    Return a function that retrieves a job's result or re-raises its exception.
    """
    with ThreadPoolExecutor(8) as pool:
        futures = {
            job: pool.submit(
                lambda job: job(spark, data_dir).toArrow().to_pandas(), job
            )
            for job in jobs
        }
    return lambda job: futures[job].result()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, _to_tuples(expected))


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order.

    Floats are compared within ``tolerance``, and NaNs are treated as equal.
    """
    actual = sorted(_to_tuples(df.toArrow()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_binomial(count: int, n: int, p: float) -> None:
    """Assert that ``count`` is within five standard deviations (plus one count) of the binomial mean ``n * p``."""
    assert (
        abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    ), f"{count} of {n} is not {p}"


def values(df: DataFrame, column: str) -> list:
    return df.toArrow()[column].to_pylist()


def collect_by_key(df: DataFrame, *key_cols: str) -> dict[Any, Any]:
    """Collect rows into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[col] for col in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exactly compared values first, so floating-point error does not misalign rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return a == b or (
            len(a) == len(b)
            and all(_is_close(x, y, tolerance) for x, y in zip(a, b, strict=True))
        )
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b
