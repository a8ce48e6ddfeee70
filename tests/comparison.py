"""Helpers for inspecting a job's output and plan and comparing it with the SQL definition."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallylake.sql_definitions import build_definition_sql

# The as-of date hardcoded in the SQL definitions.
LAST_DAY = "2025-06-30"


def expected_rows(
    name: str, input_dir: str | Path, as_of_date: str = LAST_DAY
) -> list[dict]:
    """Run a SQL definition in DuckDB over the tables in ``input_dir``, as of the given date."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        query = build_definition_sql(name).replace(LAST_DAY, as_of_date)
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return [tuple(row.values()) for row in sorted(rows, key=_row_sort_key)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is final if the DataFrame has been executed."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read from files. The plan must have one scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert equal rows and column order, ignoring row order. Only doubles have a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} instead of {list(expected_row)}"
        mismatched_cols = [
            name for name in row if not _values_equal(row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ: {row} instead of {expected_row}"


def assert_matches_definition(df: DataFrame, name: str, input_dir: str | Path) -> None:
    assert_same_rows(collect_rows(df), expected_rows(name, input_dir))


def _row_sort_key(row: dict) -> list:
    return [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row.values()
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
