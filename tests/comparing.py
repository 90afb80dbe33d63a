"""Compare Spark results with DuckDB results or with a test's expected rows."""

import datetime
import decimal
import math
from collections.abc import Iterable

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from clustercost.sources import schemas
from clustercost.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run a query in DuckDB over the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: pyarrow.Table | DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC and decimals as ints or floats."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().simpleString()


def assert_same_rows(
    actual: pyarrow.Table | DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert that a result's columns and rows match a DuckDB query over the same tables."""
    expected = run_sql(sql, data_dir)
    assert allow_empty or expected.num_rows > 0, "an empty result would prove nothing"
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_same_rows(actual, collect_rows(expected))


def _normalize_value(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.12g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(left, right) -> bool:
    if (
        left is None
        or right is None
        or not (isinstance(left, float) or isinstance(right, float))
    ):
        return left == right
    return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
