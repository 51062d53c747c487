"""Helpers for comparing Spark DataFrames with expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from estiva.session import create_local_dataframe
from estiva.sources.tables import SCHEMAS, table_path


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from the given date and time fields."""
    return datetime(*fields, tzinfo=timezone.utc)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timezone-aware timestamps to UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in arrow_table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate the expression for each value, using Spark codegen as a real job would."""
    input_df = create_local_dataframe(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    )
    result_df = input_df.repartition(1).select("position", expression(col("value")))
    return [
        result for _, result in sorted(collect_rows(result_df), key=lambda row: row[0])
    ]


def read_table_rows(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def run_sql(data_dir: str, statement: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for name in SCHEMAS.keys() - overrides.keys():
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {str(actual_row)[:600]}, wanted {str(expected_row)[:600]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list:
    def get_exact_key(value: object) -> tuple:
        if value is None or isinstance(value, float):
            return ()
        return (repr(value),) if isinstance(value, list) else (value,)

    return [
        *map(get_exact_key, row),
        [f"{value:.6e}" for value in row if isinstance(value, float)],
    ]
