"""Tests that queries have the declared schema and unique key and match ``duckdb_sql`` results."""

from __future__ import annotations

import tomllib
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from estiva.discovery import Query, discover_queries
from tests.support.compare import assert_same_rows, collect_rows, run_sql

SHAPES = tomllib.loads(Path(__file__).with_name("shapes.toml").read_text())

ORDERED_QUERIES = {
    "qty_by_product",
    "revenue_by_product",
    "revenue_by_store",
    "lines_by_revenue",
}


def get_reference_sql(query: Query) -> str | None:
    module_name = query.__module__.replace("queries", "duckdb_sql")
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


def assert_expected_shape(name: str, result: pa.Table) -> None:
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    schema_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    assert schema_ddl.split() == SHAPES[name]["columns"].split()
    if key_columns := SHAPES[name]["key"]:
        assert len(set(collect_rows(result.select(key_columns)))) == len(result)


@pytest.mark.parametrize(
    "name", [n for n, query in discover_queries().items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = discover_queries()[name]
    expected = run_sql(data_dir, get_reference_sql(query))
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    if name in SHAPES:
        assert_expected_shape(name, actual)
    if name in ORDERED_QUERIES:
        assert collect_rows(actual) == collect_rows(expected)
    else:
        assert_same_rows(actual, collect_rows(expected))


@pytest.mark.parametrize(
    "name", [n for n in SHAPES if not get_reference_sql(discover_queries()[n])]
)
def test_query_without_reference_sql_has_expected_schema_and_unique_key(
    spark, made_up_tables, name
):
    assert_expected_shape(
        name, discover_queries()[name](spark, made_up_tables["awkward"]).toArrow()
    )
