"""Compare the queries that can be expressed in SQL against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from estiva.llm import duckdb_sql, queries
from estiva.llm.corpus import SCHEMAS
from estiva.sources.tables import table_path
from tests.llm.corpora import sample_dir
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.nearest_embeddings, duckdb_sql.NEAREST_EMBEDDINGS, id="search"
        ),
        pytest.param(
            queries.rule_verdicts, duckdb_sql.TEXT_STATISTICS, id="statistics"
        ),
    ],
)
def test_query_matches_duckdb(spark, query, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(sample_dir(), name)).create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample_dir()).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))
