"""Tests that physical query plans scale to large datasets."""

from __future__ import annotations

import re

import pytest

from estiva.discovery import discover_queries
from estiva.operators import frames
from estiva.plans.keys.surrogate import with_surrogate_key
from estiva.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(spark, made_up_tables, capsys):
    def explain(query) -> str:
        query = discover_queries().get(query, query)
        query(spark, made_up_tables["awkward"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "parse_date_multi",
        "lyrics_reply_fields",
        "create_statements",
        "import_column_rules",
    ],
)
def test_row_level_queries_avoid_python_udfs_and_shuffles(plan_of, name):
    plan = plan_of(name)
    assert "Python" not in plan and count_shuffles(plan) == 0


def test_surrogate_key_without_float_columns_avoids_python_udfs(plan_of):
    def build_keyed_orders(spark, data_dir):
        columns = ["cd_cliente", "nome", "ie_ativo", "vlr_total", "criado_em"]
        return with_surrogate_key(read_table(spark, data_dir, "lake_orders"), columns)

    assert "Python" not in plan_of(build_keyed_orders)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("fx_daily_candles")
    assert re.search(
        r"PushedFilters:.*EqualTo\(service,quotes\).*status_code,200", plan
    )
    assert "url" not in re.search("ReadSchema:.*", plan)[0]


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_products_per_store"))


@pytest.mark.parametrize(
    "name",
    [
        "revenue_by_product",
        "product_revenue_pareto",
        "batch_assign",
        "price_outliers",
        "sales_in_dollars",
        "service_outages",
    ],
)
def test_ordered_queries_avoid_single_partition_groups_and_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)
    for partitioning in re.findall(r"windowspecdefinition\(([^()]*)", plan):
        assert "_slice" in partitioning or "_range" in partitioning


def test_skips_repartition_when_file_scan_has_enough_parallelism(plan_of, monkeypatch):
    assert count_shuffles(plan_of("upload_texts")) == 1
    monkeypatch.setattr(frames, "FULL_TASK_BYTES", 1)
    assert (
        count_shuffles(plan_of("upload_texts"))
        == count_shuffles(plan_of("xlsx_scan_sheets"))
        == 0
    )


def test_exchange_rate_join_shuffles_sales_once(plan_of):
    expected_shuffles = 3  # One each for sales, rate periods and totals
    assert count_shuffles(plan_of("sales_in_dollars")) == expected_shuffles


def test_materialized_batches_are_not_reshuffled(plan_of):
    expected_shuffles = 1  # Only the load outcomes need a shuffle
    assert count_shuffles(plan_of("text_csv_load")) == expected_shuffles
