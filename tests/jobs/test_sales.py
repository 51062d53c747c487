from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when, xxhash64

from estiva.plans.sales import (
    conditions,
    forecast,
    prices,
    segments,
    star,
    totals,
    workbooks,
)
from estiva.plans.web.weather import classify_daily_weather
from estiva.session import create_local_dataframe, settings
from estiva.sinks.store import Store
from estiva.sources.drives import ROOT, ArchivedDrive
from estiva.sources.tables import SCHEMAS
from tests.sources.test_workbooks import make_file_table
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows, utc
from tests.support.sessions import CLUSTER_LIKE_CONF
from tests.support.xlsx_builder import workbook

NEW_YEAR = utc(2024, 1, 1)


def line(store="Sul", product="Cabo", quantity=1, price=1, sold_at=NEW_YEAR) -> tuple:
    return sold_at, sold_at, store, product, quantity, Decimal(price)


def history(spark, *lines: tuple):
    rows = [(line_id, *values) for line_id, values in enumerate(lines)]
    return create_local_dataframe(spark, rows, SCHEMAS["sales_history"])


def test_abc_class_thresholds_are_inclusive(spark):
    sales = history(
        spark, *[line(product=f"p{price}", price=price) for price in (80, 15, 5, 0, -9)]
    )
    expected = [("p80", 80, 0.8, "A"), ("p15", 15, 0.95, "B"), ("p5", 5, 1.0, "C")]
    assert_same_rows(totals.assign_abc_classes(sales), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_median_price_for_product_spanning_many_partitions(spark):
    sales = history(
        spark, *[line(price=price) for price in range(1, 3001)], line(product="x")
    )
    assert_same_rows(
        prices.compute_median_prices(sales.union(sales.limit(99))),
        [("Cabo", 1500), ("x", 1)],
    )


def test_star_schema_deduplicates_keys_and_reports_names_with_null_key(spark, tmp_path):
    sales = history(spark, line(product=None), line(product="None"), line("漢", "€"))
    facts = star.publish_star_schema(sales, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert facts.count() == 3
    assert_same_rows(
        store.read("products"), [(by_hand.key(name), name) for name in ("None", "€")]
    )
    assert_same_rows(store.read("stores"), [(by_hand.key("Sul"), "Sul")])
    assert_same_rows(store.read("names_without_key"), [("stores", "漢")])


def test_star_schema_with_orphan_foreign_key_is_not_published(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(star, "materialize", lambda df: df.limit(0))
    with pytest.raises(ValueError, match="not in its dimension"):
        star.publish_star_schema(history(spark, line()), str(tmp_path))
    assert Store(spark, str(tmp_path)).current_versions() == []


def test_unreadable_sales_workbooks_are_reported(spark, tmp_path):
    sheet = [
        ["Loja", "Produto", "Quantidade Vendida", "Preco Unitario"],
        ["Sul", "Cabo", 2, 1.5],
    ]
    drive = ArchivedDrive(
        make_file_table(spark, workbook({"bad": "<", "good": sheet}), b""), "content"
    )
    totals_df = workbooks.publish_totals(drive, ROOT, str(tmp_path))
    assert collect_rows(totals_df) == [("Sul", "Cabo", 1, 2, 3)]
    unreadable_df = (
        Store(spark, str(tmp_path)).read("unreadable").select("file_name", "sheet_name")
    )
    assert_same_rows(unreadable_df, [("0.xlsx", "bad"), ("1.xlsx", None)])


def test_forecast_captures_weekly_seasonality_and_growth_without_data_leakage(
    spark, tmp_path
):
    def make_sales(future_factor: int):
        factors = [1] * 98 + [2] * 42 + [future_factor] * 28
        days = [(NEW_YEAR + timedelta(n), factor) for n, factor in enumerate(factors)]
        return history(
            spark, *[line(quantity=f * d.isoweekday(), sold_at=d) for d, f in days]
        )

    period = forecast.ForecastPeriod(
        date(2024, 1, 1), date(2024, 1, 1) + timedelta(139)
    )
    forecasts = collect_rows(
        forecast.publish_backtest(make_sales(2), period, str(tmp_path))
    )
    levels = [quantity / day.isoweekday() for _, day, quantity in forecasts]
    assert levels == pytest.approx([2] * 28)
    metrics = Store(spark, str(tmp_path)).read("error").first()
    assert metrics.rmse < 1e-9 < metrics.weekday_mean_rmse
    rerun_forecasts = collect_rows(
        forecast.publish_backtest(make_sales(50), period, str(tmp_path))
    )
    assert sorted(rerun_forecasts) == sorted(forecasts)


def test_outlier_orders_do_not_inflate_forecast(spark):
    orders = [
        line(quantity=1000, sold_at=NEW_YEAR + timedelta(n)) for n in (115, 125, 135)
    ]
    period = forecast.ForecastPeriod(
        date(2024, 1, 1), date(2024, 1, 1) + timedelta(139)
    )
    forecasts = forecast.forecast_demand(
        forecast.daily_demand(history(spark, *orders)), period
    )
    assert forecasts.where("forecast_qty > weekday_mean").isEmpty()


def test_segmentation_recovers_clusters_regardless_of_partitioning(spark):
    store = col("id") % 40
    true_segment = col("id") % 4
    category = when(F.hash("id") % 3 == 0, pmod(xxhash64("id"), 9)).otherwise(
        true_segment
    )
    sales = spark.range(8000).select(store.cast("string"), concat(category, lit(" x")))
    sales = sales.toDF("loja", "produto")
    assignments = collect_rows(segments.segment_stores(sales))
    assert (
        len({(int(row[0]) % 4, row[2]) for row in assignments})
        == len({row[2] for row in assignments})
        == 4
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(segments.segment_stores(sales.repartition(7)), assignments)


def test_segmentation_handles_fewer_profiles_than_segments(spark):
    sales = history(spark, line("a", "x"), line("b", "X y"), line("c", "z"))
    assignments = sorted(collect_rows(segments.segment_stores(sales, min_lines=1)))
    assert assignments[0][2] == assignments[1][2] != assignments[2][2]
    assert [row[3] for row in assignments] == [0, 0, 0]


def test_distances_are_exact_for_more_than_a_million_categories(spark):
    categories_per_store = 2**19 + 9
    sales = (
        spark.range(2 * categories_per_store)
        .select(F.hex(col("id") % 2), F.hex("id"))
        .toDF("loja", "produto")
    )
    distances = [
        row.distance for row in segments.segment_stores(sales, n_segments=1).collect()
    ]
    assert distances == pytest.approx(
        [(2 * categories_per_store) ** -0.5] * 2, rel=1e-9
    )


def test_revenue_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("1234567890123456.77")
    schema = "loja string, quantidade_vendida bigint, preco_unitario decimal(18,2)"
    quantiles = prices.compute_revenue_quantiles(
        create_local_dataframe(spark, [("a", 1, amount)], schema)
    )
    assert collect_rows(quantiles) == [("a", 1, amount, amount, amount)]


def test_daily_weather_uses_latest_valid_report(spark):
    reports = [
        (utc(2024, 1, 1, 8), 200, "Chuva 5 mm"),
        (utc(2024, 1, 1, 23, 59), 200, "Sol\nChuva 0.0 mm"),
        (utc(2024, 1, 2), 200, "Chuva 0.1 mm"),
        (utc(2024, 1, 2, 9), 500, "Chuva 0 mm"),
        (utc(2024, 1, 3), 200, "Sem Chuva 2 mm"),
    ]
    url = "https://weather.example/S%C3%A3o+Sul"
    responses = [(n, "weather", url, *report, None) for n, report in enumerate(reports)]
    weather = classify_daily_weather(
        create_local_dataframe(spark, responses, SCHEMAS["http_replies"])
    )
    lines = [
        line("São Sul", price=10**day, sold_at=utc(2024, 1, day))
        for day in (1, 2, 2, 3, 4)
    ]
    assert_same_rows(
        conditions.revenue_by_weather(history(spark, *lines), weather).drop("loja"),
        [("dry", 1, 10), ("rain", 1, 200), ("unknown", 2, 11_000)],
    )
