"""Weather for store towns. Reports are plain text with a rainfall line like ``Chuva 1.4 mm``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from estiva.functions.dates import utc_date
from estiva.functions.urls import build_url
from estiva.operators.frames import having_values
from estiva.operators.versions import get_last_per_key
from estiva.sources import http

SERVICE = "weather"
WEATHER_URL = "https://weather.example/"

_RAIN_LINE_PATTERN = r"(?:\A|\n)Chuva (\d+(?:\.\d+)?) mm(?:\r?\n|\z)"


def weather_url(town: Column, base_url: str = WEATHER_URL) -> Column:
    """Build the report URL for a town. The service expects spaces encoded as ``+``."""
    return build_url(base_url, town, space="+")


def build_weather_requests(sales: DataFrame, base_url: str = WEATHER_URL) -> DataFrame:
    """Build one ``(loja, url)`` row per store. Stores are named after their towns."""
    stores = having_values(sales, "loja").select("loja").distinct()
    return stores.withColumn("url", weather_url(col("loja"), base_url))


def fetch_store_forecasts(
    sales: DataFrame, client: http.Client, base_url: str = WEATHER_URL
) -> DataFrame:
    """Fetch each store's forecast. If a request fails, ``outcome`` gives the failure type."""
    return client.fetch(build_weather_requests(sales, base_url)).select(
        "loja",
        "url",
        "status_code",
        http.outcome().alias("outcome"),
        http.payload().alias("forecast"),
    )


def classify_daily_weather(
    responses: DataFrame, base_url: str = WEATHER_URL
) -> DataFrame:
    """Label each URL and UTC day ``rain`` or ``dry`` from its latest report with a rainfall line."""
    rainfall_mm = regexp_extract("body", _RAIN_LINE_PATTERN, 1)
    is_report = col("url").startswith(base_url) & http.is_ok() & (rainfall_mm != "")
    reports = responses.where(is_report).select(
        "url",
        utc_date(col("fetched_at")).alias("day"),
        *http.REPLY_ORDER,
        when(rainfall_mm.rlike("[1-9]"), "rain").otherwise("dry").alias("weather"),
    )
    return get_last_per_key(reports, ["url", "day"], http.REPLY_ORDER).drop(
        *http.REPLY_ORDER
    )
