"""Enrich sales with historical exchange rates and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from estiva.operators.frames import having_values
from estiva.operators.joins import as_of_join
from estiva.plans.sales.lines import revenue, sale_date, total_revenue
from estiva.plans.web.weather import weather_url


def revenue_in_dollars(sales: DataFrame, dollar_quotes: DataFrame) -> DataFrame:
    """Aggregate revenue per store and day, converted to USD at the latest bid as of each sale.

    Sales from before the first quote have no rate and are counted in ``n_without_rate``.
    """
    columns = ["loja", "sold_at", "quantidade_vendida", "preco_unitario"]
    sales_with_rates = as_of_join(
        having_values(sales, *columns).select(*columns),
        at="sold_at",
        changes=dollar_quotes,
        changed_at="fetched_at",
        tie_break="reply_id",
        value="bid",
    )
    return sales_with_rates.groupBy("loja", sale_date()).agg(
        F.sum(revenue()).alias("revenue_brl"),
        F.sum(revenue().cast("double") / col("bid").cast("double")).alias(
            "revenue_usd"
        ),
        count_if(isnull("bid")).alias("n_without_rate"),
    )


def revenue_by_weather(sales: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Count days with sales and sum their revenue by store and weather (rain, dry or unknown).

    Both sides of the join have one row per store and day, so large stores don't cause skew.
    """
    return (
        having_values(sales, "loja", "sold_at")
        .groupBy("loja", sale_date().alias("day"))
        .agg(total_revenue())
        .withColumn("url", weather_url(col("loja")))
        .join(daily_weather, ["url", "day"], "left")
        .groupBy("loja", coalesce("weather", lit("unknown")).alias("weather"))
        .agg(count("*").alias("n_days"), F.sum("faturamento").alias("faturamento"))
    )
