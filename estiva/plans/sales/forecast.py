"""Forecast each store's daily demand from its own history.

The forecast is the store's weekday mean, scaled by the ratio of recent to long-run weekly demand.
The recent level is the long-run mean clamped between the second-lowest and second-highest recent
weekly totals, which makes it robust to noise and occasional large orders. All stores are fitted in
a single integer aggregation, so the result is deterministic.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    when,
)

from estiva.functions.columns import total
from estiva.operators.frames import having_values
from estiva.plans.sales.lines import sale_date
from estiva.sinks.store import Store

log = logging.getLogger(__name__)

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class ForecastPeriod:
    """Inclusive training date range and the forecast horizon in days."""

    first_day: date
    last_day: date
    horizon: int = 28
    recent_weeks: int = 6

    def __post_init__(self) -> None:
        if not 3 <= self.recent_weeks <= self.n_days // DAYS_PER_WEEK:
            raise ValueError(
                "the training days must cover the recent weeks, at least three"
            )

    @property
    def n_days(self) -> int:
        """The number of training days."""
        return (self.last_day - self.first_day).days + 1


def daily_demand(sales: DataFrame) -> DataFrame:
    """Sum positive quantities per store and UTC day. A missing day means zero demand."""
    return (
        having_values(sales, "loja", "sold_at")
        .where(col("quantidade_vendida") > 0)
        .groupBy("loja", sale_date().alias("day"))
        .agg(F.sum("quantidade_vendida").alias("demand"))
    )


def forecast_demand(demand: DataFrame, period: ForecastPeriod) -> DataFrame:
    """Return ``forecast_qty`` and the ``weekday_mean`` baseline per store and forecast date."""
    days_ago = datediff(lit(period.last_day), "day")

    def sum_demand_if(condition: Column) -> Column:
        return total(when(condition, col("demand"))).cast("double")

    # Weekdays are indexed by the number of days before the last training day.
    weekday_means = [
        sum_demand_if(days_ago % DAYS_PER_WEEK == weekday)
        / len(range(weekday, period.n_days, DAYS_PER_WEEK))
        for weekday in range(DAYS_PER_WEEK)
    ]
    weekly_totals = [
        sum_demand_if(floor(days_ago / DAYS_PER_WEEK) == n)
        for n in range(period.recent_weeks)
    ]
    models = (
        demand.where(col("day").between(period.first_day, period.last_day))
        .groupBy("loja")
        .agg(
            array(*weekday_means).alias("weekday_means"),
            array(*weekly_totals).alias("recent_weeks"),
            (F.sum("demand") / period.n_days * DAYS_PER_WEEK).alias("usual_week"),
        )
        .withColumn("scale", _recent_scale(col("recent_weeks"), col("usual_week")))
    )
    weekday_mean = col("weekday_means")[pmod(-col("ahead"), lit(DAYS_PER_WEEK))]
    days_ahead = sequence(lit(1), lit(period.horizon))
    return models.withColumn("ahead", explode(days_ahead)).select(
        "loja",
        date_add(lit(period.last_day), "ahead").alias("forecast_date"),
        (weekday_mean * col("scale")).alias("forecast_qty"),
        weekday_mean.alias("weekday_mean"),
    )


def evaluate_forecast(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of the weekday mean baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - coalesce("demand", lit(0)), 2)))

    actual = demand.withColumnRenamed("day", "forecast_date")
    return forecasts.join(actual, ["loja", "forecast_date"], "left").agg(
        rmse("forecast_qty").alias("rmse"),
        rmse("weekday_mean").alias("weekday_mean_rmse"),
    )


def publish_backtest(
    sales: DataFrame, period: ForecastPeriod, output: str
) -> DataFrame:
    """Write ``forecasts`` for the holdout period and their ``error``; return the forecasts."""
    demand = daily_demand(sales)
    holdout = demand.where(col("day") > period.last_day)
    with Store(sales.sparkSession, output).new_version() as version:
        version.write(forecasts=forecast_demand(demand, period))
        version.write(error=evaluate_forecast(version.read("forecasts"), holdout))
    log.info("error on the held-back days: %s", version.read("error").first().asDict())
    return version.read("forecasts").drop("weekday_mean")


def _recent_scale(weekly_totals: Column, long_run_mean: Column) -> Column:
    sorted_totals = sort_array(weekly_totals)
    second_lowest = element_at(sorted_totals, 2)
    second_highest = element_at(sorted_totals, -2)
    return least(greatest(long_run_mean, second_lowest), second_highest) / long_run_mean
