"""Price analytics on sale lines: outliers, revenue quantiles and price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    ln,
    regr_intercept,
    regr_slope,
    shiftright,
    when,
)

from estiva.operators.frames import having_values
from estiva.operators.joins import salted_join
from estiva.operators.ordered import OrderedGroups, group_sum, running_sum
from estiva.plans.sales.lines import distinct_lines, revenue
from estiva.session import materialize

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's exact lower median price over deduplicated lines.

    The median is derived from cumulative counts of distinct prices, which avoids collecting all
    of a product's prices in one partition.
    """
    priced_lines = distinct_lines(
        having_values(sales, "produto", "preco_unitario"), "produto", "preco_unitario"
    )
    count = col("count")
    cumulative_count = col("so_far")
    median_rank = shiftright(col("n_lines") + 1, 1)
    return (
        OrderedGroups.of(
            priced_lines.groupBy("produto", "preco_unitario").count(),
            ["preco_unitario"],
            by=["produto"],
        )
        .with_columns(so_far=running_sum(count), n_lines=group_sum(count))
        .rows()
        .where(
            (cumulative_count - count < median_rank) & (median_rank <= cumulative_count)
        )
        .select("produto", col("preco_unitario").alias("median_price"))
    )


def find_price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Find distinct lines priced more than ``factor`` times above or below the product's median."""
    price = col("preco_unitario")
    median = col("median_price")
    priced_lines = having_values(sales, "produto", "preco_unitario").select(
        "line_id", "produto", price
    )
    medians = materialize(compute_median_prices(sales).where(median > 0))
    return (
        salted_join(priced_lines, medians, ["produto"])
        .where((price > median * factor) | (price * factor < median))
        .transform(distinct_lines, "produto", "preco_unitario", "median_price")
    )


def compute_revenue_quantiles(sales: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles of line revenue per store, exact to the cent.

    Like the median price, they are derived from cumulative counts of distinct amounts.
    """
    count, amount = col("count"), col("amount")
    counts = (
        having_values(sales, "loja", "quantidade_vendida", "preco_unitario")
        .groupBy("loja", revenue().alias("amount"))
        .count()
    )
    percentiles = [
        F.min(when(100 * col("so_far") >= percent * col("n_lines"), amount)).alias(name)
        for name, percent in PERCENTILES.items()
    ]
    return (
        OrderedGroups.of(counts, ["amount"], by=["loja"])
        .with_columns(so_far=running_sum(count), n_lines=group_sum(count))
        .rows()
        .groupBy("loja", "n_lines")
        .agg(*percentiles)
    )


def estimate_elasticities(sales: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit an OLS regression of log quantity on log price per product, over deduplicated lines.

    The slope is the percentage change in quantity for a one percent increase in price. Products
    with too few lines or a constant price or quantity have no meaningful fit and are excluded.
    """
    quantity = col("quantidade_vendida")
    price = col("preco_unitario")
    valid_sales = sales.where(isnotnull("produto") & (quantity > 0) & (price > 0))
    has_variance = (F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))
    return (
        distinct_lines(valid_sales, "produto", "quantidade_vendida", "preco_unitario")
        .groupBy("produto")
        .agg(
            F.count("*").alias("n_lines"),
            regr_slope(ln(quantity), ln(price)).alias("elasticity"),
            regr_intercept(ln(quantity), ln(price)).alias("intercept"),
            has_variance.alias("varies"),
        )
        .where(col("varies") & (col("n_lines") >= min_lines))
        .drop("varies")
    )
