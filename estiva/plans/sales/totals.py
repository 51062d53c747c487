"""Totals and rankings of sale lines.

Names are matched exactly, lines are not deduplicated, and null names are excluded from grouping.
Every job aggregates first, so window functions run over totals rather than raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    month,
    row_number,
    trunc,
    when,
    year,
)

from estiva.operators.frames import having_values, union_all
from estiva.operators.ordered import (
    OrderedGroups,
    group_sum,
    add_row_number,
    running_sum,
)
from estiva.plans.sales.lines import sale_date, total_quantity, total_revenue


def rank_products_by_quantity(sales: DataFrame) -> DataFrame:
    """Rank all products by descending quantity sold, breaking ties by name."""
    totals = having_values(sales, "produto").groupBy("produto").agg(total_quantity())
    return add_row_number(totals, [desc("quantidade_vendida"), "produto"])


def rank_products_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank all products by descending revenue, breaking ties by name."""
    totals = having_values(sales, "produto").groupBy("produto").agg(total_revenue())
    return add_row_number(totals, [desc("faturamento"), "produto"])


def store_revenues(sales: DataFrame) -> DataFrame:
    """Return revenue per store, numbered in name order to match the store chart's axis."""
    return add_row_number(
        having_values(sales, "loja").groupBy("loja").agg(total_revenue()), ["loja"]
    )


def store_product_totals(sales: DataFrame) -> DataFrame:
    """Return the record count, quantity and revenue per store and product."""
    return (
        having_values(sales, "loja", "produto")
        .groupBy("loja", "produto")
        .agg(count("*").alias("n_records"), total_quantity(), total_revenue())
    )


def top_products(sales: DataFrame, per_store: int = 5) -> DataFrame:
    """Return the top ``per_store`` products by revenue for each store.

    Spark applies the limit within every task before the shuffle, so a store with very many
    products sends only a few rows per task to the window.
    """
    revenue_window = Window.partitionBy("loja").orderBy(desc("faturamento"), "produto")
    return (
        store_product_totals(sales)
        .select(
            "loja",
            row_number().over(revenue_window).alias("place"),
            "produto",
            "faturamento",
        )
        .where(col("place") <= per_store)
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per store and UTC month, with month-over-month change and running total."""
    month_number = year("month_start") * 12 + month("month_start")
    month_window = Window.partitionBy("loja").orderBy(month_number)
    revenue = col("faturamento")
    return (
        having_values(sales, "loja", "sold_at")
        .groupBy("loja", trunc(sale_date(), "month").alias("month_start"))
        .agg(total_revenue())
        .withColumns(
            {
                "revenue_change": revenue
                - F.sum(revenue).over(month_window.rangeBetween(-1, -1)),
                "running_total": F.sum(revenue).over(month_window),
            }
        )
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, by cumulative revenue share.

    A product is in class A if higher-ranked products account for less than ``a_percent``, and so
    on. The comparison uses exact amounts rather than the floating-point share.
    """
    revenue = col("faturamento")
    cumulative_revenue = col("so_far")
    grand_total = col("overall")
    totals = having_values(sales, "produto").groupBy("produto").agg(total_revenue())
    preceding_revenue_x100 = (cumulative_revenue - revenue) * 100
    abc_class = (
        when(preceding_revenue_x100 < grand_total * a_percent, "A")
        .when(preceding_revenue_x100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return (
        OrderedGroups.of(totals.where(revenue > 0), order=[revenue.desc(), "produto"])
        .with_columns(so_far=running_sum(revenue), overall=group_sum(revenue))
        .rows()
        .select(
            "produto",
            "faturamento",
            (cumulative_revenue.cast("double") / grand_total.cast("double")).alias(
                "cumulative_share"
            ),
            abc_class.alias("abc_class"),
        )
    )


def build_dashboard_cube(sales: DataFrame) -> DataFrame:
    """Return totals by store and product, by store, by product and overall, labeled by ``grain``.

    Lines with a null store or product count only at grains that don't group by that column.
    The cube runs on pre-aggregated totals to avoid expanding the raw lines fourfold.
    """
    measures = [count("*").alias("n_lines"), total_quantity(), total_revenue()]
    base_totals = sales.groupBy("loja", "produto").agg(*measures)
    # Aggregating no rows gives one row of zeros, so empty input still produces a grand total.
    zero_totals = sales.limit(0).agg(*measures)
    grain = lit(["store_product", "store", "product", "all"])[grouping_id().cast("int")]
    is_valid_key = [
        (grouping(name) == 1) | isnotnull(name) for name in ("loja", "produto")
    ]
    measure_names = ["n_lines", "quantidade_vendida", "faturamento"]
    return (
        union_all([base_totals, zero_totals])
        .cube("loja", "produto")
        .agg(
            grain.alias("grain"),
            (is_valid_key[0] & is_valid_key[1]).alias("is_named"),
            *[F.sum(name).alias(name) for name in measure_names],
        )
        .where("is_named")
        .select("grain", "loja", "produto", *measure_names)
    )
