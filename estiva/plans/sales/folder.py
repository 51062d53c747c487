"""Jobs that process the CSV files uploaded by stores to the shared sales folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from estiva.functions.columns import total
from estiva.functions.dates import parse_date
from estiva.functions.values import as_whole_number
from estiva.operators.frames import having_values
from estiva.operators.ordered import add_row_number
from estiva.plans.sales import lines
from estiva.session import cached, materialize
from estiva.sinks.store import publish
from estiva.sources.drives import Drive
from estiva.sources.files import Location
from estiva.sources.records import (
    field,
    overlong_marker,
    split_by_marker,
    drop_overlong_records,
)

# Input folder for the reports, and the file name keywords that identify sales and returns.
SALES_FOLDER = "Vendas"
SALES_WORD = "Vendas"
RETURNS_WORD = "Devolucoes"


def is_sales_file() -> Column:
    """Check whether the file name (not the path) contains the sales keyword. Case-sensitive."""
    return col("file_name").contains(SALES_WORD)


def is_returns_file() -> Column:
    """Check whether the file name contains the returns keyword but not the sales keyword."""
    return ~is_sales_file() & col("file_name").contains(RETURNS_WORD)


def publish_folder_reports(drive: Drive, location: Location, output: str) -> DataFrame:
    """Entry point: write a folder's three sales ``reports`` and return them in rank order.

    Each file is parsed using its own header. Overlong records are quarantined in ``overlong``.
    """
    records = drive.csv_records(location, SALES_WORD, lines.FIELDS)
    subtotals, overlong = split_by_marker(
        materialize(
            lines.parse_sale_lines(records)
            .groupBy("loja", "produto", overlong_marker())
            .agg(lines.total_quantity(), lines.total_revenue())
        )
    )
    reports = publish(
        output, "reports", build_sales_reports(subtotals), overlong=overlong
    )
    return reports.orderBy("report", "place")


def union_sales_files(drive: Drive, location: Location, output: str) -> DataFrame:
    """Entry point: write a folder's sales files as one typed ``sales`` table.

    Columns are aligned by name. Overlong records are quarantined in ``overlong``.
    """
    records = drive.csv_records(location, SALES_WORD, lines.FIELDS)
    parsed_lines = lines.parse_sale_lines(records).select(
        "file_name",
        "row_no",
        parse_date(field(lines.DATE_HEADER)).alias("sale_date"),
        "produto",
        "loja",
        field(lines.SKU_HEADER).alias("sku"),
        "quantidade_vendida",
        "preco_unitario",
        overlong_marker(),
    )
    with cached(parsed_lines):
        sales, overlong = split_by_marker(parsed_lines)
        return publish(output, "sales", sales, overlong=overlong)


def build_sales_reports(subtotals: DataFrame) -> DataFrame:
    """Compute quantity by product, revenue by product and revenue by store in one aggregation.

    Rows are ``(report, label, total, place)``. Products are ranked by total and stores by name.
    """

    def build_entry(report: str, label_col: str, measure_col: str) -> Column:
        return struct(
            lit(report).alias("report"),
            col(label_col).alias("label"),
            col(measure_col).cast(lines.MONEY_TYPE).alias("measure"),
        )

    entries = array(
        build_entry("quantity_by_product", "produto", "quantidade_vendida"),
        build_entry("revenue_by_product", "produto", "faturamento"),
        build_entry("revenue_by_store", "loja", "faturamento"),
    )
    totals = (
        having_values(subtotals.select(inline(entries)), "label")
        .groupBy("report", "label")
        .agg(total("measure").alias("total"))
    )
    product_total = when(col("report") != "revenue_by_store", col("total"))
    return add_row_number(totals, [product_total.desc(), "label"], by=["report"])


def net_of_returns(records: DataFrame) -> DataFrame:
    """Compute quantity sold, quantity returned and net revenue per product."""
    qty_sold = when(is_sales_file(), col("quantidade_vendida"))
    qty_returned = when(
        is_returns_file(), as_whole_number(field(lines.RETURNED_HEADER))
    )
    net_quantity = coalesce("sold", -col("returned"))
    transactions = lines.parse_sale_lines(
        drop_overlong_records(records.where(is_sales_file() | is_returns_file()))
    ).withColumns({"sold": qty_sold, "returned": qty_returned})
    return (
        having_values(transactions, "produto")
        .groupBy("produto")
        .agg(
            total("sold").alias("qty_sold"),
            total("returned").alias("qty_returned"),
            total(net_quantity * col("preco_unitario")).alias("net_revenue"),
        )
    )
