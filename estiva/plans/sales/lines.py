"""Sale line parsing and column expressions shared by all sources.

Columns keep the stores' Portuguese names: ``loja`` (store), ``produto`` (product),
``quantidade_vendida`` (quantity sold), ``preco_unitario`` (unit price), ``faturamento`` (revenue).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from estiva.functions.columns import total
from estiva.functions.dates import utc_date
from estiva.functions.values import as_number, as_whole_number
from estiva.sources.records import Fields

MONEY_TYPE = "decimal(38,2)"
PRICE_TYPE = "decimal(18,2)"

# The header names in sales files and sheets.
DATE_HEADER = "Data"
PRODUCT_HEADER = "Produto"
STORE_HEADER = "Loja"
SKU_HEADER = "SKU"
QUANTITY_HEADER = "Quantidade Vendida"
RETURNED_HEADER = "Quantidade Devolvida"
PRICE_HEADER = "Preco Unitario"

FIELDS = Fields(PRODUCT_HEADER, STORE_HEADER, QUANTITY_HEADER, PRICE_HEADER)


def revenue() -> Column:
    """Return quantity times unit price, exact to the cent, or null if either is null."""
    return col("quantidade_vendida") * col("preco_unitario")


def sale_date() -> Column:
    """Return the UTC date of the sale."""
    return utc_date(col("sold_at")).alias("sale_date")


def total_quantity() -> Column:
    """Sum the quantity sold, returning 0 if there are no non-null values."""
    return total("quantidade_vendida").alias("quantidade_vendida")


def total_revenue() -> Column:
    """Sum the revenue, returning 0 if there are no non-null values."""
    return total(revenue()).cast(MONEY_TYPE).alias("faturamento")


def distinct_lines(sales: DataFrame, *columns: str) -> DataFrame:
    """Select and deduplicate ``line_id`` and ``columns``. POS terminals resend exact duplicates."""
    return sales.select("line_id", *columns).distinct()


def parse_sale_lines(records: DataFrame) -> DataFrame:
    """Add typed sale line columns to file records. Values that fail to parse become null."""
    return FIELDS.locate(records).withColumns(
        {
            "produto": FIELDS[PRODUCT_HEADER],
            "loja": FIELDS[STORE_HEADER],
            "quantidade_vendida": as_whole_number(FIELDS[QUANTITY_HEADER]),
            "preco_unitario": as_number(FIELDS[PRICE_HEADER], PRICE_TYPE),
        }
    )
