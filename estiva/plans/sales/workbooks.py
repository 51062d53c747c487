"""Ingest the sales workbooks sent by stores. Formula cells are read as their cached values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estiva.functions.dates import parse_date
from estiva.functions.values import as_number
from estiva.plans.sales import lines
from estiva.plans.sales.totals import store_product_totals
from estiva.session import checkpoint
from estiva.sinks.store import publish
from estiva.sources.drives import Drive
from estiva.sources.files import Location
from estiva.sources.records import field
from estiva.sources.workbooks import (
    read_sheet_blocks,
    extract_sheet_records,
    unreadable,
)


def publish_first_sheets(drive: Drive, location: Location, output: str) -> DataFrame:
    """Write each workbook's first sheet to one typed ``sales`` table; list ``unreadable`` files."""
    blocks = checkpoint(read_sheet_blocks(drive.files(location), first_only=True))
    sales = extract_sheet_records(blocks).select(
        "file_id",
        "row_no",
        parse_date(field(lines.DATE_HEADER)).alias("sale_date"),
        field(lines.PRODUCT_HEADER).alias("produto"),
        field(lines.STORE_HEADER).alias("loja"),
        as_number(field(lines.QUANTITY_HEADER)).alias("quantidade_vendida"),
        as_number(field(lines.PRICE_HEADER)).alias("preco_unitario"),
    )
    return publish(output, "sales", sales, unreadable=unreadable(blocks))


def publish_totals(drive: Drive, location: Location, output: str) -> DataFrame:
    """Write ``totals`` by store and product across all sheets; list ``unreadable`` files."""
    blocks = checkpoint(read_sheet_blocks(drive.files(location)))
    totals = store_product_totals(lines.parse_sale_lines(extract_sheet_records(blocks)))
    return publish(output, "totals", totals, unreadable=unreadable(blocks))
