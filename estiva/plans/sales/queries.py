"""Entry points that run the sales jobs on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from estiva.plans.sales import (
    audit,
    conditions,
    folder,
    forecast,
    lines,
    prices,
    segments,
    spellings,
    stacking,
    star,
    totals,
    workbooks,
)
from estiva.plans.web import quotes, weather
from estiva.session import new_run_folder
from estiva.sinks.store import publish
from estiva.sources.drives import ArchivedDrive
from estiva.sources.tables import read_table

BACKTEST = forecast.ForecastPeriod(
    first_day=date(2024, 1, 1), last_day=date(2024, 12, 3)
)


def _read_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_history")


def _csv_drive(spark: SparkSession, data_dir: str) -> ArchivedDrive:
    return ArchivedDrive(read_table(spark, data_dir, "sales_files"), "csv_text")


def _workbook_drive(spark: SparkSession, data_dir: str) -> ArchivedDrive:
    return ArchivedDrive(read_table(spark, data_dir, "workbooks"), "xlsx_bytes")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each sale line."""
    revenue = lines.revenue().alias("faturamento")
    return _read_sales_history(spark, data_dir).select(
        "line_id", "loja", "produto", revenue
    )


def lines_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all sale lines by revenue descending, with nulls last."""
    return line_revenue(spark, data_dir).orderBy(
        desc_nulls_last("faturamento"), "line_id"
    )


def qty_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by quantity sold."""
    return totals.rank_products_by_quantity(_read_sales_history(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by revenue."""
    return totals.rank_products_by_revenue(_read_sales_history(spark, data_dir))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store, sorted by name, for the store chart."""
    return totals.store_revenues(_read_sales_history(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top five products by revenue."""
    return totals.top_products(_read_sales_history(spark, data_dir))


def monthly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly revenue, month-over-month change and running total."""
    return totals.monthly_revenue(_read_sales_history(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return totals.assign_abc_classes(_read_sales_history(spark, data_dir))


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard cube: totals by store and product with all subtotals."""
    cube = totals.build_dashboard_cube(_read_sales_history(spark, data_dir))
    return publish(new_run_folder(spark, "dashboard"), "dashboard", cube)


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema with GUID keys and return its fact table."""
    return star.publish_star_schema(
        _read_sales_history(spark, data_dir), new_run_folder(spark, "star")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines priced far from the product's median, e.g. by a misplaced decimal point."""
    return prices.find_price_outliers(_read_sales_history(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of line revenue per store."""
    return prices.compute_revenue_quantiles(_read_sales_history(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    return prices.estimate_elasticities(_read_sales_history(spark, data_dir))


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a product name to its canonical name."""
    return spellings.group_similar_names(_read_sales_history(spark, data_dir))


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand per store for the last four weeks of 2024, trained on earlier days."""
    output = new_run_folder(spark, "forecast")
    return forecast.publish_backtest(
        _read_sales_history(spark, data_dir), BACKTEST, output
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four segments by product mix."""
    return segments.segment_stores(_read_sales_history(spark, data_dir))


def sales_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily store revenue in USD, using the latest quote as of each sale."""
    dollar_quotes = quotes.extract_valid_quotes(
        read_table(spark, data_dir, "http_replies"), quotes.USD_BRL_PAIR
    )
    return conditions.revenue_in_dollars(
        _read_sales_history(spark, data_dir), dollar_quotes
    )


def sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's revenue on rainy and dry days."""
    daily_weather = weather.classify_daily_weather(
        read_table(spark, data_dir, "http_replies")
    )
    return conditions.revenue_by_weather(
        _read_sales_history(spark, data_dir), daily_weather
    )


def sales_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three reports for the drive's sales folder."""
    output = new_run_folder(spark, "sales-report")
    return folder.publish_folder_reports(
        _csv_drive(spark, data_dir), folder.SALES_FOLDER, output
    )


def csv_scan_by_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sales files in the drive's sales folder and publish them as one typed table."""
    output = new_run_folder(spark, "stacked-sales")
    return folder.union_sales_files(
        _csv_drive(spark, data_dir), folder.SALES_FOLDER, output
    )


def csv_stack_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sales files, keeping all their columns, and publish them as one table."""
    output = new_run_folder(spark, "stacked-files")
    return stacking.union_all_columns(
        _csv_drive(spark, data_dir), folder.SALES_FOLDER, output
    )


def sales_net_of_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product, net of the returns in the same folder."""
    return folder.net_of_returns(
        _csv_drive(spark, data_dir).csv_records(folder.SALES_FOLDER)
    )


def sales_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file on the drive for data quality issues and whether the report includes it."""
    return audit.audit_files(_csv_drive(spark, data_dir).all_files())


def resent_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales files that duplicate an earlier file and are double-counted in the report."""
    files = _csv_drive(spark, data_dir).files(folder.SALES_FOLDER)
    return audit.find_duplicate_files(files.where(folder.is_sales_file()))


def xlsx_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first sheets of the sales workbooks as one typed table."""
    drive = _workbook_drive(spark, data_dir)
    output = new_run_folder(spark, "workbook-sales")
    return workbooks.publish_first_sheets(drive, folder.SALES_FOLDER, output)


def workbook_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish totals by store and product across all sheets of the sales workbooks."""
    drive = _workbook_drive(spark, data_dir)
    output = new_run_folder(spark, "workbook-totals")
    return workbooks.publish_totals(drive, folder.SALES_FOLDER, output)
