"""Workbook jobs that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from estiva.functions.values import null_to_empty
from estiva.plans.workbooks.conversion import convert_workbooks
from estiva.plans.workbooks.typed_sheets import publish_first_sheets
from estiva.session import new_run_folder
from estiva.sources.drives import ROOT, ArchivedDrive
from estiva.sources.tables import read_table
from estiva.sources.workbooks import explode_grid_rows, read_sheet_blocks


def _open_workbook_drive(spark: SparkSession, data_dir: str) -> ArchivedDrive:
    return ArchivedDrive(read_table(spark, data_dir, "workbooks"), "xlsx_bytes")


def xlsx_scan_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of each sheet as an array of strings, with formulas unevaluated."""
    return explode_grid_rows(
        read_sheet_blocks(
            _open_workbook_drive(spark, data_dir).all_files(), formulas=True
        )
    )


def filled_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readable sheets' rows with ``''`` for null cells, for tools without null support."""
    rows = xlsx_scan_sheets(spark, data_dir).where(~col("failed"))
    cells = transform("cells", null_to_empty)
    return rows.select("file_id", "sheet_no", "row_no", cells.alias("cells"))


def workbooks_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sheet to a CSV file and return a report with each file's name and text."""
    output = new_run_folder(spark, "converted-sheets")
    sheets = convert_workbooks(_open_workbook_drive(spark, data_dir), ROOT, output)
    return sheets.select("file_id", "sheet_no", "csv_name", "csv_text", "outcome")


def xlsx_first_sheet_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each workbook's first sheet, with inferred column names and types."""
    files = _open_workbook_drive(spark, data_dir).all_files()
    return publish_first_sheets(files, new_run_folder(spark, "typed-sheets"))
