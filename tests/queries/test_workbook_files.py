"""Compare the workbook queries with results from a minimal reference XLSX reader."""

from __future__ import annotations

import csv
import io
import os

import pyarrow as pa

from estiva.plans.migration import duckdb_sql
from estiva.plans.migration import queries as migration
from estiva.plans.sales import queries as sales
from estiva.plans.workbooks import queries as workbooks
from tests.queries.test_csv_files import parse_sale, store_product_totals, typed_cell
from tests.support import by_hand
from tests.support.awkward_tables import COLUMNS
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


def list_workbooks_in_folder(data_dir, folder: str) -> list:
    return [
        file for file in read_table_rows(data_dir, "workbooks") if file.folder == folder
    ]


def expected_grid_rows(data_dir) -> list[tuple]:
    rows = []
    for file in read_table_rows(data_dir, "workbooks"):
        sheets = by_hand.sheets(file.xlsx_bytes, formulas=True)
        if sheets is None:
            rows.append((file.file_id, -1, None, 0, None, True))
        for sheet_no, (name, grid) in enumerate(sheets or []):
            numbered_rows = [(0, None)] if grid is None else enumerate(grid, start=1)
            rows += [
                (file.file_id, sheet_no, name, row_no, cells, row_no == 0)
                for row_no, cells in numbered_rows
            ]
    return rows


def converted_sheets(data_dir) -> list[tuple]:
    rows = []
    for file in read_table_rows(data_dir, "workbooks"):
        sheets = by_hand.sheets(file.xlsx_bytes, formulas=True)
        if sheets is None:
            rows.append((file.file_id, -1, None, None, "bad_workbook"))
        for sheet_no, (name, grid) in enumerate(sheets or []):
            buffer = io.StringIO()
            csv.writer(buffer).writerows(grid or [])
            result = (None, "bad_sheet") if grid is None else (buffer.getvalue(), "ok")
            csv_name = f"{os.path.splitext(file.file_name)[0]}-{name}.csv"
            rows.append((file.file_id, sheet_no, csv_name, *result))
    return rows


def test_xlsx_scan_sheets(spark, data_dir):
    assert_same_rows(
        workbooks.xlsx_scan_sheets(spark, data_dir), expected_grid_rows(data_dir)
    )


def test_filled_sheet_rows(spark, data_dir):
    expected = [
        (file_id, sheet_no, row_no, [cell or "" for cell in cells])
        for file_id, sheet_no, _, row_no, cells, failed in expected_grid_rows(data_dir)
        if not failed
    ]
    assert_same_rows(workbooks.filled_sheet_rows(spark, data_dir), expected)


def test_workbooks_to_csv(spark, data_dir):
    assert_same_rows(
        workbooks.workbooks_to_csv(spark, data_dir), converted_sheets(data_dir)
    )


def test_xlsx_scan_table(spark, data_dir):
    expected = [
        (file.file_id, row_no, by_hand.day(r["Data"]), r["Produto"], r["Loja"])
        + (by_hand.double(r["Quantidade Vendida"]), by_hand.double(r["Preco Unitario"]))
        for file in list_workbooks_in_folder(data_dir, "Vendas")
        for row_no, r in by_hand.sheet_records(file.xlsx_bytes, first_only=True)
    ]
    assert_same_rows(sales.xlsx_scan_table(spark, data_dir), expected)


def test_workbook_sales_report(spark, data_dir):
    lines = [
        parse_sale(record)
        for file in list_workbooks_in_folder(data_dir, "Vendas")
        for _, record in by_hand.sheet_records(file.xlsx_bytes, first_only=False)
    ]
    assert_same_rows(
        sales.workbook_sales_report(spark, data_dir), store_product_totals(lines)
    )


def test_import_task_manifest(spark, data_dir):
    metadata_rows = [
        (file.file_id, r["table_name"], r["column_name"], r["column_type"])
        for file in list_workbooks_in_folder(data_dir, "Metadados")
        for _, r in by_hand.sheet_records(file.xlsx_bytes, first_only=True)
        if r["table_name"]
    ]
    numbered_rows = [(index, *row[1:]) for index, row in enumerate(metadata_rows)]
    columns = pa.Table.from_struct_array(
        pa.array(numbered_rows, pa.struct(COLUMNS["source_columns"]))
    )
    column_rules = run_sql(
        data_dir, duckdb_sql.IMPORT_COLUMN_RULES, source_columns=columns
    )
    entries = [
        (*row[:2], rule[2])
        for row, rule in zip(metadata_rows, sorted(collect_rows(column_rules)))
    ]
    tasks = by_hand.group_by(
        entries, lambda entry: (entry[0], entry[1].replace("FILE_RAW_", ""))
    )
    expected = []
    for (file_id, task), group in tasks.items():
        source_table = group[0][1]
        select_list = ", ".join(
            expr for _, table, expr in group if table == source_table and expr
        )
        expected.append(
            (
                file_id,
                task,
                task.lower(),
                source_table.lower(),
                "sharepoint",
                select_list,
            )
        )
    assert_same_rows(migration.import_task_manifest(spark, data_dir), expected)


def test_xlsx_first_sheet_typed(spark, data_dir):
    type_validators = {
        "timestamp": lambda cell: isinstance(cell, by_hand.DateCell),
        "bigint": lambda cell: by_hand.whole(cell) is not None,
        "double": lambda c: isinstance(c, by_hand.NumberCell)
        or by_hand.number(c) is not None,
        "boolean": lambda cell: cell.lower() in ("true", "false"),
    }
    expected = []
    for file in read_table_rows(data_dir, "workbooks"):
        _, grid = (by_hand.sheets(file.xlsx_bytes, formulas=False) or [(None, None)])[0]
        for index, (name, *cells) in enumerate(zip(*grid or [])):
            values = [cell for cell in cells if by_hand.clean(cell)]
            data_type = next(
                (
                    t
                    for t, is_valid in type_validators.items()
                    if values and all(map(is_valid, values))
                ),
                "string",
            )
            column_metadata = (index + 1, name or f"Unnamed: {index}", data_type)
            for row_no, cell in enumerate(map(by_hand.clean, cells), start=2):
                timestamp = (
                    by_hand.parse_timestamp(cell) if data_type == "timestamp" else None
                )
                expected.append(
                    (
                        file.file_id,
                        row_no,
                        *column_metadata,
                        *typed_cell(cell, data_type),
                        timestamp,
                    )
                )
    assert_same_rows(workbooks.xlsx_first_sheet_typed(spark, data_dir), expected)
