from __future__ import annotations

import pytest

from estiva.session import create_local_dataframe
from estiva.sources.workbooks import (
    CELLS_PER_BLOCK,
    explode_grid_rows,
    read_sheet_blocks,
    unreadable,
)
from estiva.sources.xlsx import Workbook
from tests.support import xlsx_builder as build
from tests.support.compare import assert_same_rows
from tests.support.xlsx_builder import (
    RawCell,
    build_formula_cell,
    build_styled_cell,
    workbook,
)


def read(sheet, formulas: bool = True, **options) -> list[list]:
    reader = Workbook(workbook({"only": sheet}, **options))
    return list(reader.rows(reader.sheets[0][1], formulas))


def make_file_table(spark, *contents: bytes):
    files = [
        (file_id, f"{file_id}.xlsx", content)
        for file_id, content in enumerate(contents)
    ]
    return create_local_dataframe(
        spark, files, "file_id int, file_name string, content binary"
    )


def test_numbers_use_shortest_decimal_representation():
    raw_values = ["2.7000000000000002", "3.0", "-0", "1E+23", "0.1"]
    cells = [RawCell(f"><v>{value}</v>") for value in raw_values]
    assert read([cells]) == [["2.7", "3", "0", "1" + "0" * 23, "0.1"]]


@pytest.mark.parametrize(
    ("cell", "from_1904", "text"),
    [
        (build_styled_cell(45323, build.CUSTOM_DATE), False, "2024-02-01 00:00:00"),
        (
            build_styled_cell(45323 - 1462, build.CUSTOM_DATE),
            True,
            "2024-02-01 00:00:00",
        ),
        (
            build_styled_cell(45306.75208333333, build.BUILT_IN_DATE),
            False,
            "2024-01-15 18:03:00",
        ),
        (build_styled_cell(59, build.CUSTOM_DATE), False, "1900-02-28 00:00:00"),
        (build_styled_cell(61, build.CUSTOM_DATE), False, "1900-03-01 00:00:00"),
        (build_styled_cell(10**9, build.CUSTOM_DATE), False, "1000000000"),
        (build_styled_cell(5, build.DAYS_AS_NUMBER), False, "5"),
        (build_styled_cell(5, build.RED_NUMBER), False, "5"),
        (RawCell('t="d"><v>2024-02-01T08:30:00Z</v>'), False, "2024-02-01 08:30:00"),
    ],
)
def test_detects_and_formats_date_cells(cell, from_1904, text):
    assert read([[cell]], from_1904=from_1904) == [[text]]


def test_rich_text_runs_are_concatenated_without_phonetic_hints():
    shared_strings = "<si><t/></si><si><r><t>東</t></r><r><rPr/><t>京</t></r><rPh><t>x</t></rPh></si>"
    assert read(
        [[RawCell('t="s"><v>1</v>'), RawCell('t="s"><v>0</v>')]], strings=shared_strings
    ) == [["東京", ""]]


def test_reads_formulas_and_errors_as_text_or_values():
    row = [
        build_formula_cell("1+2", 3),
        build_formula_cell("A1"),
        RawCell('t="e"><v>#REF!</v>'),
        False,
    ]
    assert read([row]) == [["=1+2", "=A1", "#REF!", "False"]]
    assert read([row], formulas=False) == [["3", None, None, "False"]]


def test_shared_formula_shifts_relative_references():
    anchor_cell = RawCell(
        '><f t="shared" si="0" ref="A1:B3">LOG10(Z9)+$C1+C$1&amp;"D4"+\'Q1\'!A1</f>'
    )
    rows = read([[anchor_cell], [], [None, RawCell('><f t="shared" si="0"/>')]])
    assert rows[2][1] == "=LOG10(AA11)+$C3+D$1&\"D4\"+'Q1'!B3"


def test_reads_rows_and_cells_without_addresses():
    cells = "<c><v>1</v></c><c/><c><v>2</v></c>"
    sheet = (
        f"<worksheet><sheetData><row/><row>{cells}</row><row/></sheetData></worksheet>"
    )
    assert read(sheet) == [[], ["1", None, "2"]]


@pytest.mark.parametrize("held_cells", [100, 10**6])
def test_multi_block_sheet_preserves_row_numbers(spark, monkeypatch, held_cells):
    monkeypatch.setattr("estiva.sources.workbooks.MAX_HELD_CELLS", held_cells)
    n_rows = CELLS_PER_BLOCK
    content = workbook({"long": [[n] for n in range(1, n_rows)] + [[n_rows, "wide"]]})
    rows_df = explode_grid_rows(
        read_sheet_blocks(make_file_table(spark, content))
    ).select("row_no", "cells")
    expected = [
        (n, [str(n), "wide" if n == n_rows else None]) for n in range(1, n_rows + 1)
    ]
    assert_same_rows(rows_df, expected)


def test_reports_corrupt_files_and_sheets_without_dropping_valid_sheets(spark):
    # These files are corrupted on purpose.
    row_out_of_range = '<worksheet><row r="9999999"><c><v>1</v></c></row></worksheet>'
    invalid_string_index = [[RawCell('t="s"><v>9</v>')]]
    corrupt_workbook = workbook(
        {
            "cut": "<worksheet>",
            "index": invalid_string_index,
            "far": row_out_of_range,
            "ok": [[1]],
        }
    )
    blocks_df = read_sheet_blocks(make_file_table(spark, b"<html>", corrupt_workbook))
    failures_df = unreadable(blocks_df).select("file_id", "sheet_no", "sheet_name")
    assert_same_rows(
        failures_df, [(0, -1, None), (1, 0, "cut"), (1, 1, "index"), (1, 2, "far")]
    )
    assert_same_rows(
        explode_grid_rows(blocks_df).where("NOT failed"),
        [(1, 3, "ok", 1, ["1"], False)],
    )
