"""Parse the cells of a single XLSX workbook as strings. Runs inside the workbook scan tasks."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Maximum sheet dimensions allowed by the XLSX format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_QUOTED_OR_ADDRESS = re.compile(
    r""""[^"]*"|'[^']*'|(?<![\w.])(\$?)([A-Z]{1,3})(\$?)(\d+)(?![\w(!])"""
)


class NumberText(str):
    """String value of a numeric cell."""


class DateText(str):
    """String value of a numeric cell formatted as a date."""


class Workbook:
    """XLSX workbook reader. Any exception indicates a malformed archive or malformed XML."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._relations("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        relationships = self._relations(workbook_part)
        parts = dict(relationships.values())
        root = self._xml(workbook_part)
        self.sheets = [
            (
                sheet.attrib["name"],
                relationships.get(_get_relationship_id(sheet), ("", ""))[1],
            )
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        ]
        self._from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        self._strings = list(
            map(
                _parse_string_item,
                self._xml(parts.get("sharedStrings")).iterfind("{*}si"),
            )
        )
        self._date_styles = _date_styles(self._xml(parts.get("styles")))

    def rows(self, part: str, formulas: bool) -> Iterator[list[str | None]]:
        """Yield a sheet's rows starting at row 1, without padding past each row's last cell.

        With ``formulas``, formula cells return their text prefixed with ``=`` and error cells their
        error code. Otherwise, formula cells return their cached value and error cells ``None``.
        """
        shared_formulas: dict[str, tuple[str, int, int]] = {}
        row_no = n_yielded = 0
        for _, row in ElementTree.iterparse(self._archive.open(part)):
            namespace, brace, tag = row.tag.rpartition("}")
            if tag != "row":
                continue
            namespace += brace
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            cells = []
            for cell in row.iter(namespace + "c"):
                column_no = _column_number(cell.get("r", "")) or column_no + 1
                if not (
                    n_yielded < row_no <= MAX_ROWS and 0 < column_no <= MAX_COLUMNS
                ):
                    raise ValueError(f"a cell is out of place: {cell.get('r')}")
                formula = cell.find(namespace + "f") if formulas else None
                if formula is None:
                    text = self._text(cell, namespace, keep_errors=formulas)
                else:
                    text = _resolve_formula(formula, row_no, column_no, shared_formulas)
                cells += [None] * (column_no - len(cells))
                cells[column_no - 1] = text
            row.clear()
            if cells:
                yield from [[]] * (row_no - n_yielded - 1)
                yield cells
                n_yielded = row_no

    def _text(self, cell: Element, namespace: str, keep_errors: bool) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            inline = cell.find(namespace + "is")
            return None if inline is None else _parse_string_item(inline)
        if not raw_value or (cell_type == "e" and not keep_errors):
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return DateText(
                datetime.fromisoformat(raw_value.rstrip("Z")).isoformat(" ", "seconds")
            )
        if cell_type != "n":
            return raw_value
        if cell.get("s", "0") in self._date_styles:
            return _format_date(raw_value, self._from_1904)
        return _format_number(raw_value)

    def _xml(self, part: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(part))
            if part
            else Element("absent")
        )

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        return {
            rel.get("Id"): (
                posixpath.basename(rel.get("Type", "")),
                posixpath.normpath(
                    posixpath.join("/", folder, rel.get("Target"))
                ).lstrip("/"),
            )
            for rel in self._xml(rels_path)
        }


def _get_relationship_id(sheet: Element) -> str | None:
    return next((value for name, value in sheet.items() if name.endswith("}id")), None)


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that use a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", "")).partition(";")[0]
        is_date[int(num_fmt.get("numFmtId"))] = any(
            letter in code.lower() for letter in "ymdhs"
        )
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _format_number(raw_value: str) -> str:
    number = float(raw_value)
    return NumberText(int(Decimal(repr(number))) if number.is_integer() else number)


def _format_date(raw_value: str, date1904: bool) -> str:
    days = float(raw_value)
    # The 1900 date system wrongly treats 1900 as a leap year, shifting dates after 28 February.
    epoch = (
        datetime(1904, 1, 1)
        if date1904
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return DateText(epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5)))
    except (OverflowError, ValueError):
        return _format_number(raw_value)


def _resolve_formula(
    formula: Element, row_no: int, column_no: int, shared_formulas: dict
) -> str:
    """Return a cell's formula, shifting relative references if it reuses a shared formula."""
    if formula.text or formula.get("si") not in shared_formulas:
        if formula.get("t") == "shared":
            shared_formulas[formula.get("si")] = (formula.text or "", row_no, column_no)
        return "=" + (formula.text or "")
    text, anchor_row, anchor_column = shared_formulas[formula.get("si")]

    def shift_reference(match: re.Match) -> str:
        column_absolute, letters, row_absolute, digits = match.groups()
        if letters is None:
            return match[0]
        column = _column_number(letters) + (
            0 if column_absolute else column_no - anchor_column
        )
        row = int(digits) + (0 if row_absolute else row_no - anchor_row)
        return f"{column_absolute}{_column_letters(column)}{row_absolute}{row}"

    return "=" + _QUOTED_OR_ADDRESS.sub(shift_reference, text)


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _column_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return _column_letters(quotient) + chr(ord("A") + remainder) if number > 0 else ""
