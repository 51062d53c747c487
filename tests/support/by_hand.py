"""Pure Python reference parsers, written independently of the Spark expressions."""

from __future__ import annotations

import csv
import hashlib
import io
import re
import uuid
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from string import ascii_uppercase, digits
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from estiva.functions.values import NULL_TOKENS

COLUMN_NAMES = [a + b for a in ["", *ascii_uppercase] for b in ascii_uppercase]


class DateCell(str):
    """String value of a date-formatted cell."""


class NumberCell(str):
    """String value of a numeric cell without a date format."""


def group_by(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def clean(text: str | None) -> str | None:
    return None if text in NULL_TOKENS else text


def number(text: str | None) -> Decimal | None:
    is_number = text is not None and re.fullmatch(
        r" *[+-]?\d{1,15}(\.\d+)? *", text, re.ASCII
    )
    return Decimal(text) if is_number else None


def double(text: str | None) -> float | None:
    return None if number(text) is None else float(text)


def whole(text: str | None) -> int | None:
    value = number(text)
    return int(value) if value is not None and value == int(value) else None


def parse_cents(text: str | None) -> int | None:
    value = number(text)
    return (
        None
        if value is None
        else int(value.quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
    )


def cents_to_decimal(amount_in_cents: int | None) -> Decimal | None:
    return None if amount_in_cents is None else Decimal(f"{amount_in_cents}e-2")


def parse_timestamp(
    text: str | None, slashes: str = "%d/%m/%Y", separators: str = " "
) -> datetime | None:
    if text is None or not re.fullmatch(r"[\d/-]+\d([ T]+[\d:]+)?", text, re.ASCII):
        return None
    for date_format in ("%Y-%m-%d", slashes):
        for fmt in (
            date_format,
            *[f"{date_format}{sep}%H:%M:%S" for sep in separators],
        ):
            try:
                return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
            except ValueError:
                continue
    return None


def day(text: str | None) -> date | None:
    return parse_timestamp(text) and parse_timestamp(text).date()


def key(*values: object) -> str | None:
    text = "".join(str(value) for value in values)
    for charset in ("latin-1", "cp1252"):
        if text.encode(charset, "replace").decode(charset) == text:
            return str(
                uuid.UUID(bytes_le=hashlib.md5(text.encode(charset)).digest())
            ).upper()
    return None


def split_into_batches(rows: Sequence, batch_size: int = 100) -> list[list]:
    batch_indices = np.array_split(
        np.arange(len(rows)), max(1, len(rows) // batch_size)
    )
    return [
        [rows[index] for index in indices] for indices in batch_indices if len(indices)
    ]


def csv_table(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and a list of records."""
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def map_fields_by_header(header: Sequence, fields: Sequence) -> dict:
    """Map column names to values, keeping the first duplicate column. Missing fields are null."""
    record = defaultdict(lambda: None)
    for name, field in reversed(list(zip(header, [*fields, *[None] * len(header)]))):
        record[name] = clean(field)
    return record


def csv_records(text: str) -> list[tuple[int, dict]]:
    """Return ``(row_no, record)`` pairs, skipping records with more fields than the header."""
    header, records = csv_table(text)
    numbered_records = enumerate(records, start=1)
    return [
        (n, map_fields_by_header(header, fields))
        for n, fields in numbered_records
        if len(fields) <= len(header)
    ]


def sheets(
    content: bytes, formulas: bool
) -> list[tuple[str, list[list] | None]] | None:
    """Parse a workbook into ``(name, grid)`` pairs. An unreadable sheet or workbook is ``None``."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    parts = {}
    for rel in find_elements("_rels/workbook.xml.rels", "Relationship"):
        rel_type = rel.getAttribute("Type").split("/")[-1]
        parts[rel.getAttribute("Id")] = parts[rel_type] = rel.getAttribute("Target")
    shared_strings = (
        find_elements(parts["sharedStrings"], "si") if "sharedStrings" in parts else []
    )
    styles = find_elements(parts["styles"], "cellXfs")[0].getElementsByTagName("xf")
    is_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )

    def parse_cell(cell: minidom.Element) -> str | None:
        cell_type = cell.getAttribute("t")
        value = _inner_text(cell, "v")
        if formulas and _inner_text(cell, "f"):
            return "=" + _inner_text(cell, "f")
        if cell_type in ("s", "inlineStr"):
            return _inner_text(
                shared_strings[int(value)] if cell_type == "s" else cell, "t"
            )
        if not value or cell_type:
            text_by_type = {
                "b": str(value == "1"),
                "str": value,
                "e": value if formulas else None,
            }
            return text_by_type.get(cell_type)
        serial = float(value)
        if styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId") in (
            "14",
            "22",
            "164",
        ):
            days = serial + (1462 if is_1904 else serial < 60)
            return DateCell(
                datetime(1899, 12, 30) + timedelta(seconds=int(days * 86400 + 0.5))
            )
        return NumberCell(str(serial).removesuffix(".0"))

    def read_grid(sheet: minidom.Element) -> list[list] | None:
        try:
            cells = {
                c.getAttribute("r"): c
                for c in find_elements(parts[sheet.getAttribute("r:id")], "c")
            }
        except ExpatError:
            return None
        width = max(
            (COLUMN_NAMES.index(address.rstrip(digits)) + 1 for address in cells),
            default=0,
        )
        height = max(
            (int(address.lstrip(ascii_uppercase)) for address in cells), default=0
        )
        cell_values = {address: parse_cell(cell) for address, cell in cells.items()}
        return [
            [cell_values.get(f"{x}{y + 1}") for x in COLUMN_NAMES[:width]]
            for y in range(height)
        ]

    return [
        (sheet.getAttribute("name"), read_grid(sheet))
        for sheet in find_elements("workbook.xml", "sheet")
    ]


def sheet_records(content: bytes, first_only: bool) -> Iterator[tuple[int, dict]]:
    """Yield ``(row_no, record)`` pairs from a workbook's readable sheets."""
    for _, grid in (sheets(content, formulas=False) or [])[: 1 if first_only else None]:
        for row_no, cells in enumerate((grid or [])[1:], start=2):
            yield row_no, map_fields_by_header(grid[0], cells)


def compute_depths(parents: dict[object, set]) -> dict[object, int | None]:
    """Compute each node's depth (longest path from a root) in topological order."""
    depths = {}
    while ready := [
        n for n in parents if n not in depths and parents[n] <= depths.keys()
    ]:
        depths |= {
            n: max((depths[p] + 1 for p in parents[n]), default=0) for n in ready
        }
    return {node: depths.get(node) for node in parents}


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> dict[object, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    diff_idx = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[diff_idx + 1 :] == b[diff_idx + 1 :]
        or a[diff_idx:] == b[diff_idx + 1 :]
        or a[diff_idx + 1 :] == b[diff_idx:]
    )


def _inner_text(element: minidom.Element, tag: str) -> str:
    matches = element.getElementsByTagName(tag)
    return "".join(text.data for child in matches for text in child.childNodes)
