"""Build small XLSX files for the tests."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Indices of the cell styles included in every generated workbook.
PLAIN, BUILT_IN_DATE, CUSTOM_DATE, DAYS_AS_NUMBER, RED_NUMBER = range(5)
_STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEETML_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/>
<numFmt numFmtId="166" formatCode="[Red]0.0\\m"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>
<xf numFmtId="166"/></cellXfs></styleSheet>"""


class RawCell(str):
    """What follows a cell's address in its XML, such as ``t="e"><v>#REF!</v>``."""


def build_styled_cell(value: float, style_index: int) -> RawCell:
    """Build a numeric cell with one of the styles above."""
    return RawCell(f's="{style_index}"><v>{value}</v>')


def build_formula_cell(formula: str, cached_value: float | None = None) -> RawCell:
    """Build a formula cell with an optional cached value."""
    return RawCell(
        f"><f>{escape(formula)}</f>"
        + ("" if cached_value is None else f"<v>{cached_value}</v>")
    )


def build_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Build worksheet XML from rows of Python values, omitting ``None`` cells and empty rows."""
    row_elements = []
    for row_no, row in enumerate(rows, start=1):
        cells = [
            f'<c r="{letter}{row_no}" {_serialize_cell_value(value)}</c>'
            for letter, value in zip(ascii_uppercase, row)
            if value is not None
        ]
        if cells:
            row_elements.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def workbook(
    sheets: Mapping[str, str | Sequence[Sequence]],
    strings: str = "",
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file from sheet rows or raw XML. Parts are numbered in reverse sheet order."""
    parts = {
        "styles.xml": _STYLES_XML,
        "strings.xml": f'<sst xmlns="{SPREADSHEETML_NS}">{strings}</sst>',
    }
    relationships = [
        ("s", "styles", "styles.xml"),
        ("t", "sharedStrings", "/xl/strings.xml"),
    ]
    sheets_xml = ""
    for index, (name, content) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        parts[part] = content if isinstance(content, str) else build_sheet_xml(content)
        relationships.append((f"r{index}", "worksheet", part))
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="r{index}"/>'
        )
    parts["_rels/workbook.xml.rels"] = _relations(relationships)
    parts["workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", _relations([("w", "officeDocument", "xl/workbook.xml")])
        )
        for name, text in parts.items():
            archive.writestr(f"xl/{name}", text)
    return content.getvalue()


def _serialize_cell_value(value: object) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{int(value)}</v>'
    if isinstance(value, str):
        text = escape(value).replace("\r", "&#13;")
        return f't="inlineStr"><is><t xml:space="preserve">{text}</t></is>'
    return f"><v>{value}</v>"


def _relations(relationships: Sequence[tuple[str, str, str]]) -> str:
    entries = [
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    ]
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(entries)}</Relationships>'
    )
