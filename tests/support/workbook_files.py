"""Helpers for building small XLSX files."""

from __future__ import annotations

import io
import json
import zipfile
from dataclasses import dataclass
from urllib.parse import quote_plus
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Style 1 is a built-in date, style 2 a custom datetime, and style 3 a number with a "days" suffix.
# Style 4 is a built-in time of day, style 5 a custom time of day, and style 6 a duration.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
<numFmt numFmtId="165" formatCode='[Red]0" days"'/><numFmt numFmtId="166" formatCode="h:mm"/>
<numFmt numFmtId="167" formatCode="[h]:mm"/></numFmts>
<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="20"/><xf numFmtId="166"/>
<xf numFmtId="167"/></cellXfs></styleSheet>"""

HEADERS = [
    "ID",
    "Org Name",
    "Calendar Month",
    "Calendar Year",
    "Count of Unique",
    "Total Number of Encounters",
    "Total Appointments Recorded",
]


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


ERROR_CELL = RawCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>")
FORMULA_CELL = RawCell("", "<f>6*7</f><v>42</v>")
RICH_CELL = RawCell(
    't="inlineStr"', "<is><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></is>"
)


def make_styled_cell(value: float, style: int) -> RawCell:
    return RawCell(f's="{style}"', f"<v>{value}</v>")


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _links(targets: list[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'


def workbook(**sheets: list[list] | str) -> bytes:
    """Build an XLSX workbook from sheets given as lists of rows or as raw row XML.

    ``None`` cells and empty rows are omitted.
    """
    shared_strings: dict[str, int] = {}

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            value = RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        elif isinstance(value, bool):
            value = RawCell('t="b"', f"<v>{value:d}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{cell_ref}" {value.attributes}>{value.content}</c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{_get_column_letters(index)}{row_number}", value)
            for index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/styles.xml": _STYLES_XML,
    }
    for index, rows in enumerate(sheets.values()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(*numbered_row) for numbered_row in enumerate(rows, 1)
            )
        )
        parts[f"xl/worksheets/s{index}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    strings_xml = "".join(
        f"<si><t>{escape(text, {chr(13): '&#13;'})}</t></si>" for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>'
    )
    sheet_targets = [
        ("worksheet", f"worksheets/s{index}.xml") for index in range(len(sheets))
    ]
    shared_targets = [
        ("sharedStrings", "/xl/sharedStrings.xml"),
        ("styles", "styles.xml"),
    ]
    parts["xl/_rels/workbook.xml.rels"] = _links(sheet_targets + shared_targets)

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_s3_event_record(bucket: str, key: str) -> dict:
    return {
        "s3": {"bucket": {"name": bucket}, "object": {"key": quote_plus(key, safe="/")}}
    }


def make_s3_event_payload(*records) -> str:
    return json.dumps({"Records": records})
