"""Parse cell values from an XLSX file. All further processing happens in Spark."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from zipfile import ZipFile

Cells = list[str | None]

_MAX_COLUMNS = 16_384
# Built-in number format IDs for dates, times and durations, mapped to abbreviated format codes.
_BUILT_IN_FORMATS = {
    **dict.fromkeys(["14", "15", "16", "17", "22"], "d"),
    **dict.fromkeys(["18", "19", "20", "21", "45", "47"], "h"),
    "46": "[h]",
}
# Display-only parts of a format code: quoted text, bracketed modifiers and escaped characters.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[(?![hms]+\])[^\]]*\]|\\.')
_SECONDS_PER_DAY = 86_400


class Workbook:
    """An XLSX reader that returns raw values as strings. With ``dates``, date and time cells become ISO strings.

    Exceptions that the ZIP reader or XML parser raises for a malformed file propagate to the caller.
    """

    def __init__(self, content: bytes, dates: bool = False):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_path = self._links("").get("officeDocument", "xl/workbook.xml")
        workbook = self._xml(workbook_path)
        rels = self._links(workbook_path)
        self._ns = workbook.tag.removesuffix("workbook")
        self.sheet_paths = {
            sheet.get("name"): rels.get(rel_id)
            for sheet in workbook.iter(f"{self._ns}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self._strings = [
            self._text(item) for item in self._elements(rels.get("sharedStrings"), "si")
        ]
        self._date_styles = (
            self._find_date_styles(rels["styles"]) if dates and "styles" in rels else {}
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iter(f"{self._ns}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self, sheet: str) -> dict[int, Cells]:
        """Return the cells of each non-empty row, keyed by row number and starting at column A.

        Missing, empty and error cells are None. Formatting-only cells do not extend the sheet.
        """
        if self.sheet_paths[sheet] is None:
            raise KeyError(f"The part that holds sheet {sheet} is missing")
        rows: dict[int, Cells] = {}
        row_number = 0
        for row in self._elements(self.sheet_paths[sheet], "row"):
            row_number = int(row.get("r") or row_number + 1)
            column = 0
            for cell in row:
                column = _column_number(cell.get("r", "")) or column + 1
                if value := self._value(cell):
                    cells = rows.setdefault(row_number, [])
                    cells += [None] * (column - len(cells))
                    cells[column - 1] = value
        return rows

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._ns}is")))
        raw_value = cell.findtext(f"{self._ns}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "n" and cell.get("s") in self._date_styles:
            return self._date_text(raw_value, self._date_styles[cell.get("s")])
        return raw_value

    def _text(self, item: ElementTree.Element) -> str:
        """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
        return "".join(
            part.findtext(f"{self._ns}t", "")
            for part in (item, *item.findall(f"{self._ns}r"))
        )

    def _date_text(self, serial: str, format_code: str) -> str:
        """Format an Excel serial date. Durations do not wrap at 24 hours, and times keep any date component."""
        try:
            seconds = round(float(serial) * _SECONDS_PER_DAY)
            timestamp = self._day_zero + timedelta(seconds=seconds)
        except (ValueError, OverflowError):
            return serial
        if re.search("[dy]", format_code) or (
            seconds >= _SECONDS_PER_DAY and "[" not in format_code
        ):
            return timestamp.isoformat(" ").removesuffix(" 00:00:00")
        minutes, second = divmod(abs(seconds), 60)
        return f"{'-' * (seconds < 0)}{minutes // 60:02}:{minutes % 60:02}:{second:02}"

    def _find_date_styles(self, path: str) -> dict[str, str]:
        """Map the index of each date or time cell style to its format code, with literals stripped."""
        styles = self._xml(path)
        formats = _BUILT_IN_FORMATS | {
            custom.get("numFmtId"): _FORMAT_LITERALS.sub(
                "", custom.get("formatCode", "").lower()
            )
            for custom in styles.iterfind("{*}numFmts/{*}numFmt")
        }
        codes = (
            formats.get(style.get("numFmtId"), "")
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index): code
            for index, code in enumerate(codes)
            if re.search(r"[dyhs\[]", code)
        }

    def _links(self, part: str) -> dict[str, str]:
        """Return the existing relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        parts = set(self._archive.namelist())
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        rels = {}
        for rel in self._xml(rels_path) if rels_path in parts else ():
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            if target in parts:
                rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type", ""))] = (
                    target
                )
        return rels

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _elements(self, path: str | None, name: str) -> Iterator[ElementTree.Element]:
        """Stream the ``name`` elements of a part without holding the whole document in memory."""
        tag = self._ns + name
        for _, element in (
            ElementTree.iterparse(self._archive.open(path)) if path else ()
        ):
            if element.tag == tag:
                yield element
                element.clear()


def _column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for ``A7``, 27 for ``AA7`` and 0 for an empty address."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"Not a cell address: {address}")
    return number
