"""Row-by-row reference implementation of the workbook jobs, using a different XML parser than the library."""

from __future__ import annotations

import io
import json
import re
import zipfile
from functools import cache, cached_property
from urllib.parse import unquote_plus
from xml.dom import minidom

from clerkwork.operators.workbooks.cleaning import NULL_MARKERS, REPORT_HEADERS
from tests.support.tables import read_rows

METRIC_COLUMNS = ["count", "encounters", "appointments"]


def _text(node, tag: str) -> str:
    elements = [
        element
        for element in node.getElementsByTagName(tag)
        if element.parentNode.tagName != "rPh"
    ]
    return "".join(child.data for element in elements for child in element.childNodes)


def _read_report_sheet(content: bytes | None) -> dict[tuple[int, int], str] | str:
    """Return the report sheet's cell text keyed by (row, column), or an error status if it cannot be read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))

        def read_elements(part: str, tag: str) -> list:
            return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
                tag
            )

        rel_ids = {
            sheet.getAttribute("name"): sheet.getAttribute("r:id")
            for sheet in read_elements("workbook.xml", "sheet")
        }
        if "AutoPopulate" not in rel_ids:
            return "no_sheet"
        relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
        (part,) = (
            rel.getAttribute("Target")
            for rel in relationships
            if rel.getAttribute("Id") == rel_ids["AutoPopulate"]
        )
        shared_strings = (
            read_elements("sharedStrings.xml", "si")
            if "xl/sharedStrings.xml" in archive.namelist()
            else []
        )
        cells = {}
        for cell in read_elements(part, "c"):
            letters, row_number = re.fullmatch(
                "([A-Z]+)([0-9]+)", cell.getAttribute("r")
            ).groups()
            column = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            raw_value, cell_type = _text(cell, "v"), cell.getAttribute("t")
            text_by_type = {
                "e": "",
                "b": str(raw_value == "1"),
                "inlineStr": _text(cell, "t"),
            }
            cells[int(row_number), column] = (
                _text(shared_strings[int(raw_value)], "t")
                if cell_type == "s"
                else text_by_type.get(cell_type, raw_value)
            )
        return cells
    except Exception:
        return "unreadable"


class ReferenceWorkbook:
    def __init__(self, stored_object: dict):
        self.stored = stored_object
        sheet = _read_report_sheet(stored_object["content"])
        self.status, cells = (
            (sheet, []) if isinstance(sheet, str) else ("read", sorted(sheet.items()))
        )
        self.headers = {
            column: text.strip()
            for (row, column), text in cells
            if row == 1 and text.strip()
        }
        self.cells = {
            (row - 2, column): text
            for (row, column), text in cells
            if row > 1 and text not in NULL_MARKERS
        }

        columns: dict[str, int] = {}
        for column, header in self.headers.items():
            columns.setdefault(REPORT_HEADERS.get(header, header), column)
        self.outcome = (
            self.status
            if self.status != "read"
            else "converted" if "ID" in columns else "no_id"
        )
        self.rows = [
            {"row_number": row}
            | {
                name.lower(): self.cells.get((row, columns.get(name)))
                for name in ["ID", *REPORT_HEADERS.values()]
            }
            for row, column in self.cells
            if column == columns.get("ID")
        ]
        self.data_rows = len(self.rows) if self.outcome == "converted" else None


def _parse_object_refs(payload: str | None) -> list[tuple[int, str, str]]:
    try:
        records = list(enumerate(json.loads(payload)["Records"]))
    except (TypeError, KeyError, ValueError):
        return []
    object_refs = []
    for index, record in records:
        match record:
            case {"s3": {"bucket": {"name": str(bucket)}, "object": {"key": str(key)}}}:
                object_refs.append((index, bucket, unquote_plus(key)))
    return object_refs


def flat_output_key(key: str) -> str:
    return "output/" + key.rpartition("/")[2].replace(".xlsx", ".csv")


def find_first_bad_column(row: dict) -> str | None:
    def is_digit_string(name: str, min_length: int, max_length: int) -> bool:
        text = row[name] or ""
        return min_length <= len(text) <= max_length and set(text) <= set("0123456789")

    checks = {
        "id": row["id"].strip(" ") != "",
        "year": is_digit_string("year", 4, 4),
        "month": is_digit_string("month", 1, 2) and 1 <= int(row["month"]) <= 12,
        **{
            name: row[name] is None or is_digit_string(name, 1, 9)
            for name in METRIC_COLUMNS
        },
    }
    return next((name for name, passed in checks.items() if not passed), None)


class ReferenceStore:
    """Parsed workbooks and arrival events from a data directory."""

    def __init__(self, data_dir: str):
        objects = read_rows(data_dir, "stored_objects")
        self.workbooks = {
            (row["bucket"], row["object_key"]): ReferenceWorkbook(row)
            for row in objects
        }
        self.payloads = {
            event["event_id"]: event["payload"]
            for event in read_rows(data_dir, "arrival_events")
        }
        self.records = [
            (event_id, *ref)
            for event_id, payload in self.payloads.items()
            for ref in _parse_object_refs(payload)
        ]
        self.announced = {(bucket, key) for _, _, bucket, key in self.records}

    @cached_property
    def converted_rows(self) -> list[dict]:
        return [
            {"bucket": bucket, "object_key": key} | row
            for (bucket, key), workbook in self.workbooks.items()
            if (bucket, key) in self.announced
            for row in workbook.rows
        ]


get_reference_store = cache(ReferenceStore)
