"""Test the workbook queries against a pure Python reference implementation, since SQL cannot express them."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from clerkwork.queries import workbooks
from tests.support.compare import assert_rows
from tests.support.plain_workbooks import (
    METRIC_COLUMNS,
    ReferenceStore,
    find_first_bad_column,
    flat_output_key,
    get_reference_store,
)
from tests.support.workbook_files import HEADERS


@pytest.fixture
def plain(data_dir) -> ReferenceStore:
    return get_reference_store(data_dir)


def test_arrival_event_records(result_of, plain):
    expected = [
        (*record, record[3].rpartition("/")[2], flat_output_key(record[3]))
        for record in plain.records
    ]
    assert_rows(result_of(workbooks.arrival_event_records), expected)


def test_events_without_a_record_are_rejected(result_of, plain):
    expected = set(plain.payloads) - {record[0] for record in plain.records}
    assert_rows(
        result_of(workbooks.arrival_event_rejects).select("event_id"), zip(expected)
    )


def test_sheet_cells(result_of, plain):
    expected = [
        (*key, row, column, workbook.headers.get(column), value)
        for key, workbook in plain.workbooks.items()
        for (row, column), value in workbook.cells.items()
    ]
    assert_rows(result_of(workbooks.workbook_sheet_cells), expected)


def test_header_check(result_of, plain):
    expected = []
    for key, workbook in plain.workbooks.items():
        headers = list(workbook.headers.values())
        header_issues = (
            "|".join(header for header in HEADERS if header not in headers),
            "|".join(header for header in headers if header not in HEADERS),
            len(headers) - len(set(headers)),
        )
        expected.append(
            (
                *key,
                workbook.status,
                *(header_issues if workbook.status == "read" else [None] * 3),
            )
        )
    assert_rows(result_of(workbooks.workbook_header_check), expected)


def test_column_types(result_of, plain):
    type_patterns = {
        "boolean": "True|False",
        "bigint": r"-?\d{1,18}",
        "double": r"-?\d+(\.\d+)?([eE][-+]?\d+)?",
        "string": ".*",
    }
    values_by_column = defaultdict(list)
    for key, workbook in plain.workbooks.items():
        for (_, column), value in workbook.cells.items():
            values_by_column[(*key, column, workbook.headers.get(column))].append(value)

    def matches_all(pattern: str, values: list[str]) -> bool:
        return all(
            re.fullmatch(pattern, value, re.ASCII | re.DOTALL) for value in values
        )

    expected = [
        (
            *column,
            len(values),
            next(
                dtype
                for dtype, pattern in type_patterns.items()
                if matches_all(pattern, values)
            ),
        )
        for column, values in values_by_column.items()
    ]
    assert_rows(result_of(workbooks.workbook_column_types), expected)


def test_csv_conversion(result_of, plain):
    expected = [tuple(row.values()) for row in plain.converted_rows]
    assert_rows(result_of(workbooks.workbook_csv_conversion), expected)


def test_conversion_receipts(result_of, plain):
    converted_keys = {
        key
        for key, workbook in plain.workbooks.items()
        if workbook.outcome == "converted"
    }
    expected = [
        (
            (
                event_id,
                record_index,
                key,
                200,
                f"uploaded csv file location - {flat_output_key(key)}",
            )
            if (bucket, key) in converted_keys
            else (event_id, record_index, key, None, None)
        )
        for event_id, record_index, bucket, key in plain.records
    ]
    receipts_df = result_of(workbooks.workbook_conversion_receipts)
    assert_rows(receipts_df.drop("body"), expected)
    assert all(
        (row.body and json.loads(row.body)) == row.message
        for row in receipts_df.collect()
    )


def test_backfill(result_of, plain):
    expected = [
        (
            *key,
            None if content is None else len(content),
            workbook.outcome,
            workbook.data_rows,
        )
        for key, workbook in plain.workbooks.items()
        for content in [workbook.stored["content"]]
        if key[1].lower().endswith(".xlsx") and key not in plain.announced
    ]
    assert_rows(result_of(workbooks.workbook_backfill), expected)


def test_streamed_arrivals(result_of, plain):
    outcomes = {
        key: (workbook.outcome, workbook.data_rows)
        for key, workbook in plain.workbooks.items()
    }
    expected = [
        (*key, *outcomes.get(key, ("missing", None))) for key in plain.announced
    ]
    assert_rows(result_of(workbooks.stream_workbook_arrivals), expected)


def test_row_quarantine(result_of, plain):
    expected = [
        (row["bucket"], row["object_key"], row["row_number"], column, row[column])
        for row in plain.converted_rows
        if (column := find_first_bad_column(row))
    ]
    assert_rows(result_of(workbooks.report_row_quarantine), expected)


def submissions(reference_store: ReferenceStore) -> dict[tuple, list[dict]]:
    """Group valid rows by site and month, oldest submission first, with metrics cast to integers."""

    def get_sort_key(row: dict) -> tuple:
        key = (row["bucket"], row["object_key"])
        return (
            reference_store.workbooks[key].stored["stored_at"],
            key,
            row["row_number"],
        )

    rows_by_site_month = defaultdict(list)
    for row in sorted(reference_store.converted_rows, key=get_sort_key):
        if not find_first_bad_column(row):
            metrics = {name: row[name] and int(row[name]) for name in METRIC_COLUMNS}
            rows_by_site_month[row["id"], int(row["year"]), int(row["month"])].append(
                row | metrics
            )
    return rows_by_site_month


def test_report_table(result_of, plain):
    output_columns = ["name", *METRIC_COLUMNS, "bucket", "object_key"]
    expected = [
        (*site_month, *map(rows[-1].get, output_columns))
        for site_month, rows in submissions(plain).items()
    ]
    assert_rows(result_of(workbooks.report_table_upsert), expected)


def test_restatements(result_of, plain):
    expected = [
        (*site_month, len(rows), metric, rows[0][metric], rows[-1][metric])
        for site_month, rows in submissions(plain).items()
        for metric in METRIC_COLUMNS
        if rows[0][metric] != rows[-1][metric]
    ]
    assert_rows(result_of(workbooks.report_restatements), expected)


def test_missing_months(result_of, plain):
    months_by_site = defaultdict(set)
    for row in plain.converted_rows:
        if not find_first_bad_column(row) and row["year"] != "0000":
            months_by_site[row["id"]].add(int(row["year"]) * 12 + int(row["month"]) - 1)

    def get_month_start(month_index: int) -> date:
        return date(month_index // 12, month_index % 12 + 1, 1)

    expected = [
        (
            site,
            get_month_start(prev_month + 1),
            get_month_start(next_month - 1),
            next_month - prev_month - 1,
        )
        for site, months in months_by_site.items()
        for prev_month, next_month in pairwise(sorted(months))
        if next_month - prev_month > 1
    ]
    assert_rows(result_of(workbooks.report_missing_months), expected)
