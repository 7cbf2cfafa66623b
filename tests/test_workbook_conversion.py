from __future__ import annotations

import errno
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from clerkwork.operators.workbooks.arrivals import (
    parse_object_events,
    find_rejected_events,
)
from clerkwork.operators.workbooks.cleaning import SheetLayout
from clerkwork.plans.report_store import ReportStore
from clerkwork.plans.sheet_export import SheetExporter
from clerkwork.plans.workbook_conversion import WorkbookConverter
from clerkwork.queries.workbooks import workbook_csv_typed_export
from clerkwork.runtime.files import FolderFiles
from clerkwork.sources.object_stores import FolderStore, TableStore
from clerkwork.sources.sheets import BLOCK_ROWS
from clerkwork.sources.xlsx import Workbook
from tests.support import workbook_files as xlsx
from tests.support.compare import assert_rows
from tests.support.plain_workbooks import get_reference_store
from tests.support.tables import table


def objects(spark, contents: dict[str, bytes | None]):
    """Create a DataFrame of objects in the bucket ``in``, stored on consecutive days."""
    rows = [
        {
            "bucket": "in",
            "object_key": key,
            "stored_at": datetime(2024, 1, day),
            "content": content,
        }
        for day, (key, content) in enumerate(contents.items(), 1)
    ]
    return table(spark, "stored_objects", rows)


def events(spark, *payloads: str | None):
    received_at = datetime(2024, 2, 1)
    rows = [
        {"event_id": event_id, "received_at": received_at, "payload": payload}
        for event_id, payload in enumerate(payloads)
    ]
    return table(spark, "arrival_events", rows)


def create_s3_events(spark, *keys: str):
    return events(
        spark,
        *(
            xlsx.make_s3_event_payload(xlsx.make_s3_event_record("in", key))
            for key in keys
        ),
    )


def read_output_files(base_dir: Path) -> list[tuple[str, str]]:
    return sorted(
        (path.name, path.read_bytes().decode())
        for path in (base_dir / "output").rglob("*")
        if path.is_file()
    )


def test_reads_raw_cell_values():
    cells = [
        " a ",
        1.5,
        True,
        None,
        xlsx.ERROR_CELL,
        xlsx.FORMULA_CELL,
        xlsx.RICH_CELL,
        xlsx.make_styled_cell(45000, 1),
    ]
    rows = Workbook(
        xlsx.workbook(Other=[["x"]], Data=[[], cells, [None] * 27 + [False]])
    ).rows("Data")
    assert rows == {
        2: [" a ", "1.5", "True", None, None, "42", "rich ", "45000"],
        3: [None] * 27 + ["False"],
    }


def test_rows_and_cells_without_a_reference_are_positioned_sequentially():
    xml = '<row r="2"><c r="B2"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert Workbook(xlsx.workbook(Data=xml)).rows("Data") == {
        2: [None, "1", "2"],
        3: ["3"],
    }


def test_empty_formatted_cells_do_not_extend_sheet():
    formatted_cell = xlsx.RawCell('s="1"', "")
    assert Workbook(xlsx.workbook(Data=[[1, formatted_cell], [formatted_cell]])).rows(
        "Data"
    ) == {1: ["1"]}


def test_csv_preserves_sheet_content_and_is_overwritten_on_rerun(spark, tmp_path):
    sheet = [
        ["Note", " ID ", "Org Name\n", None, "Name"],
        ['a,"b"', 1, " padded ", "N/A", "two\r\nlines"],
        ["no id", "null"],
        [],
        [None, 3, None, None, None, "beyond"],
    ]
    expected = (
        "row_number,Note,ID,Name,Unnamed: 3,Name.1,Unnamed: 5\n"
        '0,"a,""b""",1," padded ",,"two\r\nlines",\n'
        "3,,3,,,,beyond\n"
    )
    for other_id in (7, 8):
        other_workbook = xlsx.workbook(AutoPopulate=[["ID"], [other_id]])
        store = TableStore(
            objects(
                spark,
                {
                    "a/r.xlsx": xlsx.workbook(AutoPopulate=sheet),
                    "b/r.xlsx": other_workbook,
                },
            )
        )
        converter = WorkbookConverter(spark, store, str(tmp_path))
        converter.handle_arrivals(
            create_s3_events(spark, "a/r.xlsx", "b/r.xlsx", "b/r.xlsx", "gone.xlsx")
        )
        assert read_output_files(tmp_path) == [
            ("r.csv", f"row_number,ID\n0,{other_id}\n"),
            ("r.csv", expected),
        ]

    outcomes_df = converter.outcomes.read().select("object_key", "outcome", "data_rows")
    assert_rows(
        outcomes_df,
        [
            ("a/r.xlsx", "converted", 2),
            ("b/r.xlsx", "converted", 1),
            ("gone.xlsx", "missing", None),
        ],
    )
    receipts = converter.receipts.read().collect()
    assert sorted(receipt.event_id for receipt in receipts) == [0, 1, 2, 3]
    assert all(
        (tmp_path / receipt.csv_path).is_file()
        for receipt in receipts
        if receipt.status_code
    )


def test_multi_block_sheet_preserves_all_rows_in_order(spark, tmp_path):
    num_rows = 11 * BLOCK_ROWS
    store = TableStore(
        objects(
            spark,
            {
                "r.xlsx": xlsx.workbook(
                    Sites=[["Key"], *([key] for key in range(num_rows))]
                )
            },
        )
    )
    converter = WorkbookConverter(
        spark, store, str(tmp_path), SheetLayout("Sites", "Key", renames={})
    )
    outcomes_df = converter.handle_arrivals(create_s3_events(spark, "r.xlsx"))
    assert read_output_files(tmp_path) == [
        (
            "r.csv",
            "row_number,Key\n" + "".join(f"{key},{key}\n" for key in range(num_rows)),
        )
    ]
    assert (
        outcomes_df.first().data_rows
        == converter.read_rows(outcomes_df).filter("key = row_number").count()
        == num_rows
    )


def test_converts_workbooks_from_folder_store(spark, tmp_path):
    valid_workbook = xlsx.workbook(AutoPopulate=[["ID"], [1]])
    files = dict.fromkeys(
        ["in/known.xlsx", "in/a b/_r+%.XLSX", "in/r.txt", "r.xlsx"], valid_workbook
    ) | {"in/empty.xlsx": b""}
    for name, content in files.items():
        (tmp_path / "store" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "store" / name).write_bytes(content)
    converter = WorkbookConverter(
        spark, FolderStore(spark, f"{tmp_path}/store"), str(tmp_path)
    )
    events_df = create_s3_events(spark, "known.xlsx", "../r.xlsx", "a b")
    converter.handle_arrivals(events_df)
    converter.backfill(events_df)
    expected = {"known.xlsx": "converted", "../r.xlsx": "missing", "a b": "missing"}
    expected |= {"a b/_r+%.XLSX": "converted", "empty.xlsx": "unreadable"}
    assert_rows(
        converter.outcomes.read().select("object_key", "outcome"), expected.items()
    )


def test_storage_outage_raises_instead_of_marking_workbook_unreadable(spark, tmp_path):
    class FailingFolderFiles(FolderFiles):
        def read(self, name: str) -> bytes:
            raise OSError(errno.EIO, "the storage is offline")

    (tmp_path / "store/in").mkdir(parents=True)
    (tmp_path / "store/in/r.xlsx").touch()
    converter = WorkbookConverter(
        spark,
        FolderStore(spark, f"{tmp_path}/store", FailingFolderFiles),
        str(tmp_path),
    )
    with pytest.raises(Exception, match="the storage is offline"):
        converter.convert_changed()
    assert not converter.outcomes.exists()


def test_event_parser_rejects_trailing_data_and_parses_records_independently(spark):
    # The malformed payloads are synthetic test data.
    record = json.dumps(xlsx.make_s3_event_record("in", "r.xlsx"))
    valid_payload = '{"Records": [%s]}' % record
    duplicate_key_record = record.replace("{", '{"x": 1, "x": 2, "y": "\\n", ', 1)
    malformed_payloads = [
        valid_payload + suffix
        for suffix in ("] junk", " junk", ", {}", ', {"end": ""}]')
    ]
    mixed_payload = '{"Records": [%s]}' % ", ".join(
        [duplicate_key_record, json.dumps(record), f"[{record}]", record]
    )
    parsed_df = parse_object_events(events(spark, mixed_payload, *malformed_payloads))
    assert_rows(parsed_df.select("event_id", "record_index"), [(0, 0), (0, 3)])


def test_invalid_events_include_reject_reason(spark):
    # The invalid payloads are synthetic test data.
    reasons = {
        None: "empty",
        " ": "empty",
        '{"Records": [': "malformed",
        "{}": "no_records",
    }
    reasons |= {
        '{"Records": []}': "no_records",
        '{"Records": [{"s3": {}}]}': "no_object",
    }
    assert_rows(
        find_rejected_events(events(spark, *reasons)).select(
            "payload", "reject_reason"
        ),
        reasons.items(),
    )


@pytest.mark.parametrize("load_order", [["old", "new", "new"], ["new", "old"]])
def test_keeps_latest_valid_submission_regardless_of_load_order(
    spark, tmp_path, load_order
):
    old_workbook = xlsx.workbook(
        AutoPopulate=[
            xlsx.HEADERS,
            [7, "A", 1, 2024, 1, 1, 1],
            [7, "A", 2, 2024, 2, 2, 2],
        ]
    )
    restated_rows = [
        xlsx.HEADERS,
        [7, "B", "01", 2024, 5, None, 5],
        [7, "B", 2, 2024, "1,204", 5, 5],
    ]
    new_workbook = xlsx.workbook(AutoPopulate=[row[::-1] for row in restated_rows])
    converter = WorkbookConverter(
        spark,
        TableStore(objects(spark, {"old": old_workbook, "new": new_workbook})),
        f"{tmp_path}/csv",
    )
    outcomes_df = converter.handle_arrivals(create_s3_events(spark, "old", "new"))

    store = ReportStore(spark, f"{tmp_path}/reports")
    for key in load_order:
        store.load(
            converter.read_rows(outcomes_df.filter(outcomes_df.object_key == key))
        )
    reports_df = store.reports.read().select("month", "name", "count", "encounters")
    assert_rows(reports_df, [(1, "B", 5, None), (2, "A", 2, 2)])
    assert_rows(
        store.quarantine.read().select("bad_column", "count", "name"),
        [("count", "1,204", "B")],
    )


def test_exported_sheet_round_trips_with_inferred_schema(spark, tmp_path):
    sheet = [
        ["whole", "part", "flag", "day", "moment", "wait", "mixed", "unused"],
        [
            1,
            1,
            True,
            xlsx.make_styled_cell(45351, 1),
            xlsx.make_styled_cell(45351.75, 2),
            xlsx.make_styled_cell(3, 3),
            "2024-02-30",
        ],
        [
            "N/A",
            2.5,
            False,
            None,
            xlsx.make_styled_cell(45352, 2),
            xlsx.make_styled_cell(4, 3),
            "2024-02-28",
        ],
    ]
    exporter = SheetExporter(spark, str(tmp_path))
    exporter.export(
        objects(
            spark,
            {"r.xlsx": xlsx.workbook(Any=sheet, Second=[["x"]]), "bad.xlsx": b"?"},
        )
    )
    statuses_df = exporter.files.read().select("sheet", "status", "data_rows")
    assert_rows(
        statuses_df,
        [("Any", "read", 2), ("Second", "read", 0), (None, "unreadable", None)],
    )

    columns = (
        exporter.columns.read()
        .filter("sheet = 'Any'")
        .orderBy("column_number")
        .collect()
    )
    schema = ", ".join(f"{column.header} {column.inferred_type}" for column in columns)
    reader = spark.read.schema(f"row_number bigint, {schema}").options(
        header=True, mode="FAILFAST"
    )
    expected = [
        (
            0,
            1,
            1.0,
            True,
            date(2024, 2, 29),
            datetime(2024, 2, 29, 18),
            3,
            "2024-02-30",
            None,
        ),
        (1, None, 2.5, False, None, datetime(2024, 3, 1), 4, "2024-02-28", None),
    ]
    assert_rows(reader.csv(f"{tmp_path}/{columns[0].csv_path}"), expected)


def test_export_makes_headers_unique_and_preserves_time_values(spark, tmp_path):
    headers = ["A", "A", "A.1", "row_number", None, "Unnamed: 4"]
    cells = [
        xlsx.make_styled_cell(*cell)
        for cell in [(0.75, 4), (0, 5), (45351.5, 5), (1.5, 6), (3, 3), (1, 0)]
    ]
    SheetExporter(spark, str(tmp_path)).export(
        objects(spark, {"r.xlsx": xlsx.workbook(Any=[headers, cells])})
    )
    expected = (
        "row_number,A,A.2,A.1,row_number.1,Unnamed: 4,Unnamed: 4.1\n"
        "0,18:00:00,00:00:00,2024-02-29 12:00:00,36:00:00,3,1\n"
    )
    assert read_output_files(tmp_path) == [("r.csv", expected)]


def test_typed_export_preserves_all_cells_and_converts_only_dates(result_of, data_dir):
    source_cells = {
        (*key, *position): value
        for key, workbook in get_reference_store(data_dir).workbooks.items()
        for position, value in workbook.cells.items()
    }
    exported_cells = (
        result_of(workbook_csv_typed_export).filter("sheet = 'AutoPopulate'").collect()
    )
    assert len(exported_cells) == len(source_cells)
    for cell in exported_cells:
        value = source_cells.pop(
            (cell.bucket, cell.object_key, cell.row_number, cell.column_number)
        )
        assert cell.value == value or (
            date.fromisoformat(cell.value) - date(1899, 12, 30)
        ).days == int(value)


@pytest.mark.parametrize("job", ["conversion", "export"])
def test_workbook_arrow_batch_size_is_bounded(spark, tmp_path, job):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise ValueError(f"A batch has {batch.nbytes} bytes")
            yield batch

    # The contents are dummy bytes, not valid workbooks.
    contents = {f"{i}.xlsx": b"x" * 300_000 for i in range(30)}
    objects_df = objects(spark, contents).coalesce(1)
    checked_df = objects_df.mapInArrow(check_batch_sizes, objects_df.schema)
    original_conf = spark.conf.getAll
    if job == "conversion":
        results_df = WorkbookConverter(
            spark, TableStore(objects_df), str(tmp_path)
        ).convert(checked_df)
        results_df = results_df.select("object_key", "outcome")
    else:
        exporter = SheetExporter(spark, str(tmp_path))
        exporter.export(checked_df)
        results_df = exporter.files.read().select("object_key", "status")
    assert_rows(results_df, [(key, "unreadable") for key in contents])
    assert spark.conf.getAll == original_conf
