"""Workbook conversion and downstream report queries, using the ``stored_objects`` table as the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.workbooks import arrivals, cleaning, profiling, reports
from clerkwork.operators.workbooks.arrivals import OBJECT_KEY, RECORD_KEY
from clerkwork.operators.workbooks.cleaning import REPORT_LAYOUT
from clerkwork.plans.report_store import ReportStore
from clerkwork.plans.sheet_export import SHEET_KEY, SheetExporter
from clerkwork.plans.workbook_conversion import WorkbookConverter, read_referenced_rows
from clerkwork.runtime.scratch import create_scratch_folder
from clerkwork.runtime.tasks import ensure_parallelism
from clerkwork.sinks.tables import KeyedTable
from clerkwork.sources.catalog import scan_table
from clerkwork.sources.object_stores import TableStore
from clerkwork.sources.sheets import scan_excel_sheet
from clerkwork.streaming.job import stream_table
from clerkwork.streaming.workbooks import WorkbookArrivalStream


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "arrival_events")


def _scan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "stored_objects")


def _scan_report_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_excel_sheet(
        ensure_parallelism(_scan_objects(spark, data_dir).drop("stored_at")),
        REPORT_LAYOUT.sheet,
    )


def _create_converter(spark: SparkSession, data_dir: str) -> WorkbookConverter:
    return WorkbookConverter(
        spark,
        TableStore(_scan_objects(spark, data_dir)),
        create_scratch_folder(spark, "workbooks"),
    )


def _convert_and_read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    converter = _create_converter(spark, data_dir)
    return converter.read_rows(converter.handle_arrivals(_events(spark, data_dir)))


def _read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cast_valid_rows(
        read_referenced_rows(
            TableStore(_scan_objects(spark, data_dir)), _events(spark, data_dir)
        )
    )


def _load_report_store(spark: SparkSession, data_dir: str) -> ReportStore:
    store = ReportStore(spark, create_scratch_folder(spark, "reports"))
    store.load(_convert_and_read_rows(spark, data_dir))
    return store


def arrival_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse object references from arrival events, upserting events without any into a dead-letter table."""
    events = _events(spark, data_dir)
    dead_letter_table = KeyedTable(
        spark, create_scratch_folder(spark, "rejected_events"), ["event_id"]
    )
    dead_letter_table.upsert(arrivals.find_rejected_events(events))
    return arrivals.parse_object_events(events)


def arrival_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival events that reference no object, with the rejection reason."""
    return arrivals.find_rejected_events(_events(spark, data_dir))


def workbook_csv_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workbooks referenced by arrival events to CSV and read the rows back."""
    return _convert_and_read_rows(spark, data_dir).drop("stored_at")


def workbook_conversion_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored receipt for each arrival record, issued after its CSV file is written."""
    converter = _create_converter(spark, data_dir)
    converter.handle_arrivals(_events(spark, data_dir))
    return converter.receipts.read().select(
        *RECORD_KEY, "object_key", "status_code", "message", "body"
    )


def workbook_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored workbooks that have no arrival event and return each conversion outcome."""
    outcomes = _create_converter(spark, data_dir).backfill(_events(spark, data_dir))
    return outcomes.select(*OBJECT_KEY, "size_bytes", "outcome", "data_rows")


def stream_workbook_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process arrival events as a stream and return the conversion outcome for each referenced object."""
    converter = _create_converter(spark, data_dir)
    WorkbookArrivalStream(converter).catch_up(
        stream_table(spark, data_dir, "arrival_events")
    )
    return converter.outcomes.read().select(*OBJECT_KEY, "outcome", "data_rows")


def workbook_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each stored workbook's report sheet in long format."""
    return cleaning.explode_cells(
        cleaning.replace_null_markers(
            cleaning.strip_headers(_scan_report_sheets(spark, data_dir))
        )
    )


def workbook_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored workbook's headers with the expected report headers."""
    return profiling.check_headers(
        _scan_report_sheets(spark, data_dir), REPORT_LAYOUT.sheet_headers
    )


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each workbook's column types from its values to reveal schema drift between files."""
    return profiling.infer_column_types(
        workbook_sheet_cells(spark, data_dir), profiling.basic_type_checks()
    )


def workbook_output_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workbooks whose CSV paths would collide in a single flat output folder."""
    return arrivals.find_output_collisions(_scan_objects(spark, data_dir))


def workbook_csv_typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every sheet of every workbook to CSV and return the cells with their inferred column types."""
    exporter = SheetExporter(spark, create_scratch_folder(spark, "sheets"))
    exporter.export(ensure_parallelism(_scan_objects(spark, data_dir)))
    join_keys = [*SHEET_KEY, "column_number"]
    column_types = exporter.columns.read().select(*join_keys, "inferred_type")
    cells = exporter.read_cells(exporter.files.read()).join(
        column_types, join_keys, "left"
    )
    return cells.select(
        *SHEET_KEY, "row_number", "column_number", "header", "inferred_type", "value"
    )


def report_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed report table and return the latest submitted metrics for each site and month."""
    reports_df = _load_report_store(spark, data_dir).reports.read()
    return reports_df.select(
        "id", "year", "month", "name", *reports.METRIC_COLUMNS, *OBJECT_KEY
    )


def report_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converted rows that failed report validation, with the first invalid column."""
    quarantine_df = _load_report_store(spark, data_dir).quarantine.read()
    return quarantine_df.select(*OBJECT_KEY, "row_number", "bad_column", "bad_value")


def report_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of months for which a site has no valid submission."""
    return reports.find_unreported_months(_read_submissions(spark, data_dir))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics restated by a later submission, with their original and current values."""
    return reports.find_restated_metrics(_read_submissions(spark, data_dir))
