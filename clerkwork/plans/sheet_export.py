"""Export sheets of any layout to CSV and infer their column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from clerkwork.operators.workbooks import cleaning, profiling
from clerkwork.operators.workbooks.arrivals import OBJECT_KEY
from clerkwork.runtime.settings import SMALL_BATCH_CONF, session_defaults
from clerkwork.sinks.files import sink_csv_per_source
from clerkwork.sinks.tables import KeyedTable
from clerkwork.sources.sheets import READ, scan_csv_files, scan_excel_sheet

SHEET_KEY = [*OBJECT_KEY, "sheet"]


class SheetExporter:
    """Writes one CSV file per sheet under ``<folder>/output``, preserving the sheet's columns and all its rows.

    Date cells are written as ISO dates or times. ``files`` has one row per sheet, or one per workbook that yielded
    no sheets. ``columns`` records, for each column of each file, a Spark type that all its values parse as.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.files = KeyedTable(spark, f"{folder}/files", OBJECT_KEY)
        self.columns = KeyedTable(spark, f"{folder}/columns", OBJECT_KEY)

    def export(self, workbooks: DataFrame, sheet: str | None = None) -> None:
        """Export ``sheet`` from each workbook, or all sheets by default."""
        blocks = scan_excel_sheet(
            workbooks.select(*OBJECT_KEY, "content"), sheet, dates=True
        )
        blocks = cleaning.assign_unique_headers(
            cleaning.replace_null_markers(cleaning.strip_headers(blocks))
        )
        metadata_cols = {
            "csv_path": when(col("status") == READ, cleaning.csv_path()),
            "column_names": col("headers"),
        }
        with session_defaults(blocks.sparkSession, SMALL_BATCH_CONF):
            files = self.files.upsert(
                sink_csv_per_source(
                    cleaning.render_csv(blocks.withColumns(metadata_cols)), self.folder
                )
                .groupBy(*SHEET_KEY, "status", "error", *metadata_cols)
                .agg(F.sum("data_rows").alias("data_rows"))
            )
        self.columns.upsert(self._describe_columns(files))

    def read_cells(self, files: DataFrame) -> DataFrame:
        """Read the non-null cells back from the exported ``files``."""
        return cleaning.explode_cells(
            scan_csv_files(files.select(*SHEET_KEY, "csv_path"), self.folder), SHEET_KEY
        )

    def _describe_columns(self, files: DataFrame) -> DataFrame:
        """Infer column types from the exported CSV files, which are much cheaper to reread than the workbooks."""
        types = profiling.infer_column_types(
            self.read_cells(files),
            profiling.basic_type_checks() | profiling.date_type_checks(),
        )
        columns = files.select(
            *SHEET_KEY,
            "csv_path",
            posexplode("column_names").alias("column_number", "header"),
        )
        return (
            columns.withColumn("column_number", col("column_number") + 1)
            .join(types, [*SHEET_KEY, "column_number", "header"], "left")
            .fillna({"filled_cells": 0, "inferred_type": "string"})
        )
