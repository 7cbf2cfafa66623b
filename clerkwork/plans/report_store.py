"""The typed table of monthly reports, loaded from converted CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.workbooks.arrivals import OBJECT_KEY
from clerkwork.operators.workbooks.reports import (
    REPORT_KEY,
    find_invalid_rows,
    latest_submissions,
    cast_valid_rows,
)
from clerkwork.runtime.scratch import materialize, scratch_scope
from clerkwork.runtime.tasks import run_concurrently
from clerkwork.sinks.tables import KeyedTable


class ReportStore:
    """Stores the latest submission per site and month in ``reports``, and invalid rows in ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.reports = KeyedTable(spark, f"{folder}/reports", REPORT_KEY)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", [*OBJECT_KEY, "stored_at", "row_number"]
        )

    def load(self, df: DataFrame) -> None:
        """Merge rows from ``WorkbookConverter.read_rows``. Files may arrive out of order or be replayed."""
        with scratch_scope():
            df = materialize(df)
            run_concurrently(
                df.sparkSession,
                [
                    lambda: self.quarantine.upsert(find_invalid_rows(df)),
                    lambda: self.reports.merge(
                        latest_submissions(cast_valid_rows(df)), latest_submissions
                    ),
                ],
            )
