"""Convert report workbooks to cleaned CSV files, one file per workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from clerkwork.operators.workbooks import arrivals, cleaning
from clerkwork.operators.workbooks.arrivals import OBJECT_KEY, RECORD_KEY
from clerkwork.operators.workbooks.cleaning import REPORT_LAYOUT, SheetLayout
from clerkwork.runtime.scratch import materialize, scratch_scope
from clerkwork.runtime.settings import SMALL_BATCH_CONF, session_defaults
from clerkwork.runtime.tasks import run_concurrently
from clerkwork.sinks.files import sink_csv_per_source
from clerkwork.sinks.tables import KeyedTable
from clerkwork.sources.object_stores import ObjectStore
from clerkwork.sources.sheets import READ, scan_csv_files, scan_excel_sheet

CONVERTED = "converted"
MISSING = "missing"
NO_ID = "no_id"
LINEAGE_COLUMNS = [*OBJECT_KEY, "stored_at"]


def read_referenced_rows(
    store: ObjectStore, events: DataFrame, layout: SheetLayout = REPORT_LAYOUT
) -> DataFrame:
    """Return the rows that converting the workbooks referenced by ``events`` would produce, without writing CSVs."""
    blocks = scan_excel_sheet(
        store.fetch(materialize(arrivals.get_referenced_objects(events))), layout.sheet
    )
    return cleaning.extract_rows_by_header(
        cleaning.clean_report(blocks, layout), LINEAGE_COLUMNS, layout.csv_headers
    )


class WorkbookConverter:
    """Converts objects in ``store`` to CSV files under ``<folder>/output`` and maintains three tracking tables.

    ``outcomes`` has one row per object, ``receipts`` one per event record and ``rejected_events`` one per
    event that references no object. Reprocessing an object overwrites its file and its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ObjectStore,
        folder: str,
        layout: SheetLayout = REPORT_LAYOUT,
    ):
        self.spark = spark
        self.store = store
        self.folder = folder
        self.layout = layout
        self.outcomes = KeyedTable(spark, f"{folder}/outcomes", OBJECT_KEY)
        self.receipts = KeyedTable(spark, f"{folder}/receipts", RECORD_KEY)
        self.rejected_events = KeyedTable(
            spark, f"{folder}/rejected_events", ["event_id"]
        )

    def handle_arrivals(self, events: DataFrame) -> DataFrame:
        """Convert each referenced object once, upsert a receipt per event record and return the outcomes."""
        with scratch_scope():
            records, _ = run_concurrently(
                self.spark,
                [
                    lambda: materialize(arrivals.parse_object_events(events)),
                    lambda: self.rejected_events.upsert(
                        arrivals.find_rejected_events(events)
                    ),
                ],
            )
            outcomes = self.convert(
                self.store.fetch(records.select(*OBJECT_KEY).distinct())
            )
            self.receipts.upsert(arrivals.build_conversion_receipts(records, outcomes))
        return outcomes

    def backfill(self, events: DataFrame) -> DataFrame:
        """Convert the stored workbooks not referenced by ``events`` and return the outcomes."""
        with scratch_scope():
            workbooks = self.store.keys().filter(
                col("object_key").rlike(r"(?i)\.xlsx\z")
            )
            unreferenced_df = workbooks.join(
                arrivals.get_referenced_objects(events), OBJECT_KEY, "left_anti"
            )
            return self.convert(self.store.fetch(materialize(unreferenced_df)))

    def convert_changed(self) -> None:
        """Convert every object that has no outcome yet or was overwritten since it was last processed."""
        with scratch_scope():
            listing = self.store.listing()
            is_first_run = not self.outcomes.exists()
            changed_df = materialize(
                listing
                if is_first_run
                else listing.join(self.outcomes.read(), LINEAGE_COLUMNS, "left_anti")
            )
            if is_first_run or not changed_df.isEmpty():
                self.convert(self.store.fetch(changed_df.select(*OBJECT_KEY)))

    def convert(self, objects: DataFrame) -> DataFrame:
        """Convert fetched objects. Each is parsed, cleaned and written in one task, without shuffling its rows."""
        objects_with_size = objects.withColumn(
            "size_bytes", octet_length("content").cast("bigint")
        )
        blocks = cleaning.clean_report(
            scan_excel_sheet(objects_with_size, self.layout.sheet), self.layout
        )
        outcome = (
            when(col("stored_at").isNull(), MISSING)
            .when(col("status") != READ, col("status"))
            .when(col("has_key"), CONVERTED)
            .otherwise(NO_ID)
        )
        is_converted = col("outcome") == CONVERTED
        output_df = blocks.withColumn("outcome", outcome).withColumn(
            "csv_path", when(is_converted, cleaning.csv_path())
        )
        outcomes = (
            sink_csv_per_source(cleaning.render_csv(output_df), self.folder)
            .groupBy(
                *OBJECT_KEY, "stored_at", "size_bytes", "outcome", "error", "csv_path"
            )
            .agg(F.sum(when(is_converted, col("data_rows"))).alias("data_rows"))
        )
        with session_defaults(outcomes.sparkSession, SMALL_BATCH_CONF):
            return self.outcomes.upsert(outcomes)

    def read_rows(self, outcomes: DataFrame) -> DataFrame:
        """Read the CSV files listed in ``outcomes``, returning each row's lineage and its layout columns as strings."""
        blocks = scan_csv_files(
            outcomes.select(*LINEAGE_COLUMNS, "csv_path"), self.folder
        )
        return cleaning.extract_rows_by_header(
            blocks, LINEAGE_COLUMNS, self.layout.csv_headers
        )
