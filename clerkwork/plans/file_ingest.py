"""Incremental file ingestion: fetch recent dated files, land the new ones and record every outcome."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clerkwork.functions.dates import make_run_id, run_time, timestamp_ntz_literal
from clerkwork.operators.frames import create_empty_df
from clerkwork.operators.ingest import selection
from clerkwork.operators.ingest.ledger import (
    build_ingest_ledger,
    build_closing_events,
    find_interrupted_jobs,
)
from clerkwork.operators.ingest.lookback import LOOKBACK_DAYS, Lookback
from clerkwork.operators.ingest.reports import add_file_attributes, build_dataset_lookup
from clerkwork.operators.ordering import add_row_number_where
from clerkwork.runtime.lock import exclusive_run
from clerkwork.runtime.scratch import materialize, create_scratch_folder, scratch_scope
from clerkwork.runtime.tasks import run_concurrently, ensure_parallelism
from clerkwork.sinks.files import sink_land_files
from clerkwork.sinks.outbox import Outbox
from clerkwork.sinks.tables import HistoryTable, RunStore
from clerkwork.sources.file_feeds import FETCHED_SCHEMA, FileFeed
from clerkwork.sources.ledgers import Ledger

FILE_INGEST_JOB = "file_ingest"


def stage_files(
    spark: SparkSession, feed: FileFeed, lookback: Lookback, staging_folder: str
) -> DataFrame:
    """Fetch the lookback months into a persistent staging table and return one row per file, including failures.

    Staging to a Parquet table supports arbitrary file names and avoids the small files problem. Files that are
    already staged are skipped; failed fetches are retried.
    """
    staging = HistoryTable(spark, staging_folder, FETCHED_SCHEMA)
    is_staged = lookback.covers_listing() & col("error").isNull()
    batch_id = f"{datetime.now():%Y%m%d-%H%M%S-%f}"
    fetched_df = feed.fetch(lookback, skip=staging.read().filter(is_staged))
    staging.append(fetched_df.dropna(how="all", subset=["content", "error"]), batch_id)
    return (
        staging.read()
        .filter(is_staged)
        .union(staging.read(batch_id).filter(col("error").isNotNull()))
    )


def preview_ingest(
    spark: SparkSession, feed: FileFeed, ledger: Ledger, lookback: Lookback
) -> DataFrame:
    """Return the summary of a dry run, without staging, landing or recording anything."""
    source_files = feed.fetch(
        lookback, skip=create_empty_df(spark, "file_name STRING")
    ).select("file_name", "error")
    manifest = materialize(selection.annotate_data_files(source_files, lookback))
    new_stems = selection.find_new_stems(manifest, ledger.read(), lookback)
    return selection.summarize_run(selection.plan_ingest(manifest, new_stems))


def land_planned_files(plan_df: DataFrame, target_folder: str) -> DataFrame:
    """Land the selected files in one pass and return all rows with their final outcomes, without file content."""
    return selection.finalize_outcomes(
        sink_land_files(selection.drop_unplanned_content(plan_df), target_folder)
    )


@dataclass(frozen=True)
class IngestReport:
    """Run results: outcomes of new or misnamed files, skipped files, new ledger events and a one-row summary."""

    outcomes: DataFrame
    discarded: DataFrame
    events: DataFrame
    summary: DataFrame


class FileIngest:
    """Lands files from ``feed`` in the flat ``target_folder``.

    ``work_folder`` holds the lock, the staging area and all run reports. Only one run or recovery can use it
    at a time. Each run cleans up its staged files. It reads only the ledger's loads in the lookback window and
    its jobs since the previous run, so the cost does not grow with history.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: FileFeed,
        ledger: Ledger,
        outbox: Outbox,
        target_folder: str,
        work_folder: str,
    ):
        self.spark = spark
        self.feed = feed
        self.ledger = ledger
        self.outbox = outbox
        self.target_folder = target_folder
        self.work_folder = work_folder
        self._runs = RunStore(spark, f"{work_folder}/runs")

    def run(self, run_ts: datetime, lookback_days: int = LOOKBACK_DAYS) -> IngestReport:
        """Run the ingest for the date of ``run_ts``. Raises ``RunInProgress`` if another run is active.

        Files are landed first, then the report is committed, and only then are the ledger and outbox updated.
        A run that fails before the commit can be retried: files already landed are left unchanged. A run that
        fails after the commit is completed by the next run. In both cases, no file is recorded twice.
        """
        run_id = make_run_id(run_ts)
        try:
            with exclusive_run(
                self.spark, get_lock_folder(self.work_folder)
            ), scratch_scope():
                for previous_run_id in self._runs.run_ids()[-1:]:
                    self._announce(previous_run_id)
                if self._runs.is_due(run_id):
                    self._land_and_report(
                        run_ts, Lookback(run_ts.date(), lookback_days)
                    )
                return self._announce(run_id)
        except Exception as error:
            alert = selection.build_ingest_alerts(
                self.spark.range(1), "error", lit(f"run stopped: {error}")
            )
            self.outbox.post(alert, f"{FILE_INGEST_JOB}_stopped", run_ts)
            raise

    def _land_and_report(self, run_ts: datetime, lookback: Lookback) -> None:
        started_at = datetime.now()
        ledger = self.ledger.read()
        outcomes, datasets = run_concurrently(
            self.spark,
            [
                lambda: self._land(ledger, lookback),
                lambda: materialize(self._datasets(ledger)),
            ],
        )
        max_job_id = datasets.agg(F.max("job_id")).first()[0] or 0
        outcomes = outcomes.withColumn("job_id", col("attempt") + max_job_id).drop(
            "attempt"
        )

        timing = {
            "started_at": timestamp_ntz_literal(started_at),
            "finished_at": timestamp_ntz_literal(datetime.now()),
        }
        report = {
            "outcomes": outcomes.filter(col("outcome") != selection.SKIPPED),
            "discarded": outcomes.filter(col("outcome") == selection.SKIPPED).select(
                "file_name", "file_date"
            ),
            "events": build_ingest_ledger(
                add_file_attributes(outcomes.dropna(subset="job_id"), datasets), run_ts
            ),
            "summary": selection.summarize_run(outcomes).withColumns(timing),
            "datasets": datasets,
        }
        self._runs.publish(make_run_id(run_ts), report)

    def _land(self, ledger: DataFrame, lookback: Lookback) -> DataFrame:
        """Stage and land files, returning materialized outcomes. Landed or failed files are numbered in ``attempt``."""
        staging_path = f"{create_scratch_folder(self.spark, 'pull', parent=f'{self.work_folder}/staging')}/files"
        self.feed.fetch(
            lookback, skip=selection.get_recent_loads(ledger, lookback)
        ).write.parquet(staging_path)
        staged_df = self.spark.read.schema(FETCHED_SCHEMA).parquet(staging_path)
        manifest = selection.annotate_data_files(staged_df, lookback)
        # Materialize the new stems so their size is known and a small set is broadcast without shuffling file content.
        plan_df = selection.plan_ingest(
            manifest, materialize(selection.find_new_stems(manifest, ledger, lookback))
        )

        # A stem counts as new again once its loads age out of the lookback window, so skip files already landed.
        min_run_id = make_run_id(datetime.combine(lookback.months[-1], time()))
        if any(run_id >= min_run_id for run_id in self._runs.run_ids()):
            landed_df = self._runs.history("outcomes", min_run_id).filter(
                col("outcome") == selection.LANDED
            )
            plan_df = selection.mark_files_skipped(
                plan_df, landed_df.select("file_name").distinct()
            )

        outcomes = land_planned_files(
            ensure_parallelism(plan_df, staged_df), self.target_folder
        )
        return add_row_number_where(
            outcomes, col("outcome").isin(selection.LANDED, selection.FAILED), "attempt"
        )

    def _datasets(self, ledger: DataFrame) -> DataFrame:
        return build_dataset_lookup(
            ledger, self._runs.table("datasets") if self._runs.run_ids() else None
        )

    def _announce(self, run_id: int) -> IngestReport:
        """Write a committed report's events to the ledger and its alerts to the outbox. Both writes are idempotent."""
        report = IngestReport(
            *(self._runs.table(table.name, run_id) for table in fields(IngestReport))
        )
        alerts = selection.build_run_alerts(report.outcomes, report.summary)
        run_concurrently(
            self.spark,
            [
                lambda: self.ledger.append(
                    report.events, f"{FILE_INGEST_JOB}-{run_id}"
                ),
                lambda: self.outbox.post(alerts, FILE_INGEST_JOB, run_time(run_id)),
            ],
        )
        return report


def get_lock_folder(work_folder: str) -> str:
    return f"{work_folder}/lock"


def recover_ledger(
    spark: SparkSession, ledger: Ledger, work_folder: str, run_ts: datetime
) -> DataFrame:
    """Close jobs left open by a crash and return their pre-recovery state.

    Acquires the ingest lock in ``work_folder``, because a running job is indistinguishable from an interrupted one.
    """
    with exclusive_run(spark, get_lock_folder(work_folder)):
        interrupted_jobs = materialize(find_interrupted_jobs(ledger.read()))
        ledger.append(
            build_closing_events(interrupted_jobs, run_ts),
            f"recovery-{make_run_id(run_ts)}",
        )
    return interrupted_jobs
