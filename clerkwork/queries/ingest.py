"""Queries for file ingestion from the ``source_files`` table, and reports on the sources and ledger."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clerkwork.functions.dates import timestamp_ntz_literal
from clerkwork.operators.ingest import ledger, lookback, reports
from clerkwork.operators.orders.audit import detect_stage_regression, build_stage_alerts
from clerkwork.plans.file_ingest import (
    FileIngest,
    preview_ingest,
    recover_ledger,
    stage_files,
)
from clerkwork.plans.order_audit import ORDER_AUDIT_JOB
from clerkwork.queries.closing import LOOKBACK, PULL_DATES, RUN_TS
from clerkwork.runtime.scratch import create_scratch_folder
from clerkwork.runtime.tasks import run_concurrently
from clerkwork.sinks.outbox import Outbox
from clerkwork.sources.catalog import scan_table
from clerkwork.sources.file_feeds import TableFeed
from clerkwork.sources.ledgers import StoredLedger
from clerkwork.streaming.ingest import FileIngestStream, JobStatusStream
from clerkwork.streaming.job import stream_table


def _scan_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "source_files")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "ingest_ledger")


def _create_ledger(spark: SparkSession, data_dir: str) -> StoredLedger:
    return StoredLedger(
        spark, create_scratch_folder(spark, "ledger"), earlier=_events(spark, data_dir)
    )


def _create_ingest(spark: SparkSession, data_dir: str) -> FileIngest:
    folder = create_scratch_folder(spark, "ingest")
    return FileIngest(
        spark,
        feed=TableFeed(_scan_source_files(spark, data_dir)),
        ledger=_create_ledger(spark, data_dir),
        outbox=Outbox(spark, f"{folder}/outbox"),
        target_folder=f"{folder}/target",
        work_folder=f"{folder}/work",
    )


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the outcome of each file that is new or has an invalid name."""
    outcomes = _create_ingest(spark, data_dir).run(RUN_TS, LOOKBACK.days).outcomes
    return outcomes.select("file_name", "stem", "file_date", "outcome", "size_bytes")


def ingest_staging_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged file outcomes for three scheduled runs, each reading files published before its run date."""
    source_files = _scan_source_files(spark, data_dir)
    job = _create_ingest(spark, data_dir)
    run_outcomes = []
    for run_date in PULL_DATES:
        job.feed = TableFeed(
            source_files.filter(col("published_at") < timestamp_ntz_literal(run_date))
        )
        report = job.run(datetime.combine(run_date, RUN_TS.time()), LOOKBACK.days)
        outcomes = report.outcomes.unionByName(
            report.discarded, allowMissingColumns=True
        ).fillna({"outcome": "discarded"})
        run_outcomes.append(
            outcomes.select(
                lit(run_date).alias("run_date"),
                "file_name",
                "file_date",
                "outcome",
                "size_bytes",
            )
        )
    return reduce(DataFrame.union, run_outcomes)


def ingest_ledger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job, phase, file and log events that an ingest run appends to the ledger."""
    events = _create_ingest(spark, data_dir).run(RUN_TS, LOOKBACK.days).events
    phase_name = when(col("entity") == "phase", col("detail")).alias("phase_name")
    return events.select(
        "file_name",
        "seq",
        "job_id",
        "process",
        "file_date",
        "entity",
        "event",
        phase_name,
    )


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shared outbox after the order audit and an ingest run post alerts to it concurrently."""
    ingest = _create_ingest(spark, data_dir)
    alerts = build_stage_alerts(
        detect_stage_regression(scan_table(spark, data_dir, "order_images"))
    )
    run_concurrently(
        spark,
        [
            lambda: ingest.run(RUN_TS, LOOKBACK.days),
            lambda: ingest.outbox.post(alerts, ORDER_AUDIT_JOB, RUN_TS),
        ],
    )
    return ingest.outbox.read().select("kind", "subject", "message", "created_at")


def ingest_run_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of dry-run ingest counts, with a notice if there are no new files. No files are landed."""
    return preview_ingest(
        spark,
        TableFeed(_scan_source_files(spark, data_dir)),
        _create_ledger(spark, data_dir),
        LOOKBACK,
    )


def source_month_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged file totals for each month that overlaps the lookback window."""
    staged_files = stage_files(
        spark,
        TableFeed(_scan_source_files(spark, data_dir)),
        LOOKBACK,
        create_scratch_folder(spark, "staging"),
    )
    return lookback.compute_monthly_totals(staged_files, LOOKBACK)


def source_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each year and month in the source listing, flagging future or malformed periods."""
    return lookback.flag_future_period(
        _scan_source_files(spark, data_dir), LOOKBACK.run_date
    )


def file_name_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the source, market, table, date and dataset from each source file name."""
    file_names = _scan_source_files(spark, data_dir).select("file_name").distinct()
    return reports.add_file_attributes(
        file_names, reports.build_dataset_lookup(_events(spark, data_dir))
    )


def ingest_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files that were never loaded, with the reason for each."""
    return reports.find_missed_files(
        _scan_source_files(spark, data_dir), _events(spark, data_dir), LOOKBACK
    )


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publication delay quantiles per source, to check that the lookback window is long enough."""
    return reports.summarize_publication_delays(
        _scan_source_files(spark, data_dir), LOOKBACK.days
    )


def ingest_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success count, failure count and duration of every run in the ledger."""
    return ledger.summarize_run_history(_events(spark, data_dir))


def ingest_interrupted_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and return the ledger's interrupted jobs, flagging those whose files need a retry."""
    interrupted_jobs = recover_ledger(
        spark,
        _create_ledger(spark, data_dir),
        create_scratch_folder(spark, "ingest"),
        RUN_TS,
    )
    return interrupted_jobs.select(
        "job_id",
        "process",
        "file_name",
        "last_seq",
        "last_entity",
        "last_event",
        "needs_retry",
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source files into an empty target and return the outcome for each file name."""
    job = FileIngestStream(
        spark,
        create_scratch_folder(spark, "ingest"),
        create_scratch_folder(spark, "target"),
        LOOKBACK.days,
    )
    job.catch_up(stream_table(spark, data_dir, "source_files"))
    return job.outcomes.read().select("file_name", "file_date", "outcome", "size_bytes")


def stream_ingest_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger events and return the current status of every ingest job."""
    job = JobStatusStream(spark, create_scratch_folder(spark, "job_status"))
    job.catch_up(stream_table(spark, data_dir, "ingest_ledger"))
    return job.status.read()
