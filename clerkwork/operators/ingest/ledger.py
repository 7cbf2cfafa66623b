"""The ingest ledger: an event log where each job is one attempt to process one file. May contain duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from clerkwork.functions.dates import (
    make_run_id,
    seconds_between,
    format_timestamp,
    timestamp_ntz_literal,
)
from clerkwork.operators.frames import with_constant_columns
from clerkwork.operators.skew import skew_join
from clerkwork.runtime.scratch import materialize
from clerkwork.sources.catalog import table_schema

PULL_PROCESS = "file_pull"
PULL_PHASE = "RETRIEVE_TO_LOCAL"
EVENT_KEY = ["job_id", "seq"]

# Job lifecycle events, as ordered (entity, event) pairs.
OPENING_EVENTS = [("job", "opened"), ("phase", "opened")]
SUCCESS_EVENTS = [
    ("file", "created"),
    ("file", "completed"),
    ("phase", "completed"),
    ("log", "INFO"),
    ("job", "completed"),
]
FAILURE_EVENTS = [
    ("file", "error"),
    ("phase", "error"),
    ("job", "error"),
    ("log", "ERROR"),
]


def is_job_event(event: str) -> Column:
    return (col("entity") == "job") & (col("event") == event)


def is_pull() -> Column:
    return col("process") == PULL_PROCESS


def get_completed_loads(ledger: DataFrame) -> DataFrame:
    """Return the completion events of pull jobs. Only these events mark a file as loaded."""
    return ledger.filter(is_pull() & is_job_event("completed"))


def get_loaded_days(ledger: DataFrame) -> DataFrame:
    """Return ``dataset_id`` and ``file_date`` for completed loads where both are non-null."""
    return get_completed_loads(ledger).select("dataset_id", "file_date").dropna()


def _events_literal(events: Sequence[tuple[str, str]]) -> Column:
    return lit([list(event) for event in events])


def _explode_job_events(
    jobs: DataFrame, steps: Column, event_ts: datetime
) -> DataFrame:
    """Explode ``steps`` into ledger rows numbered after each job's ``last_seq``, with its phase or error as detail."""
    entity = col("step")[0]
    event_columns = {
        "seq": col("last_seq") + col("position") + 1,
        "entity": entity,
        "event": col("step")[1],
        "event_ts": timestamp_ntz_literal(event_ts),
        "detail": when(entity == "phase", col("phase")).when(
            entity == "log", col("error")
        ),
    }
    events = jobs.select("*", posexplode(steps).alias("position", "step")).withColumns(
        event_columns
    )
    return events.to(table_schema("ingest_ledger"))


def build_ingest_ledger(attempts: DataFrame, run_ts: datetime) -> DataFrame:
    """Build ledger rows for load attempts, each with a ``job_id``, a ``dataset_id`` and, on failure, an ``error``."""
    succeeded = col("error").isNull()
    closing_events = when(succeeded, _events_literal(SUCCESS_EVENTS)).otherwise(
        _events_literal(FAILURE_EVENTS)
    )
    constants = {
        "run_id": make_run_id(run_ts),
        "process": PULL_PROCESS,
        "phase": PULL_PHASE,
        "last_seq": 0,
    }
    return _explode_job_events(
        with_constant_columns(attempts, constants),
        concat(_events_literal(OPENING_EVENTS), closing_events),
        run_ts,
    )


def find_interrupted_jobs(ledger: DataFrame) -> DataFrame:
    """Return the latest event of each job that neither completed nor failed.

    ``needs_retry`` is true if the job's file has no completed job for the same process.
    """
    last_event = struct(
        "run_id",
        "process",
        "file_name",
        "file_date",
        "dataset_id",
        *(col(name).alias(f"last_{name}") for name in ("seq", "entity", "event")),
    )
    jobs = ledger.groupBy("job_id").agg(
        bool_or(is_job_event("completed") | is_job_event("error")).alias("closed"),
        max_by(last_event, "seq").alias("last"),
        max_by("detail", when(col("entity") == "phase", col("seq"))).alias("phase"),
    )
    open_jobs = materialize(
        jobs.filter(~col("closed")).select("job_id", "last.*", "phase")
    )
    join_keys = ["process", "file_name"]
    completed = (
        ledger.filter(is_job_event("completed"))
        .select(*join_keys, lit(True).alias("_done"))
        .distinct()
    )
    needs_retry = col("file_name").isNotNull() & col("_done").isNull()
    return skew_join(open_jobs, completed, join_keys, "left").select(
        *open_jobs.columns, needs_retry.alias("needs_retry")
    )


def build_closing_events(interrupted_jobs: DataFrame, event_ts: datetime) -> DataFrame:
    """Build ledger rows that mark the jobs from ``find_interrupted_jobs`` as failed, under their original run IDs."""
    jobs = interrupted_jobs.withColumn("error", lit("interrupted before it finished"))
    return _explode_job_events(jobs, _events_literal(FAILURE_EVENTS), event_ts)


def job_status(events: DataFrame) -> DataFrame:
    """Compute each job's status from a batch or stream of deduplicated events."""
    status = (
        when(bool_or(is_job_event("completed")), "completed")
        .when(bool_or(is_job_event("error")), "error")
        .otherwise("open")
    )
    first_event = min_by(struct("process", "file_name"), "seq")
    return events.groupBy("job_id").agg(
        first_event["process"].alias("process"),
        first_event["file_name"].alias("file_name"),
        status.alias("status"),
        count("*").alias("event_count"),
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("last_event_at"),
    )


def summarize_run_history(ledger: DataFrame) -> DataFrame:
    """Summarize job outcomes, start and end times, and duration per run and process."""
    jobs = ledger.groupBy("run_id", "process", "job_id").agg(
        bool_or(is_job_event("completed")).alias("completed"),
        bool_or(is_job_event("error")).alias("errored"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    completed = col("completed")
    errored = col("errored")
    start, end = F.min("first_ts"), F.max("last_ts")
    return jobs.groupBy("run_id", "process").agg(
        count("*").alias("jobs"),
        count_if(completed).alias("succeeded"),
        count_if(~completed & errored).alias("failed"),
        count_if(~completed & ~errored).alias("unfinished"),
        format_timestamp(start).alias("start_time"),
        format_timestamp(end).alias("end_time"),
        (seconds_between(start, end) * 1000).cast("bigint").alias("duration_ms"),
    )
