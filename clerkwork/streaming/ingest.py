"""Streaming jobs that land published files and process ingest ledger events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.ingest.ledger import EVENT_KEY, job_status, get_loaded_days
from clerkwork.operators.ingest.lookback import LOOKBACK_DAYS
from clerkwork.operators.ingest.selection import (
    drop_unplanned_content,
    plan_published_files,
)
from clerkwork.plans.file_ingest import land_planned_files
from clerkwork.plans.range_store import RangeStore
from clerkwork.sinks.tables import HistoryTable, KeyedTable
from clerkwork.sources.file_feeds import with_transfer_result
from clerkwork.streaming.job import StreamJob, deduplicate_stream


class FileIngestStream(StreamJob):
    """Lands published files in ``target_folder``, deduplicated by name, and records every name in ``outcomes``.

    A storage error stops the stream before it records anything, so those files are retried on restart.
    """

    feed = "source_files"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        target_folder: str,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        super().__init__(spark, folder)
        self.target_folder = target_folder
        self.lookback_days = lookback_days
        self.outcomes = HistoryTable(spark, f"{folder}/outcomes")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Validate file names before deduplicating, so that only content to be landed is shuffled."""
        files = with_transfer_result(
            stream.select("file_name", "published_at", "content")
        )
        return deduplicate_stream(
            drop_unplanned_content(plan_published_files(files, self.lookback_days)),
            ["file_name"],
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        """Land the files here, so that only their outcomes are materialized and the contents are written once."""
        return land_planned_files(batch, self.target_folder)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.outcomes.append(batch, batch_id)


class JobStatusStream(StreamJob):
    """Maintains the ``status`` of every ingest job. Each micro-batch upserts only the affected jobs."""

    feed = "ingest_ledger"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.status = KeyedTable(spark, f"{folder}/status", ["job_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = stream.select(
            *EVENT_KEY, "process", "file_name", "entity", "event", "event_ts"
        )
        return job_status(deduplicate_stream(events, EVENT_KEY))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.status.upsert(batch, batch_id)


class LoadedRangesStream(StreamJob):
    """Maintains the loaded date ``ranges`` per dataset. The stored ranges are its only state."""

    feed = "ingest_ledger"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ranges = RangeStore(spark, f"{folder}/ranges", "dataset_id BIGINT")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_loaded_days(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.ranges.add_days(batch, "file_date", batch_id)
