"""Shared streaming utilities: feed readers, deduplication and exactly-once micro-batch writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clerkwork.runtime import folders
from clerkwork.runtime.scratch import materialize, scratch_scope
from clerkwork.runtime.settings import session_defaults
from clerkwork.sources.catalog import require_schema, table_path, table_schema

MAX_BATCH_BYTES = 64 * 1024**3

# State retained for late data outgrows the heap, so store it in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = threading.Lock()


def read_feed(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that appear in a folder, or a single file, with the schema of ``table``.

    A backlog is processed in micro-batches of ``max_files`` files, or of ``MAX_BATCH_BYTES`` by default. Any
    existing files are validated against the schema.
    """
    try:
        require_schema(spark.read.parquet(path), table)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if folders.is_file(spark, path):
        # The file source accepts only directories and glob patterns.
        parent, _, name = folders.qualify(spark, path).rpartition("/")
        path = f"{parent}/{{{name}}}"
    batch_size = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(table_schema(table)).options(**batch_size).parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream ``<data_dir>/<table>.parquet``."""
    return read_feed(spark, table_path(data_dir, table), table)


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for work."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def _deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    Unlike a batch job, a stream drops duplicates only after the shuffle, so millions of duplicates of a row
    would otherwise all be sent to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key. State holds only the keys and never expires, so rows can be arbitrarily late."""
    return _deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same id. Writes are idempotent: a job either
    writes under that id, which a table commits only once, or upserts by key. Each row takes effect exactly once.
    """

    # The table that defines the input stream's schema; None for jobs driven by ``create_tick_stream``.
    feed: str | None
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch before it is materialized for ``write_batch``. Must consume the entire batch."""
        return batch

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, which may be read any number of times."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        # A query copies the session config when it starts, so the original config can be restored afterwards.
        with _start_lock, session_defaults(self.spark, _STATE_DEFAULTS):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then return."""
        self.start(stream).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once, even if a replay has nothing to write.
        with scratch_scope():
            self.write_batch(materialize(self.condense(batch), self.spark), batch_id)
