"""Parquet and JDBC storage backends for the ingest ledger."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clerkwork.operators.ingest.ledger import EVENT_KEY
from clerkwork.runtime.scratch import materialize, scratch_scope
from clerkwork.sinks.tables import HistoryTable
from clerkwork.sources.catalog import table_schema


class Ledger(Protocol):
    def read(self) -> DataFrame:
        """Read all events with the ``ingest_ledger`` schema. Filters on the result are pushed down to storage."""

    def append(self, events_df: DataFrame, batch_id: str) -> None:
        """Append a batch of events. Appending the same batch again is a no-op."""


class StoredLedger:
    """A ledger backed by a Parquet folder. ``earlier`` holds read-only prior events that are included in reads."""

    def __init__(
        self, spark: SparkSession, folder: str, earlier: DataFrame | None = None
    ):
        self._events = HistoryTable(spark, folder, table_schema("ingest_ledger"))
        self._earlier = earlier

    def read(self) -> DataFrame:
        events_df = self._events.read()
        return (
            events_df if self._earlier is None else self._earlier.unionByName(events_df)
        )

    def append(self, events_df: DataFrame, batch_id: str) -> None:
        self._events.append(events_df, batch_id)


@dataclass(frozen=True)
class DatabaseLedger:
    """A ledger backed by an existing database table, using at most ``connections`` JDBC connections.

    ``options``, such as ``user`` and ``fetchsize``, are passed to Spark's JDBC source.
    """

    spark: SparkSession
    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            **self._settings(), preferTimestampNTZ="true"
        )
        min_job_id, max_job_id = (
            reader.load().agg(F.min("job_id"), F.max("job_id")).first()
        )
        if min_job_id is not None:
            reader = reader.options(
                partitionColumn="job_id",
                lowerBound=min_job_id,
                upperBound=max_job_id,
                numPartitions=self.connections,
            )
        types = {
            column.name: column.dataType for column in table_schema("ingest_ledger")
        }
        return reader.load().select(
            *(
                col(name).cast(data_type).alias(name)
                for name, data_type in types.items()
            )
        )

    def append(self, events_df: DataFrame, batch_id: str) -> None:
        """Insert only missing events. Each connection commits separately, so a retry may follow a partial write."""
        min_job_id = events_df.agg(F.min("job_id")).first()[0]
        if min_job_id is None:
            return
        with scratch_scope():
            existing_df = self.read().filter(col("job_id") >= min_job_id)
            missing_df = materialize(
                events_df.join(existing_df, EVENT_KEY, "left_anti")
            )
            partitioned_df = missing_df.repartition(self.connections, "job_id")
            partitioned_df.write.format("jdbc").options(**self._settings()).mode(
                "append"
            ).save()

    def _settings(self) -> dict[str, str]:
        return {"url": self.url, "dbtable": self.table, **self.options}
