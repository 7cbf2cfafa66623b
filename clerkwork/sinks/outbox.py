"""Outbox table for job alerts. Downstream consumers are responsible for delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clerkwork.functions.dates import make_run_id, timestamp_ntz_literal
from clerkwork.operators.frames import create_empty_df
from clerkwork.sinks.tables import HistoryTable

# The last two columns are join keys from an order alert to its audit rows, and are null for other alerts.
OUTBOX_SCHEMA = """
    kind STRING, subject STRING, message STRING, created_at TIMESTAMP_NTZ,
    statement_id BIGINT, order_number DOUBLE
"""


class Outbox:
    """An alert table shared by multiple jobs. Each job run's alerts are written exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = HistoryTable(spark, folder, OUTBOX_SCHEMA)

    def post(
        self,
        alerts: DataFrame,
        job_name: str,
        run_ts: datetime,
        run_id: int | None = None,
    ) -> None:
        """Append alerts with ``kind``, ``subject`` and ``message``. If omitted, ``run_id`` is derived from ``run_ts``."""
        timestamped_df = alerts.withColumn("created_at", timestamp_ntz_literal(run_ts))
        outbox_df = create_empty_df(self._table.spark, OUTBOX_SCHEMA).unionByName(
            timestamped_df, allowMissingColumns=True
        )
        self._table.append(
            outbox_df, f"{job_name}-{make_run_id(run_ts) if run_id is None else run_id}"
        )

    def read(self) -> DataFrame:
        return self._table.read()
