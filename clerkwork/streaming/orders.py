"""Streaming audit of order updates, whose before and after images may arrive out of order and arbitrarily late."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_date, when

from clerkwork.operators.orders import audit
from clerkwork.operators.orders.audit import STANDARD_RULES, AuditRules
from clerkwork.operators.orders.pairing import (
    IMAGE_KEY,
    UPDATE_KEY,
    pivot_images,
    get_images_for_updates,
    is_paired,
    pack_images,
)
from clerkwork.operators.orders.summaries import rule_counts
from clerkwork.runtime.scratch import materialize
from clerkwork.sinks.outbox import Outbox
from clerkwork.sinks.tables import HistoryTable, KeyedTable
from clerkwork.streaming.job import StreamJob, deduplicate_stream

_SIDES = ("old", "new")
_COUNT_KEY = ["change_date", "source_system"]


class UnmatchedImageBuffer:
    """Buffers images whose matching before or after image did not arrive in the same micro-batch.

    Nearly all pairs arrive together, so this table stays small relative to the feed. A stream-stream join
    would instead keep every full order row in state indefinitely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, UPDATE_KEY)

    @contextmanager
    def complete(self, updates: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the ``updates`` that have both images for the first time.

        The buffer is updated only after the ``with`` block, so a replay with pending writes sees the same
        updates. Completed updates keep only their key, without images, to detect duplicates.
        """
        if self._table.exists():
            buffered = self._table.lookup(updates).select(
                *UPDATE_KEY, struct(*_SIDES).alias("known")
            )
            updates = (
                updates.join(buffered, UPDATE_KEY, "left")
                .filter(
                    col("known").isNull()
                    | coalesce("known.old", "known.new").isNotNull()
                )
                .select(
                    *UPDATE_KEY,
                    *(coalesce(side, f"known.{side}").alias(side) for side in _SIDES),
                )
            )
        yield updates.filter(is_paired())
        self._table.upsert(
            updates.withColumns(
                {side: when(~is_paired(), col(side)) for side in _SIDES}
            ),
            batch_id,
        )


class OrderAuditStream(StreamJob):
    """Appends both images of every suspicious update to ``audit``, and stage alerts to ``outbox``.

    Updates that trigger no rule are discarded immediately, since their duplicates cannot trigger one either.
    """

    feed = "order_images"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] | None = None,
        rules: AuditRules = STANDARD_RULES,
    ):
        super().__init__(spark, folder)
        self.columns = columns
        self.rules = rules
        self.audit = HistoryTable(spark, f"{folder}/audit")
        self.outbox = Outbox(spark, f"{folder}/outbox")
        self._waiting = UnmatchedImageBuffer(spark, f"{folder}/waiting")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return pack_images(audit.project_order_image(stream, self.columns))

    def condense(self, batch: DataFrame) -> DataFrame:
        """Pair images using just the rule columns. Shuffle full rows only if they trigger a rule or are unmatched."""
        rule_images = pack_images(batch.select(*IMAGE_KEY, "row.*"), audit.RULE_COLUMNS)
        candidate_keys = (
            pivot_images(rule_images)
            .filter(self.rules.fired() | ~is_paired())
            .select(*UPDATE_KEY)
        )
        return pivot_images(get_images_for_updates(batch, materialize(candidate_keys)))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._waiting.complete(batch, batch_id) as updates:
            self.audit.append(audit.build_audit_rows(updates, self.rules), batch_id)
            self.outbox.post(
                audit.build_alerts_from_audit(self.audit.read(batch_id)),
                "order_stream",
                datetime.now(),
                batch_id,
            )


class DailyCountStream(StreamJob):
    """Maintains ``counts`` of updates and triggered rules, per day and source system.

    Every update is counted, so the stream is deduplicated first. The deduplication state holds only image keys.
    """

    feed = "order_images"

    def __init__(
        self, spark: SparkSession, folder: str, rules: AuditRules = STANDARD_RULES
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.counts = KeyedTable(spark, f"{folder}/counts", _COUNT_KEY)
        self._waiting = UnmatchedImageBuffer(spark, f"{folder}/waiting")

    def prepare(self, stream: DataFrame) -> DataFrame:
        images = audit.project_order_image(stream, ["source_system"])
        return deduplicate_stream(images, IMAGE_KEY)

    def condense(self, batch: DataFrame) -> DataFrame:
        return pivot_images(pack_images(batch))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._waiting.complete(
            batch.filter(~is_paired()), batch_id
        ) as late_updates:
            updates = batch.filter(is_paired()).unionByName(late_updates)
            by_day = updates.groupBy(
                to_date("new.changed_at").alias("change_date"), "new.source_system"
            )
            self.counts.merge(
                by_day.agg(*rule_counts(self.rules)), _sum_counts, batch_id
            )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_COUNT_KEY).agg(
        *(F.sum(name).alias(name) for name in counts.drop(*_COUNT_KEY).columns)
    )
