"""Streaming jobs that convert workbooks as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clerkwork.plans.workbook_conversion import WorkbookConverter
from clerkwork.streaming.job import StreamJob


class WorkbookArrivalStream(StreamJob):
    """Runs a converter on a stream of arrival events.

    The job is stateless: a repeated event may mean the object was re-uploaded, so it is converted again and
    its output file and outcome are overwritten.
    """

    feed = "arrival_events"

    def __init__(self, converter: WorkbookConverter):
        super().__init__(converter.spark, converter.folder)
        self.converter = converter

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.converter.handle_arrivals(batch)


class WorkbookFolderStream(WorkbookArrivalStream):
    """Polls a store that has no event notifications and converts new or changed workbooks on each trigger.

    It runs on ``create_tick_stream`` because Spark's file source would list the whole store on one machine, and
    skip empty files, names that start with ``_`` or ``.``, and re-uploads to a previously seen path.
    """

    feed = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.converter.convert_changed()
