"""Capture a Spark event log for a ``with`` block to inspect its executed plans and task metrics."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class EventLog:
    """Reader for a captured event log. Use it only after the ``event_log`` block has exited."""

    def __init__(self, log_dir: Path):
        self._folder = log_dir

    def _values(self, field: str) -> Iterator[dict]:
        (path,) = self._folder.glob("block*")
        with path.open() as lines:
            yield from (
                json.loads(line)[field] for line in lines if f'"{field}":' in line
            )

    def plan_nodes(self) -> Iterator[dict]:
        for plan in self._values("sparkPlanInfo"):
            stack = [plan]
            while stack:
                yield (node := stack.pop())
                stack += node["children"]

    def total(self, group: str, metric: str) -> int:
        """A metric summed over all tasks, such as ``"Input Metrics"``, ``"Records Read"``."""
        return sum(metrics[group][metric] for metrics in self._values("Task Metrics"))


@contextmanager
def event_log(spark: SparkSession, log_dir: Path) -> Iterator[EventLog]:
    log_dir.mkdir()
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield EventLog(log_dir)
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
