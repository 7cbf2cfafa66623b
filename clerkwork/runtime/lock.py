"""A lease-based distributed lock that prevents concurrent runs of a job, even across machines."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from clerkwork.runtime import folders

log = logging.getLogger(__name__)

DEFAULT_LEASE = timedelta(minutes=5)
_HEARTBEAT = "heartbeat"


class RunInProgress(RuntimeError):
    """Raised when another run of the same job is active."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease: timedelta = DEFAULT_LEASE
) -> Iterator[None]:
    """Hold the lock in ``folder`` for the duration of the block, or raise ``RunInProgress``.

    Each run writes its own claim before checking for others, so at most one of two simultaneous runs
    acquires the lock. A heartbeat thread renews the holder's claim; a crashed run's claim expires after
    ``lease``. All timestamps come from the file system, so clock skew between machines has no effect.
    """
    claim = folders.TemporaryFolder(spark, folder, "claim")
    stop_event = threading.Event()

    def renew_lease() -> None:
        folders.touch(spark, f"{claim.path}/{_HEARTBEAT}")

    def get_last_heartbeat(claim_name: str) -> float:
        return folders.modification_times(spark, f"{folder}/{claim_name}").get(
            _HEARTBEAT, 0.0
        )

    def send_heartbeats() -> None:
        while not stop_event.wait(lease.total_seconds() / 5):
            try:
                renew_lease()
            except Py4JJavaError:
                log.warning(
                    "Could not renew %s; trying again", claim.path, exc_info=True
                )

    heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
    heartbeat_thread.start()
    try:
        renew_lease()
        expiry_cutoff = get_last_heartbeat(claim.name) - lease.total_seconds()
        for claim_name in folders.modification_times(spark, folder):
            if (
                claim_name != claim.name
                and get_last_heartbeat(claim_name) > expiry_cutoff
            ):
                raise RunInProgress(f"Another run is active: {folder}/{claim_name}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        claim.remove()
