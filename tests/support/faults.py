"""Fault injection helpers that simulate a job crash at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from clerkwork.runtime import folders


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_before_publishing(target_suffix: str) -> Iterator[None]:
    """Simulate a crash just before a rename to a path ending in ``target_suffix``, and expect the block to raise."""
    original_rename = folders.rename

    def failing_rename(spark, source: str, target: str) -> None:
        if target.endswith(target_suffix):
            raise SimulatedCrash("simulated crash")
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(folders, "rename", failing_rename)
        yield
