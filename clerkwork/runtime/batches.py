"""Resize a task's Arrow batches for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_group_start(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows whose ``keys`` differ from the previous row's. Keys must be non-null."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        is_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    rows: int,
    target_bytes: int = 32 << 20,
) -> Iterator[pa.RecordBatch]:
    """Resize batches to about ``rows`` rows or ``target_bytes`` bytes without splitting a group.

    The input must be sorted by ``keys``. If ``keys`` is empty, batches may be split at any row.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_slice = max(
            1, min(rows, len(batch) * target_bytes // max(batch.nbytes, 1))
        )
        for start in range(0, len(batch), rows_per_slice):
            buffered.append(batch.slice(start, rows_per_slice))
            if (
                sum(map(len, buffered)) >= rows
                or sum(part.nbytes for part in buffered) >= target_bytes
            ):
                combined = pa.concat_batches(buffered)
                split_index = (
                    np.flatnonzero(is_group_start(combined, keys))[-1]
                    if keys
                    else len(combined)
                )
                if split_index:
                    yield combined.slice(0, split_index)
                buffered = [combined.slice(split_index)]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)
