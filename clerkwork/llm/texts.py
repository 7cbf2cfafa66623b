"""Handing whole texts to array code inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from clerkwork.operators.frames import column_named
from clerkwork.runtime.tasks import batch_udf


def whole_text(name: str) -> Column:
    """Column ``name`` with null as the empty text and with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(column_named(name), lit("")))


def text_udf(
    function: Callable[..., pa.Array],
    returns: str,
    *inputs: Column,
    piece_bytes: int = 1 << 20,
) -> Column:
    """The column that ``function`` computes from one array per input, about ``piece_bytes`` of text at a time.

    The first input is a ``whole_text``.
    """

    def in_pieces(*arrays: pa.Array) -> Iterator[pa.Array]:
        sizes = sum(
            byte_lengths(array) for array in arrays if array.type == arrays[0].type
        )
        for rows in pieces(sizes, piece_bytes):
            yield function(*(array[rows] for array in arrays))

    return batch_udf(in_pieces, returns, *inputs)


def pieces(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of rows whose sizes, but for the last one's, add up to less than ``limit``."""
    piece_of_row = lengths_to_offsets(sizes)[:-1] // limit
    cuts = [*np.flatnonzero(np.diff(piece_of_row, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_ranges(lengths: np.ndarray) -> np.ndarray:
    """``0 .. n - 1`` for each length ``n``, one run after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls in one array, and the offsets of the values in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The binaries that hold the elements ``offsets[i] : offsets[i + 1]`` of ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all ``texts`` in one array, and the offsets of the texts in it."""
    points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
