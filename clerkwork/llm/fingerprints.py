"""Fingerprint texts and arbitrary spans using prefix sums of a polynomial rolling hash.

The hash of a span is the sum of ``(code point + 1) * base ** position`` modulo a prime. With precomputed prefix sums,
hashing a span takes constant time, and the longest common extension of two offsets can be found by binary search.
Two 32-bit primes make accidental collisions negligible, but the hash does not resist deliberate collisions.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clerkwork.llm.expressions import with_struct_fields
from clerkwork.llm.texts import code_points, lengths_to_offsets, text_udf, whole_text

# (modulus, base) for each 32-bit half of the hash. Changing these invalidates stored fingerprints.
HASH_PARAMS = ((4_294_967_291, 2_654_435_761), (4_294_967_279, 2_246_822_519))
# Small enough that the sum of a block's terms fits in 64 bits.
_BLOCK_SIZE = 1024
_BLOCKS_PER_BATCH = 32
_COMPARISON_TYPE = "struct<fingerprint string, common_prefix long, common_suffix long, likeness double>"


def _modular_powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), modulus) % modulus)
    return powers[:count]


class _PrefixSums:
    """Prefix sums for one half of the hash, stored as a sum over preceding blocks plus a sum within the block."""

    def __init__(self, blocks: np.ndarray, modulus: int, base: int):
        self._modulus = modulus
        self._block_powers = _modular_powers(
            pow(base, _BLOCK_SIZE, modulus), len(blocks), modulus
        )
        self._block_inverses = _modular_powers(
            pow(base, -_BLOCK_SIZE, modulus), len(blocks), modulus
        )
        self._inverses = _modular_powers(pow(base, -1, modulus), _BLOCK_SIZE, modulus)
        powers = _modular_powers(base, _BLOCK_SIZE, modulus)
        self._within = np.zeros((len(blocks), _BLOCK_SIZE + 1), np.uint32)
        for start in range(0, len(blocks), _BLOCKS_PER_BATCH):
            batch = slice(start, start + _BLOCKS_PER_BATCH)
            self._within[batch, 1:] = (
                np.cumsum(blocks[batch] * powers, axis=1) % modulus
            )
        block_sums = self._within[:, -1] * self._block_powers % modulus
        self._before = (np.cumsum(block_sums) - block_sums) % modulus

    def _prefix(self, ends: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(ends, _BLOCK_SIZE)
        return (
            self._before[block]
            + self._within[block, offset] * self._block_powers[block]
        ) % self._modulus

    def span(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = (
            self._block_inverses[starts // _BLOCK_SIZE]
            * self._inverses[starts % _BLOCK_SIZE]
            % self._modulus
        )
        return (
            (self._prefix(ends) + self._modulus - self._prefix(starts))
            % self._modulus
            * shift
            % self._modulus
        )


class PrefixHashes:
    """Prefix hashes for a batch of texts. Methods take one zero-based code point offset per text."""

    def __init__(self, texts: pa.Array):
        points, offsets = code_points(texts)
        blocks = np.zeros((len(points) // _BLOCK_SIZE + 1, _BLOCK_SIZE), np.uint32)
        np.add(points, 1, out=blocks.reshape(-1)[: len(points)])
        self._halves = [
            _PrefixSums(blocks, modulus, base) for modulus, base in HASH_PARAMS
        ]
        self._starts = offsets[:-1]
        self.lengths: np.ndarray = np.diff(offsets)

    def repeated(self, counts: np.ndarray) -> PrefixHashes:
        """Return a view that repeats each text by its count, so multiple spans can be queried per text."""
        view = copy(self)
        view._starts, view.lengths = np.repeat(self._starts, counts), np.repeat(
            self.lengths, counts
        )
        return view

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        high, low = (
            half.span(self._starts + starts, self._starts + starts + lengths)
            for half in self._halves
        )
        return high << 32 | low

    def fingerprints(self) -> pa.Array:
        hashes = self.span_hashes(0, self.lengths).tolist()
        return pa.array(
            [
                f"{length:08x}{value:016x}"
                for length, value in zip(self.lengths, hashes)
            ],
            pa.string(),
        )

    def extension(
        self,
        pos: np.ndarray | int,
        other: PrefixHashes,
        other_pos: np.ndarray | int,
        backward: bool = False,
    ) -> np.ndarray:
        """Return how many code points of each text match its counterpart in ``other``, from the given offsets."""
        high = (
            np.minimum(pos, other_pos)
            if backward
            else np.minimum(self.lengths - pos, other.lengths - other_pos)
        )
        low = np.zeros_like(high)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backward else 0
            is_equal = self.span_hashes(pos - shift, mid) == other.span_hashes(
                other_pos - shift, mid
            )
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low


def _compare_texts(source: PrefixHashes, other: PrefixHashes) -> pa.Array:
    prefix = source.extension(0, other, 0)
    suffix = source.extension(source.lengths, other, other.lengths, backward=True)
    min_len = np.minimum(source.lengths, other.lengths)
    max_len = np.maximum(source.lengths, other.lengths)
    similarity = np.divide(
        np.minimum(prefix + suffix, min_len),
        max_len,
        out=np.ones(len(max_len)),
        where=max_len > 0,
    )
    fields = {"common_prefix": prefix, "common_suffix": suffix, "likeness": similarity}
    return pa.record_batch(
        {"fingerprint": other.fingerprints(), **fields}
    ).to_struct_array()


def fingerprint_documents(
    df: DataFrame, text: str = "text", compare: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` column with each text's length and hash in hex. Identical texts share a fingerprint.

    ``compare`` maps output column names to other text columns to compare against, such as an earlier version. Each
    output is a struct of the other text's ``fingerprint``, the ``common_prefix`` and ``common_suffix`` lengths, and
    ``likeness``: the fraction of the longer text covered by that prefix and suffix, which is 1 only for equal texts.

    Null text is treated as empty. Each row is processed independently.
    """
    compare = dict(compare or {})

    def fingerprint_batch(texts: pa.Array, *others: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts)
        results = [
            hashes.fingerprints(),
            *(_compare_texts(hashes, PrefixHashes(other)) for other in others),
        ]
        return pa.StructArray.from_arrays(results, ["fingerprint", *compare])

    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {_COMPARISON_TYPE}" for name in compare)]
    )
    return with_struct_fields(
        df,
        text_udf(
            fingerprint_batch, schema, *map(whole_text, [text, *compare.values()])
        ),
    )


def longest_common_extension(
    left: str, left_start: Column, right: str, right_start: Column
) -> Column:
    """Return the match length in code points from the given offsets, or 0 if either is null or out of bounds."""

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, *starts: pa.Array
    ) -> pa.Array:
        hashes = PrefixHashes(left_texts), PrefixHashes(right_texts)
        left_pos, right_pos = (
            _normalize_offsets(start, side.lengths)
            for start, side in zip(starts, hashes)
        )
        return pa.array(hashes[0].extension(left_pos, hashes[1], right_pos))

    starts = left_start.cast("long"), right_start.cast("long")
    return text_udf(
        compute_extensions, "long", whole_text(left), whole_text(right), *starts
    )


def span_fingerprints(text: str, starts: Column, length: int) -> Column:
    """Return the 64-bit hash of the span of ``length`` code points at each offset in the ``starts`` array.

    Equal hashes indicate equal spans, both within a text and across rows. An out-of-bounds span has a null hash,
    and a null ``starts`` array produces an empty array.
    """

    def hash_spans(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        counts = offsets.value_lengths().fill_null(0).to_numpy()
        hashes = PrefixHashes(texts).repeated(counts)
        span_starts = _normalize_offsets(offsets.flatten(), hashes.lengths)
        in_bounds = span_starts + length <= hashes.lengths
        values = pa.array(
            hashes.span_hashes(span_starts, in_bounds * length).view(np.int64),
            mask=~in_bounds,
        )
        return pa.ListArray.from_arrays(lengths_to_offsets(counts), values)

    if length < 1:
        raise ValueError("A span has at least one code point")
    return text_udf(
        hash_spans, "array<long>", whole_text(text), starts.cast("array<long>")
    )


def _normalize_offsets(offsets: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Replace null or out-of-bounds offsets with the text length, so they point to an empty suffix."""
    positions = offsets.fill_null(-1).to_numpy()
    return np.where((positions < 0) | (positions > lengths), lengths, positions)
