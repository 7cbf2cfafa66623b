"""Find near-duplicate texts by the Jaccard similarity of their word n-grams.

MinHash LSH generates candidate pairs. Their signatures are compared incrementally, and a pair is pruned as soon as
its posterior probability of reaching the threshold falls below a tolerance. The remaining pairs are verified against
their shingle sets (BayesLSH-Lite: Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from clerkwork.llm.linking import (
    SKETCH_TYPE,
    Pairs,
    MatchSpec,
    Tiles,
    attach_classes,
    find_classes,
    deduplicate_by_class,
)
from clerkwork.llm.texts import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_ranges,
    text_udf,
    whole_text,
)
from clerkwork.operators.components import find_local_roots
from clerkwork.operators.frames import column_named

_BANDS_PER_STEP = 4
_PAIRS_PER_BATCH = 1 << 14
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleMatcher:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is lowercased and split on whitespace. A shingle is ``shingle_words`` consecutive words, or the whole text if
    it is shorter, and is identified by a 64-bit hash. Pairs below the threshold are never linked. With the defaults,
    the false negative rate is below one in a million at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    hashes_per_band: int = 5
    tolerance: float = 1e-8
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.hashes_per_band) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the counts at least 1"
            )

    @property
    def band_bytes(self) -> int:
        return 2 * self.hashes_per_band

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of shingle hashes, including duplicates, and each text's offset into it."""
        trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
        words = pc.utf8_split_whitespace(trimmed)
        word_counts = pc.list_value_length(words).to_numpy()
        encoded = words.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad each text so that shingles do not cross into the next one.
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(word_counts + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[
            np.repeat(starts[:-1], word_counts) + positions_within_ranges(word_counts)
        ] = hashes[encoded.indices]
        ngrams = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            ngrams += padded[shift : shift + len(ngrams)]
            ngrams *= np.uint64(0x9E3779B97F4A7C15)
        counts = np.maximum(word_counts - padding, 1) * (byte_lengths(trimmed) > 0)
        return ngrams[
            np.repeat(starts[:-1], counts) + positions_within_ranges(counts)
        ], lengths_to_offsets(counts)

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's MinHash signature, using 16 bits per value, or null if the text has no words."""
        shingles, offsets = self.shingles(texts)
        has_words = np.diff(offsets) > 0
        starts = offsets[:-1][has_words]
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        multipliers = (
            np.random.PCG64(self.seed)
            .random_raw(self.bands * self.hashes_per_band)
            .astype(np.uint32)
            | 1
        )
        minhashes = np.empty((len(multipliers), len(starts)), np.uint32)
        permuted = np.empty_like(odd_hashes)
        for row, multiplier in zip(minhashes, multipliers):
            np.minimum.reduceat(
                np.multiply(odd_hashes, multiplier, out=permuted), starts, out=row
            )
        packed = binary_array(
            (minhashes.T >> 1).astype("<u2"),
            lengths_to_offsets(has_words * len(multipliers)),
        )
        return pc.if_else(has_words, packed, None)

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` MinHash values needed to avoid pruning.

        Under a uniform prior, m matches among n give the posterior Beta(m + 1, n - m + 1). Its mass above the
        threshold equals the binomial probability of at most m successes in n + 1 trials with p = threshold.
        """
        trials, p = n_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * p**m * (1 - p) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    def sketch(self, content: Column) -> Column:
        def compute_sketches(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [self.signatures(texts), byte_lengths(texts)], ["sketch", "size"]
            )

        return text_udf(compute_sketches, SKETCH_TYPE, content, piece_bytes=1 << 19)

    def screen(self, tiles: Tiles) -> Pairs:
        minhashes = (
            flatten_bytes(tiles.sketches)[0]
            .view("<u2")
            .reshape(-1, self.bands, self.hashes_per_band)
        )
        steps = [
            (
                start,
                minhashes[:, start:stop].copy(),
                self.least_matches(stop * self.hashes_per_band),
            )
            for start, stop in pairwise(
                [*range(0, self.bands, _BANDS_PER_STEP), self.bands]
            )
        ]
        candidates = []
        for a, b in tiles.pairs(_PAIRS_PER_BATCH):
            match_counts = np.zeros(len(a), np.int16)
            for first_band, step_hashes, min_matches in steps:
                is_equal = np.ascontiguousarray(
                    (step_hashes.take(a, axis=0) == step_hashes.take(b, axis=0)).T
                )
                match_counts += is_equal.sum(axis=(0, 1), dtype=np.int16)
                is_earlier_band = (
                    first_band + np.arange(is_equal.shape[1])[:, None] < tiles.band[a]
                )
                is_candidate = (match_counts >= min_matches) & ~(
                    is_equal.all(axis=0) & is_earlier_band
                ).any(axis=0)
                a = a[is_candidate]
                b = b[is_candidate]
                match_counts = match_counts[is_candidate]
            candidates.append((a, b))
        return tuple(np.concatenate(indices) for indices in zip(*candidates))

    def verify(self, contents: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shingles, offsets = self.shingles(contents)
        clusters = find_local_roots(len(contents), a, b)
        pair_order = np.argsort(clusters[a], kind="stable")
        roots, starts = np.unique(clusters[a[pair_order]], return_index=True)
        is_match = np.zeros(len(a), bool)
        for root, pairs in zip(roots, np.split(pair_order, starts[1:])):
            rows = np.flatnonzero(clusters == root)
            overlap = _intersection_sizes(
                [_distinct(shingles[offsets[row] : offsets[row + 1]]) for row in rows]
            )
            i = rows.searchsorted(a[pairs])
            j = rows.searchsorted(b[pairs])
            is_match[pairs] = (
                overlap[i, j] / (overlap[i, i] + overlap[j, j] - overlap[i, j])
                >= self.threshold
            )
        return is_match


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix of shared elements by its transpose."""
    sizes = [len(elements) for elements in sets]
    elements = np.concatenate(sets)
    order = elements.argsort(kind="stable")
    is_duplicate = np.append(False, np.diff(elements[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_width = _MATRIX_CELLS // len(sets)
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*columns.searchsorted([start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, sizes)
    return overlap


def _build_match_spec(id_column: str, text: str) -> MatchSpec:
    return MatchSpec(
        column_named(id_column),
        content=whole_text(text),
        identity=whole_text(text),
        scope=lit(0),
    )


def jaccard_join(
    df: DataFrame,
    matcher: ShingleMatcher = ShingleMatcher(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_links`` (the number of other matching rows) and ``class_id`` (the connected component's minimum id).

    Texts that are null or have no words are never linked. Matching uses only the full text, so duplicate rows link to
    each other, and ids may be duplicated or null. ``class_id`` is null only if all ids in the component are.
    """
    spec = _build_match_spec(id_column, text)
    return attach_classes(df, spec, find_classes(df, spec, matcher), "class_id")


def drop_near_duplicates(
    df: DataFrame,
    matcher: ShingleMatcher = ShingleMatcher(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per ``jaccard_join`` class, keeping a row with the minimum id."""
    spec = _build_match_spec(id_column, text)
    return deduplicate_by_class(
        df, spec, find_classes(df, spec, matcher, count_links=False)
    )
