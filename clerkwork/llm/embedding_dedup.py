"""Deduplicate embeddings by cosine similarity, using binary quantization to prune candidate pairs.

Each unit vector is randomly rotated and stored as a sign-bit code plus a correction factor, the cosine between the
vector and its code. The inner product of the code and another vector, divided by this factor, is an unbiased estimate
of their cosine similarity with a known error bound (RaBitQ: Gao and Long, SIGMOD 2024). Full vectors are fetched and
compared exactly only for pairs whose upper bound reaches the threshold.

Random-hyperplane LSH bands keep the number of estimates roughly linear in the number of rows per label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, to_json, when, xxhash64

from clerkwork.llm.linking import (
    BLOCK_ITEMS,
    SKETCH_TYPE,
    Pairs,
    MatchSpec,
    Tiles,
    attach_classes,
    find_classes,
)
from clerkwork.llm.texts import flatten_bytes, pieces
from clerkwork.operators.frames import column_named
from clerkwork.runtime.tasks import batch_udf

MIN_BAND_BITS = 4
# The query vector of an estimate is stochastically rounded to 16 levels centered on this value.
_QUANTIZATION_MIDPOINT = 7.5
_ELEMENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CosineMatcher:
    """Match vectors whose cosine similarity is at least ``threshold``.

    LSH banding and the confidence bound each miss a pair at the threshold with probability at most ``miss``,
    regardless of ``band_bits``. More bits mean smaller buckets but more bands.
    """

    threshold: float = 0.93
    band_bits: int = MIN_BAND_BITS
    miss: float = 1e-6
    seed: int = 0
    _projections: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")

    @property
    def bands(self) -> int:
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        return math.ceil(
            math.log(self.miss) / math.log1p(-(collision_prob**self.band_bits))
        )

    @property
    def band_bytes(self) -> int:
        return -(-self.band_bits // 8)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a record of band keys, binary code, correction factor and quantized coordinates."""
        rotation, planes, dither = self._projection(vectors.shape[1])
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        rotated = normalized @ rotation
        records = np.empty(len(vectors), self._layout(len(dither)))
        records["keys"] = np.packbits(
            (normalized @ planes > 0).reshape(-1, self.bands, self.band_bits), axis=2
        )
        records["code"] = np.packbits(rotated > 0, axis=1)
        records["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(len(dither))
        records["step"] = np.abs(rotated).max(axis=1) / _QUANTIZATION_MIDPOINT
        levels = np.clip(
            rotated / records["step"][:, None] + _QUANTIZATION_MIDPOINT + dither, 0, 15
        ).astype(np.uint8)
        records["levels"] = levels[:, 0::2] << 4 | levels[:, 1::2]
        return records

    def estimate(
        self, records: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cosine estimates and error margins that bound the underestimate for a matching pair."""
        signs = np.unpackbits(records["code"], axis=1) * np.float32(2) - 1
        width = signs.shape[1]
        factor = records["factor"][:, None]
        step = queries["step"]
        levels = np.stack(
            [queries["levels"] >> 4, queries["levels"] & 15], axis=2
        ).reshape(len(queries), width)
        decoded = (levels - np.float32(_QUANTIZATION_MIDPOINT)) * step[:, None]
        # The rotation error and the quantization error are both sub-Gaussian.
        variance = (
            np.abs(1 - factor**2) * (1 - self.threshold**2) / (width - 1) + step**2 / 4
        )
        return (
            signs / (factor * math.sqrt(width)) @ decoded.T,
            np.sqrt(-2 * math.log(self.miss) * variance) / factor,
        )

    def sketch(self, content: Column) -> Column:
        def compute_sketches(vectors: pa.Array) -> Iterator[pa.Array]:
            dimensions = _vector_dimensions(vectors)
            for chunk in pieces(dimensions, _ELEMENTS_PER_BATCH):
                sketches = np.full(len(dimensions[chunk]), None)
                sizes = 8 * dimensions[chunk]
                for rows, matrix in _iter_valid_vectors(vectors[chunk]):
                    records = self.encode(matrix)
                    sketches[rows] = records.view(f"V{records.itemsize}").astype(object)
                yield pa.StructArray.from_arrays(
                    [pa.array(sketches, pa.binary()), sizes], ["sketch", "size"]
                )

        return batch_udf(compute_sketches, SKETCH_TYPE, content)

    def screen(self, tiles: Tiles) -> Pairs:
        data, offsets = flatten_bytes(tiles.sketches)
        candidates = []
        for start in tiles.starts:
            stop = tiles.stop[start]
            partner_start = tiles.first_partner[start]
            band = tiles.band[start]
            # A record stores five bits per dimension: a sign bit and a 4-bit quantization level.
            width = (
                (offsets[start + 1] - offsets[start] - self._layout(0).itemsize)
                * 8
                // 5
            )
            records = data[offsets[start] : offsets[stop]].view(self._layout(width))
            first_partner = tiles.first_partner[start:stop] - start
            cosines, margins = self.estimate(
                records[first_partner < len(records)], records[partner_start - start :]
            )
            a, b = np.nonzero(cosines + margins >= self.threshold)
            b = b + partner_start - start
            earlier_keys = records["keys"][:, :band]
            is_new_pair = (b >= first_partner[a]) & ~(
                earlier_keys[a] == earlier_keys[b]
            ).all(axis=2).any(axis=1)
            candidates.append((a[is_new_pair] + start, b[is_new_pair] + start))
        return tuple(np.concatenate(indices) for indices in zip(*candidates))

    def verify(self, contents: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_match = np.zeros(len(a), bool)
        for rows, matrix in _iter_valid_vectors(contents):
            norms = np.linalg.norm(matrix, axis=1)
            pair_indices = np.flatnonzero(np.isin(a, rows))
            for batch in np.array_split(
                pair_indices,
                len(pair_indices) * matrix.shape[1] // _ELEMENTS_PER_BATCH + 1,
            ):
                i = rows.searchsorted(a[batch])
                j = rows.searchsorted(b[batch])
                is_match[batch] = (
                    np.einsum("pd,pd->p", matrix[i], matrix[j]) / (norms[i] * norms[j])
                    >= self.threshold
                )
        return is_match

    def _layout(self, width: int) -> np.dtype:
        keys = ("keys", "u1", (self.bands, self.band_bytes))
        scales = [("factor", "<f4"), ("step", "<f4")]
        return np.dtype(
            [keys, *scales, ("code", "u1", width // 8), ("levels", "u1", width // 2)]
        )

    def _projection(self, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a uniformly random rotation (padded to a multiple of 64 dimensions), LSH hyperplanes and dither."""
        if dimensions not in self._projections:
            rng = np.random.default_rng([self.seed, dimensions])
            width = -(-dimensions // 64) * 64
            q, r = np.linalg.qr(rng.normal(size=(width, dimensions)))
            planes = rng.normal(size=(dimensions, self.bands * self.band_bits))
            self._projections[dimensions] = (
                (q * np.sign(r.diagonal())).T,
                planes,
                rng.random(width),
            )
        return self._projections[dimensions]


def _vector_dimensions(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).fill_null(0).to_numpy().astype(np.int64)


def _iter_valid_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 matrix of the finite, nonzero vectors, grouped by dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    dimensions = _vector_dimensions(vectors)
    for dim in np.unique(dimensions[dimensions > 0]):
        rows = np.flatnonzero(dimensions == dim)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(-1, dim)
        )
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        yield rows[is_valid], np.ldexp(
            matrix[is_valid], -np.frexp(max_abs[is_valid, None])[1]
        )


def link_embeddings(
    df: DataFrame,
    threshold: float = 0.93,
    miss: float = 1e-6,
    id_column: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Link rows with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the row's
    connected component) and ``kept`` (whether the row's id equals ``component_id``). Pairs below the threshold are
    never linked. A pair at the threshold is missed with probability at most ``2 * miss``, regardless of input size.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors with different dimensions are not linked. Duplicate rows link to each other and get
    identical results. Ids may be duplicated or null; ``component_id`` is null only if all ids in the component are.
    """
    label_col = column_named(label)
    embedding_col = column_named(embedding)
    label_counts_df = (
        df.filter(label_col.isNotNull()).groupBy(label_col.alias("label")).count()
    )
    max_label_count = label_counts_df.agg(F.max("count")).first()[0] or 1
    matcher = CosineMatcher(
        threshold,
        max(MIN_BAND_BITS, math.ceil(math.log2(max_label_count / BLOCK_ITEMS))),
        miss,
    )
    spec = MatchSpec(
        id=column_named(id_column),
        content=when(label_col.isNotNull(), embedding_col),
        identity=to_json(
            struct(label_col.alias("label"), embedding_col.alias("vector"))
        ),
        scope=xxhash64(label_col, size(embedding_col)),
    )
    linked_df = attach_classes(
        df, spec, find_classes(df, spec, matcher), "component_id"
    )
    return linked_df.withColumn("kept", spec.id.eqNullSafe(col("component_id")))
