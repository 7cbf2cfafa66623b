"""Sample a token budget from multiple sources, with weights between proportional and uniform.

A source with n tokens is weighted in proportion to ``n ** exponent``. Its documents are hashed into blocks, and
each epoch (one pass over the source) reads the blocks in a new order until the source's quota is reached. The last
epoch's cutoff is a single number per source, so documents are sampled in place, without a shuffle or a sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from clerkwork.operators import skew
from clerkwork.operators.frames import column_named, unique_column_name
from clerkwork.runtime.scratch import keep_only_result, materialize

# The per-epoch shuffle key has 63 bits: the block's rank, followed by the document's rank within the block.
BLOCK_BITS = 16
_INNER_BITS = 63 - BLOCK_BITS


@dataclass(frozen=True)
class MixConfig:
    """Sampling parameters and input column names.

    Weights are flattened until their entropy reaches ``entropy`` times that of uniform weights, provided that
    no source is read more than ``max_epochs`` times. ``budget`` defaults to the input's total token count.
    ``tokens`` names a token count column; if it is unset, the text's word count is used.
    """

    entropy: float = 0.999
    max_epochs: float = 4.0
    budget: int | None = None
    seed: int = 0
    source: str = "source"
    id_column: str = "doc_id"
    text: str = "text"
    tokens: str | None = None


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, config: MixConfig
) -> float:
    """Solve for the exponent, from 0 (uniform) to 1 (proportional). ``counts[i]`` sources have ``sizes[i]`` tokens."""
    if budget > config.max_epochs * (sizes @ counts):
        raise ValueError(
            f"A budget of {budget} tokens needs more than {config.max_epochs} epochs"
        )

    def can_flatten(exponent: float) -> bool:
        weights = sizes**exponent / (sizes**exponent @ counts)
        below_target_entropy = -(
            weights * np.log(weights)
        ) @ counts < config.entropy * math.log(counts.sum())
        return (
            below_target_entropy
            and (budget * weights / sizes).max() < config.max_epochs
        )

    return _bisect_lower_bound(can_flatten)


def _bisect_lower_bound(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] that satisfies a monotonic predicate. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


@keep_only_result
def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Build a sampling plan with one row per source that has tokens.

    The columns are ``source``, ``tokens``, ``exponent``, ``weight``, ``quota`` (the source's share of the budget),
    ``full_epochs`` and ``cut`` (the shuffle key at which the final, partial epoch reaches the quota).
    """
    doc_sizes = docs.select(
        _source(config), _sampling_hash(config), token_count(config)
    ).toDF("key", "ticket", "size")
    doc_sizes = materialize(doc_sizes).filter("size > 0")
    quotas = materialize(
        _compute_quotas(
            doc_sizes.groupBy("key").agg(F.sum("size").alias("tokens")), config
        )
    )

    # Narrow down each cutoff in three passes: a range of blocks, a single block, then a position within that block.
    cutoffs = quotas.select(
        "key", "full_epochs", expr("quota % tokens AS rest"), lit(0).alias("cut")
    )
    for prev_shift, next_shift in pairwise(
        [63, _INNER_BITS + BLOCK_BITS // 2, _INNER_BITS, 0]
    ):
        shuffle_key = _shuffle_key(
            col("ticket"), col("key"), col("full_epochs"), config
        )
        joined = skew.dimension_join(doc_sizes, cutoffs, ["key"], "inner")
        candidates = joined.filter(shiftright(shuffle_key, prev_shift) == col("cut"))
        ranges = candidates.groupBy(
            "key",
            "full_epochs",
            "rest",
            shiftright(shuffle_key, next_shift).alias("cut"),
        )
        ranges = ranges.agg(F.sum("size").alias("size"))
        preceding_tokens = F.sum("size").over(
            Window.partitionBy("key").orderBy("cut")
        ) - col("size")
        ranges = ranges.withColumn("rest", col("rest") - preceding_tokens)
        cutoffs = materialize(ranges.filter("rest >= 0 AND rest < size").drop("size"))

    cutoff = (
        when(col("quota") % col("tokens") > 0, col("cut")).otherwise(0).alias("cut")
    )
    return quotas.join(cutoffs.select("key", "cut"), "key").select(
        "key.source", *quotas.drop("key").columns, cutoff
    )


def _compute_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute per-source quotas. Collects only the distinct source sizes: fewer than sqrt(2 * total tokens) rows."""
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (column.to_numpy() for column in histogram.columns)
    budget = int(sizes @ counts) if config.budget is None else config.budget
    exponent = solve_exponent(sizes, counts, budget, config) if len(sizes) else 1.0
    weight = F.pow("tokens", lit(exponent)) / float(sizes**exponent @ counts)
    plan_columns = {
        "exponent": lit(exponent),
        "weight": weight,
        "quota": F.round(weight * budget).cast("long"),
    }
    return sources.withColumns(plan_columns).withColumn(
        "full_epochs", expr("int(quota DIV tokens)")
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), plan: DataFrame | None = None
) -> DataFrame:
    """Emit each row once per time it is sampled under ``plan``, which defaults to ``plan_mix(docs, config)``.

    Adds a zero-based ``epoch``, the ``source_weight`` and a ``position`` from 0 to 1. Ordering by position keeps the
    source proportions stable throughout. Each source falls short of its quota by less than one document, and its
    documents' sample counts differ by at most one. The result is independent of partitioning.

    A null source is treated like any other. Rows without tokens (null or empty text) are sampled with their block
    and use no budget, but a source with no tokens at all is skipped. Rows with the same id and text count as one
    document and are sampled together.
    """
    plan = plan_mix(docs, config) if plan is None else plan
    key_col, plan_col, epoch_col = (
        unique_column_name(prefix, docs) for prefix in ("_source", "_share", "_epoch")
    )
    lookup = plan.select(
        struct("source").alias(key_col),
        struct("weight", "full_epochs", "cut").alias(plan_col),
    )
    full_epochs = col(plan_col)["full_epochs"]
    cutoff = col(plan_col)["cut"]
    shuffle_key = _shuffle_key(
        _sampling_hash(config), col(key_col), col(epoch_col), config
    )
    output_columns = {
        "epoch": col(epoch_col),
        "source_weight": col(plan_col)["weight"],
        "position": (col(epoch_col) + shuffle_key / 2.0**63)
        / (full_epochs + cutoff / 2.0**63),
    }
    return (
        skew.dimension_join(
            docs.withColumn(key_col, _source(config)), lookup, [key_col], "inner"
        )
        .withColumn(epoch_col, explode(sequence(lit(0), full_epochs)))
        .filter((col(epoch_col) < full_epochs) | (shuffle_key < cutoff))
        .withColumns(output_columns)
        .drop(key_col, plan_col, epoch_col)
    )


def token_count(config: MixConfig = MixConfig()) -> Column:
    """Return the number of tokens a row counts against the budget."""
    count = (
        column_named(config.tokens)
        if config.tokens
        else regexp_count(column_named(config.text), lit(r"\S+"))
    )
    return coalesce(count.cast("long"), lit(0))


def _source(config: MixConfig) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(column_named(config.source).alias("source"))


def _sampling_hash(config: MixConfig) -> Column:
    return xxhash64(
        lit(config.seed), column_named(config.id_column), column_named(config.text)
    )


def _shuffle_key(
    doc_hash: Column, source: Column, epoch: Column, config: MixConfig
) -> Column:
    """Return a document's sort key. Blocks are permuted per source and epoch by an affine map with an odd multiplier."""
    num_blocks = lit(1 << BLOCK_BITS)
    multiplier, offset = (
        pmod(xxhash64(lit(config.seed), lit(salt), source, epoch), num_blocks)
        for salt in (0, 1)
    )
    rank = (multiplier.bitwiseOR(1) * pmod(doc_hash, num_blocks) + offset) % num_blocks
    return shiftleft(rank, _INNER_BITS) + shiftrightunsigned(
        xxhash64(doc_hash, epoch), 64 - _INNER_BITS
    )
