"""Skew-aware joins that keep partitions balanced when a few hot keys account for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and it cannot detect
skew caused by join fan-out. These joins salt hot keys explicitly and fall back to a regular join if there are none.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from clerkwork.operators.frames import column_named, unique_column_name
from clerkwork.runtime.tasks import run_concurrently

log = logging.getLogger(__name__)

HOT_KEY_MIN_ROWS = 10_000
BROADCAST_MAX_BYTES = 16 * 1024 * 1024
PROBE_FRACTION = 0.01


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_split_count(df: DataFrame) -> int:
    """Return the number of splits for skewed data. With too few, hash collisions would leave partitions unbalanced."""
    return max(get_shuffle_partitions(df.sparkSession), 100)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force the next join of ``df`` to be a sort-merge join, regardless of the estimated size of either side.

    Spark estimates size from compressed files and ignores rows added by ``explode``, so a table it chooses to
    broadcast can be a hundred times larger in memory.
    """
    return df.hint("merge")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the values of ``keys`` that are too frequent for one task, or None if there are none.

    A key is hot if it has more rows than an average shuffle partition, or more than 1% of all rows.
    Fewer than n keys can each exceed 1/n of the rows, which bounds the number of hot keys. Frequencies are
    estimated from a sample; they only affect partitioning, never the result.
    """
    num_splits = get_split_count(df)
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    sample = (
        df.select(*keys).sample(PROBE_FRACTION, seed=1).select(key_hash.alias("digest"))
    )
    frequent_keys = (
        sample.rollup("digest")
        .count()
        .filter(col("count") >= HOT_KEY_MIN_ROWS * PROBE_FRACTION)
    )
    counts = dict(frequent_keys.orderBy(desc("count")).take(num_splits))
    total = counts.pop(None, 0)
    hot_hashes = sorted(
        key for key, row_count in counts.items() if row_count * num_splits > total
    )
    if not hot_hashes:
        return None
    log.info("Splitting %d hot value(s) of %s", len(hot_hashes), ", ".join(keys))
    return key_hash.isin(hot_hashes)


def _salt(
    skewed_df: DataFrame, replicated_df: DataFrame, is_hot: Column, name: str
) -> tuple[DataFrame, DataFrame]:
    """Distribute the hot-key rows of ``skewed_df`` across all salts and replicate those of ``replicated_df`` per salt.

    The salt includes the input partition ID so that duplicate rows are distributed too. Unlike a random salt, it
    is deterministic across task retries.
    """
    num_salts = get_split_count(skewed_df)
    hashable = [
        column_named(name)
        for name, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = pmod(F.hash(spark_partition_id(), *hashable), lit(num_salts))
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        skewed_df.withColumn(name, when(is_hot, salt).otherwise(0)),
        replicated_df.withColumn(name, explode(all_salts)),
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a non-skewed lookup table, salting any hot keys. Supports inner, left, semi and anti joins.

    Hot key detection scans the key columns of ``facts`` once. If ``facts`` is expensive to compute, pass
    the source scan of its keys as ``keys_like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the salted copies of unmatched lookup rows"
        )
    is_hot = find_hot_keys(facts if keys_like is None else keys_like, keys)
    if is_hot is None:
        return facts.join(lookup, list(keys), how)
    salt_col = unique_column_name("_salt", facts, lookup)
    facts, lookup = _salt(facts, lookup, is_hot, salt_col)
    return facts.join(lookup, [*keys, salt_col], how).drop(salt_col)


def skewed_many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys on either or both sides."""
    detection_tasks = [partial(find_hot_keys, side, keys) for side in (left, right)]
    is_hot_left, is_hot_right = run_concurrently(left.sparkSession, detection_tasks)
    salt_columns = []
    if is_hot_left is not None:
        left, right = _salt(left, right, is_hot_left, "_left_salt")
        salt_columns.append("_left_salt")
    if is_hot_right is not None:
        right, left = _salt(right, left, is_hot_right, "_right_salt")
        salt_columns.append("_right_salt")
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def dimension_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    large_join: Callable[
        [DataFrame, DataFrame, Sequence[str], str], DataFrame
    ] = skew_join,
) -> DataFrame:
    """Broadcast join ``dimension`` if its measured size is within the threshold; otherwise use ``large_join``."""
    size_bytes = (
        dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_MAX_BYTES:
        return facts.join(broadcast(dimension), list(keys), how)
    return large_join(facts, dimension, keys, how)
