"""Predicate pushdown filters that prune a large table scan using the keys of a small batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

MAX_PUSHDOWN_KEYS = 128


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` value in ``keys_df`` and can be checked against Parquet statistics.

    If the table's files are sorted by the key, the scan skips pages that contain none of the values (small key sets)
    or fall outside their min/max range (large key sets). This only prunes the scan; exact matching still needs a join.
    """
    column = col(key)
    key_count, min_key, max_key = keys_df.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    if key_count > MAX_PUSHDOWN_KEYS:
        return column.isNull() | column.between(min_key, max_key)
    values = {
        row[0] for row in keys_df.select(key).filter(column.isNotNull()).collect()
    }
    return _any_of([column.isNull(), *(column == value for value in values)])


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR. Parquet checks each OR operand separately, but an IN list only by its min and max."""
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
