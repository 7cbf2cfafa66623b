"""Assign global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from clerkwork.runtime.scratch import materialize


def add_row_number(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add column ``name`` with 1-based row numbers, sorted ascending by ``order_by``.

    Each range partition is numbered independently. Only the row count of each partition is collected to the
    driver, to compute its starting offset.
    """
    return _number_leading_rows(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        lit(True),
        name,
    )


def add_row_number_where(df: DataFrame, condition: Column, name: str) -> DataFrame:
    """Materialize ``df`` and number the rows matching ``condition`` consecutively from 1.

    No shuffle is needed, and the order is arbitrary.
    """
    return _number_leading_rows(
        df.sortWithinPartitions(condition.desc()), condition, name
    )


def _number_leading_rows(df: DataFrame, condition: Column, name: str) -> DataFrame:
    # Partitioning can change between evaluations, so materialize before counting rows.
    indexed = materialize(
        df.withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    row_counts = dict(indexed.filter(condition).groupBy("_part").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    # The lower 33 bits of the ID hold the row index within the partition.
    local_index = col("_id").bitwiseAND(2**33 - 1)
    row_number = get(lit(list(offsets)), "_part") + local_index
    return indexed.withColumn(name, when(condition, row_number)).drop("_part", "_id")
