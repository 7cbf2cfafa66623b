"""Skew-aware running aggregates over the preceding or following rows of each key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from clerkwork.operators.skew import find_hot_keys, get_split_count
from clerkwork.runtime.scratch import materialize


@dataclass(frozen=True)
class RunningAggregator:
    """DataFrame wrapper that adds running aggregates partitioned by ``key``.

    A regular window sorts all rows of a key in one task. Here, hot keys are range-partitioned into roughly
    equal slices that are processed in parallel, and one partial aggregate per slice propagates the result
    across slice boundaries. Tables without hot keys use a regular window.
    """

    _rows: DataFrame
    key: str
    order: Sequence[str]
    _hot: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        keys_like: DataFrame | None = None,
    ) -> RunningAggregator:
        """Wrap ``df``. ``key`` must be non-null and ``order`` unique per key. See ``skew_join`` for ``keys_like``."""
        is_hot = find_hot_keys(df if keys_like is None else keys_like, [key])
        if is_hot is None:
            return cls(df, key, order)
        partitioned = df.filter(is_hot).repartitionByRange(
            get_split_count(df), key, *order
        )
        # Range boundaries may differ between evaluations, so materialize the slices before reusing them.
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(
            df.filter(~is_hot).unionByName(sliced, allowMissingColumns=True),
            key,
            order,
            is_hot,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def with_previous(
        self, name: str, condition: Column, *columns: str
    ) -> RunningAggregator:
        """Add a struct of the ordering columns and ``columns`` of the nearest preceding row matching ``condition``."""
        return self._running(
            name, when(condition, struct(*self.order, *columns)), F.max, greatest, asc
        )

    def with_next(
        self, name: str, condition: Column, *columns: str
    ) -> RunningAggregator:
        """Add the same struct as ``with_previous``, for the nearest following row matching ``condition``."""
        return self._running(
            name, when(condition, struct(*self.order, *columns)), F.min, least, desc
        )

    def with_earlier_count(self, name: str, condition: Column) -> RunningAggregator:
        """Add the number of preceding rows matching ``condition``."""

        def null_safe_add(left: Column, right: Column) -> Column:
            return zeroifnull(left) + zeroifnull(right)

        return self._running(name, condition.cast("bigint"), F.sum, null_safe_add, asc)

    def _running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> RunningAggregator:
        """Apply ``aggregate`` to ``value`` over each row's preceding rows. ``combine`` merges two partial results."""

        def aggregate_preceding(
            column: Column, partition_by: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return aggregate(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        if self._hot is None:
            running_value = combine(
                aggregate_preceding(value, [self.key], self.order), lit(None)
            )
            return replace(self, _rows=self._rows.withColumn(name, running_value))

        slice_key = [self.key, "_slice"]
        partial_aggs = (
            self._rows.filter(self._hot)
            .groupBy(*slice_key)
            .agg(aggregate(value).alias("_summary"))
        )
        prefix_aggs = partial_aggs.select(
            *slice_key,
            aggregate_preceding(col("_summary"), [self.key], ["_slice"]).alias(
                "_carried"
            ),
        )
        result = (
            self._rows.withColumn(
                name, aggregate_preceding(value, slice_key, self.order)
            )
            .join(prefix_aggs, slice_key, "left")
            .select(
                *self._rows.columns, combine(col(name), col("_carried")).alias(name)
            )
        )
        return replace(self, _rows=result)
