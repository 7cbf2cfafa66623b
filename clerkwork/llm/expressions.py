"""Column expression helpers for working with arrays and structs within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from clerkwork.operators.frames import unique_column_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum.

    The stride doubles on each pass, for O(n log n) total work. Appending one element at a time would copy
    the result array at every step.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(elements: Column) -> Column:
        levels = sequence(lit(0), log2(size(elements) + 1).cast("int"))
        return aggregate(levels, elements, scan_step)

    return let(values, scan)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column with the same name."""
    name = unique_column_name("_fields", df)
    tmp_df = df.withColumn(name, struct)
    return tmp_df.withColumns(
        {field: tmp_df[name][field] for field in tmp_df.schema[name].dataType.names}
    ).drop(name)
