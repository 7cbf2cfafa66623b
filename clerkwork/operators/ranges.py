"""Gaps and islands: collapse dates into ranges of consecutive days and find the gaps between them.

Every operator first deduplicates its input by key and day, so a window partition holds at most one row per
calendar day regardless of key skew. Null dates are ignored; null keys form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofyear,
    inline,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    sort_array,
    trunc,
    unix_date,
    when,
    year,
)

from clerkwork.functions.dates import count_days_inclusive
from clerkwork.operators.ordering import add_row_number
from clerkwork.operators.skew import dimension_join


def _select_distinct_days(
    df: DataFrame, date_col: Column | str, keys: Sequence[str]
) -> DataFrame:
    days = df.select(
        *keys,
        (col(date_col) if isinstance(date_col, str) else date_col)
        .cast("date")
        .alias("_day"),
    )
    return days.filter(col("_day").isNotNull()).distinct()


def _day_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_day")


def _find_islands(days: DataFrame, keys: Sequence[str], position: Column) -> DataFrame:
    """Group consecutive positions into islands. Within an island, position minus row number is constant."""
    return (
        days.withColumn("_island", position - row_number().over(_day_window(keys)))
        .groupBy(*keys, "_island")
        .agg(
            F.min("_day").alias("range_start"),
            F.max("_day").alias("range_end"),
            count("*").cast("int").alias("days"),
        )
        .drop("_island")
    )


def date_ranges(
    df: DataFrame,
    date_col: Column | str,
    keys: Sequence[str] = (),
    include_last: bool = True,
) -> DataFrame:
    """Return maximal ranges of consecutive days as ``keys``, ``range_start``, ``range_end`` and ``days``.

    ``include_last=False`` excludes each key's latest range, which may still be open.
    """
    days = _select_distinct_days(df, date_col, keys)
    ranges = (
        _find_islands(days, keys, unix_date("_day"))
        if keys
        else _compute_unkeyed_ranges(days)
    )
    if include_last:
        return ranges
    with_last_start = ranges.withColumn(
        "_last_start", F.max("range_start").over(Window.partitionBy(*keys))
    )
    return with_last_start.filter(col("range_start") < col("_last_start")).drop(
        "_last_start"
    )


def _compute_unkeyed_ranges(days: DataFrame) -> DataFrame:
    """Compute ranges per year, since there is no key to partition by, then merge them across year boundaries."""
    yearly_ranges = _find_islands(
        days.withColumn("_year", year("_day")), ["_year"], unix_date("_day")
    )
    start = col("range_start")
    stop = date_add("range_end", 1)
    is_inside_year = (dayofyear(start) > 1) & (dayofyear(stop) > 1)
    # Only ranges that touch a year boundary (at most two per year) share a group. When one range's exclusive
    # end equals the next range's start, both bounds are removed, which merges the ranges.
    bounds = yearly_ranges.groupBy(when(is_inside_year, start)).agg(
        collect_list(start).alias("starts"), collect_list(stop).alias("stops")
    )
    merged_bounds = arrays_zip(
        sort_array(array_except("starts", "stops")),
        sort_array(array_except("stops", "starts")),
    )
    return bounds.select(inline(merged_bounds).alias("range_start", "stop")).select(
        "range_start",
        date_sub("stop", 1).alias("range_end"),
        datediff("stop", "range_start").alias("days"),
    )


def find_date_neighbours(
    df: DataFrame, date_col: Column | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each ``active_date`` with its ``prev_date``, ``next_date``, ``gap_days`` and ``starts_range`` flag."""
    gap_days = datediff("active_date", "prev_date")
    return (
        _select_distinct_days(df, date_col, keys)
        .select(
            *keys,
            col("_day").alias("active_date"),
            lag("_day").over(_day_window(keys)).alias("prev_date"),
            lead("_day").over(_day_window(keys)).alias("next_date"),
        )
        .withColumns({"gap_days": gap_days, "starts_range": ~gap_days.eqNullSafe(1)})
    )


def chain_consecutive_dates(
    df: DataFrame, date_col: Column | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each ``reached_date`` with its ``range_start`` and ``depth``, the number of days since that start.

    The start date is forward-filled with a running maximum, so a range of any length takes one pass.
    """
    is_consecutive = datediff("_day", lag("_day").over(_day_window(keys))).eqNullSafe(1)
    return (
        _select_distinct_days(df, date_col, keys)
        .withColumn("_start", when(~is_consecutive, col("_day")))
        .select(
            *keys,
            col("_day").alias("reached_date"),
            F.max("_start").over(_day_window(keys)).alias("range_start"),
        )
        .withColumn("depth", datediff("reached_date", "range_start"))
    )


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ranges per key, computing ``aggregates`` over each merged group."""
    window = Window.partitionBy(*keys).orderBy("range_start", "range_end")
    prev_max_end = F.max("range_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("_after_gap", datediff("range_start", prev_max_end) > 1)
        .withColumn("_island", count_if("_after_gap").over(window))
        .groupBy(*keys, "_island")
        .agg(
            F.min("range_start").alias("range_start"),
            F.max("range_end").alias("range_end"),
            count_days_inclusive(F.min("range_start"), F.max("range_end")).alias(
                "days"
            ),
            *aggregates,
        )
        .drop("_island")
    )


def count_inner_ranges(
    ranges: DataFrame, inner_ranges: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` to merged ``ranges``, counting the original ``inner_ranges`` contained in each."""
    combined = ranges.withColumn("_inner", lit(False)).unionByName(
        inner_ranges.withColumn("_inner", lit(True))
    )
    return merge_ranges(combined, keys, count_if("_inner").alias(output_col))


def find_missing_ranges(
    df: DataFrame, date_col: Column | str, keys: Sequence[str], through: date
) -> DataFrame:
    """Find ranges of missing days between each key's first date and ``through``.

    Returns ``keys``, ``gap_start``, ``gap_end``, ``days`` and a ``still_open`` flag.
    """
    last_day = lit(through)
    return (
        _select_distinct_days(df, date_col, keys)
        .filter(col("_day") <= last_day)
        .select(
            *keys,
            date_add("_day", 1).alias("gap_start"),
            coalesce(date_sub(lead("_day").over(_day_window(keys)), 1), last_day).alias(
                "gap_end"
            ),
        )
        .withColumns(
            {
                "days": count_days_inclusive("gap_start", "gap_end"),
                "still_open": col("gap_end") == last_day,
            }
        )
        .filter(col("days") > 0)
    )


def find_missing_months(
    df: DataFrame, date_col: Column | str, keys: Sequence[str]
) -> DataFrame:
    """Find ranges of missing months between each key's first and last month with data.

    Returns ``keys``, ``gap_start`` and ``gap_end`` (month start dates) and the length in ``months``.
    """
    return (
        _select_distinct_days(df, trunc(date_col, "month"), keys)
        .select(
            *keys,
            add_months("_day", 1).alias("gap_start"),
            add_months(lead("_day").over(_day_window(keys)), -1).alias("gap_end"),
        )
        .withColumn("months", months_between("gap_end", "gap_start").cast("int") + 1)
        .filter(col("months") > 0)
    )


def compute_calendar_ranges(
    df: DataFrame, date_col: str, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Compute ranges like ``date_ranges``, considering only the dates in the ``date_col`` column of ``calendar``.

    Weekends and holidays missing from the calendar neither break a range nor count towards its ``days``.
    """
    positions = add_row_number(
        _select_distinct_days(calendar, date_col, ()), ["_day"], "_position"
    )
    days = dimension_join(
        _select_distinct_days(df, date_col, keys), positions, ["_day"], "inner"
    )
    return _find_islands(days, keys, col("_position"))
