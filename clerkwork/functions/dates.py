"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    last_day,
    lit,
    substring_index,
    trunc,
    year,
)

_RUN_ID_FORMAT = "%Y%m%d%H%M%S"


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def make_run_id(run_ts: datetime) -> int:
    """Derive a run ID from ``run_ts``. IDs increase with run time, and a retry reuses the same ID."""
    return int(run_ts.strftime(_RUN_ID_FORMAT))


def run_time(run_id: int) -> datetime:
    """Parse a run ID back into its timestamp. Inverse of ``make_run_id``."""
    return datetime.strptime(str(run_id), _RUN_ID_FORMAT)


def count_days_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def month_bounds(day: Column | str) -> list[Column]:
    """Return ``first_day`` and ``last_day`` columns for the month containing ``day``."""
    return [trunc(day, "month").alias("first_day"), last_day(day).alias("last_day")]


def date_labels(day: Column | str) -> list[Column]:
    """Return ``file_year``, the two-digit ``file_month`` and the English ``month_name`` as string columns."""
    return [
        year(day).cast("string").alias("file_year"),
        date_format(day, "MM").alias("file_month"),
        date_format(day, "MMMM").alias("month_name"),
    ]
