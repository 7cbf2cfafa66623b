"""Operators for the monthly activity report, which has one row of metrics per site and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    lit,
    make_date,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
)

from clerkwork.functions.text import first_failed_check, is_blank, is_full_match
from clerkwork.operators.frames import all_of, latest_per_key
from clerkwork.operators.ranges import find_missing_months
from clerkwork.operators.workbooks.arrivals import OBJECT_KEY

REPORT_KEY = ["year", "month", "id"]
METRIC_COLUMNS = ["count", "encounters", "appointments"]
REPORT_TYPES = {
    "year": "int",
    "month": "int",
    **dict.fromkeys(METRIC_COLUMNS, "bigint"),
}
# Sort order for deduplication: the last row per site and month is kept.
SUBMISSION_ORDER = ["stored_at", *OBJECT_KEY, "row_number"]


def _validation_rules() -> dict[str, Column]:
    """Return the validation predicate for each raw string column. Metrics may be null but not malformed."""
    return {
        "id": ~is_blank("id"),
        "year": is_full_match(col("year"), "[0-9]{4}"),
        "month": is_full_match(col("month"), "0?[1-9]|1[0-2]"),
        **{
            name: col(name).isNull() | is_full_match(col(name), "[0-9]{1,9}")
            for name in METRIC_COLUMNS
        },
    }


def find_invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, adding ``bad_column`` and ``bad_value`` for the first failed rule."""
    rules = _validation_rules()
    values_by_column = map_from_arrays(lit(list(rules)), array(*rules))
    invalid_df = df.withColumn("bad_column", first_failed_check(rules)).dropna(
        subset="bad_column"
    )
    return invalid_df.withColumn("bad_value", values_by_column[col("bad_column")])


def cast_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with numeric columns cast to ``REPORT_TYPES``."""
    casts = {
        name: col(name).try_cast(data_type) for name, data_type in REPORT_TYPES.items()
    }
    return df.filter(all_of(_validation_rules().values())).withColumns(casts)


def latest_submissions(typed_df: DataFrame) -> DataFrame:
    return latest_per_key(typed_df, REPORT_KEY, SUBMISSION_ORDER)


def find_restated_metrics(typed_df: DataFrame) -> DataFrame:
    """Return a row per site, month and metric (``figure``) whose ``latest_value`` differs from its ``first_value``."""
    sort_key = struct(*SUBMISSION_ORDER)
    metrics = array(*METRIC_COLUMNS)
    monthly_df = typed_df.groupBy("id", "year", "month").agg(
        count("*").alias("submissions"),
        lit(METRIC_COLUMNS).alias("figure"),
        min_by(metrics, sort_key).alias("first_value"),
        max_by(metrics, sort_key).alias("latest_value"),
    )
    exploded_metrics = inline(arrays_zip("figure", "first_value", "latest_value"))
    is_restated = ~col("first_value").eqNullSafe(col("latest_value"))
    return monthly_df.select(
        "id", "year", "month", "submissions", exploded_metrics
    ).filter(is_restated)


def find_unreported_months(typed_df: DataFrame) -> DataFrame:
    """Return the ranges of missing months between each site's reported months."""
    month_start = when(col("year") > 0, make_date("year", "month", lit(1)))
    return find_missing_months(typed_df, month_start, ["id"])
