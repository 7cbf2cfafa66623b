"""Workbook header validation and column type inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    lit,
    when,
)

from clerkwork.functions.text import is_full_match
from clerkwork.operators.workbooks.arrivals import OBJECT_KEY
from clerkwork.operators.workbooks.cleaning import strip_headers


def check_headers(blocks: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return each workbook's ``status`` and, if it was read, its missing headers, extra headers and duplicate count."""
    sheets = strip_headers(blocks.filter(col("block") == 0)).withColumn(
        "headers", array_compact("headers")
    )
    return sheets.select(
        *OBJECT_KEY,
        "status",
        array_join(array_except(lit(list(expected)), "headers"), "|").alias(
            "missing_headers"
        ),
        array_join(
            F.filter("headers", lambda header: ~header.isin(*expected)), "|"
        ).alias("extra_headers"),
        (array_size("headers") - array_size(array_distinct("headers"))).alias(
            "repeated_headers"
        ),
    )


def basic_type_checks() -> dict[str, Column]:
    """Return predicates that test a cell's ``value`` against each type, narrowest type first."""
    value = col("value")
    return {
        "boolean": value.isin("True", "False"),
        "bigint": is_full_match(value, "-?[0-9]{1,18}"),
        "double": is_full_match(value, r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"),
    }


def date_type_checks() -> dict[str, Column]:
    """Return the additional date and timestamp predicates for sheets whose date cells were read as ISO strings."""
    value = col("value")
    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    is_parseable = value.try_cast("timestamp_ntz").isNotNull()
    return {
        "date": is_full_match(value, date_pattern) & is_parseable,
        "timestamp_ntz": is_full_match(
            value, date_pattern + "([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
        )
        & is_parseable,
    }


def infer_column_types(
    cells: DataFrame, type_checks: Mapping[str, Column]
) -> DataFrame:
    """Return the non-null count (``filled_cells``) and inferred type of each sheet column from ``explode_cells``.

    The inferred type is the first in ``type_checks`` that matches every value in the column.
    """
    candidate_types = [
        when(bool_and(predicate), name) for name, predicate in type_checks.items()
    ]
    return cells.groupBy(*cells.drop("row_number", "value").columns).agg(
        count("*").alias("filled_cells"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
    )
