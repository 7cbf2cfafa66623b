"""Sketch-based approximate aggregates that use bounded memory per group, regardless of group size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14


def quantile_estimates(value: Column | str) -> Column:
    """Return a struct of approximate ``QUANTILES``. Each is a value from the group with at most 0.01% rank error."""
    estimates = percentile_approx(value, list(QUANTILES.values()), 10_000)
    return struct(
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashing them first to support doubles and empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _SKETCH_PRECISION
    )
