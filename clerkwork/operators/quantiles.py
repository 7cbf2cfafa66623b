"""Approximate quantiles of monetary amounts. Each result is an actual value in its group, at full decimal precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    trunc,
    when,
)

from clerkwork.functions.statistics import QUANTILES, quantile_estimates

_TIE_STEPS = 200


def compute_monthly_quantiles(
    df: DataFrame, time_col: str, amount_col: str
) -> DataFrame:
    """Compute the row ``count`` and ``QUANTILES`` of a decimal column per ``month_start``, within 0.6% rank error.

    The sketch uses doubles, so nearby large amounts can round to the same value. The first pass estimates each
    quantile as a double; the second ranks the amounts tied at that double by their decimal offset from it.
    """
    amounts = df.select(trunc(time_col, "month").alias("month_start"), amount_col)
    as_decimal = col(amount_col)
    as_double = col(amount_col).cast("double")
    data_type = df.schema[amount_col].dataType
    percentile_grid = expr(
        f"array({', '.join(f'{step / _TIE_STEPS}D' for step in range(_TIE_STEPS + 1))})"
    )

    def refine_quantile(name: str, probability: float) -> Column:
        estimate = col("estimates")[name]
        is_tied = as_double == estimate
        base = estimate.cast(data_type)
        tie_percentile = (
            probability * count("*") - count_if(as_double < estimate)
        ) / count_if(is_tied)
        step = least(
            greatest(ceil(tie_percentile * _TIE_STEPS), lit(0)), lit(_TIE_STEPS)
        )
        offsets = percentile_approx(when(is_tied, as_decimal - base), percentile_grid)
        return (F.min(base) + offsets[step]).cast(data_type).alias(name)

    sketches = amounts.groupBy("month_start").agg(
        quantile_estimates(as_double).alias("estimates")
    )
    # One row per calendar month is safe to broadcast.
    by_month = amounts.join(broadcast(sketches), "month_start").groupBy("month_start")
    return by_month.agg(
        count("*").alias("count"),
        *(refine_quantile(*quantile) for quantile in QUANTILES.items()),
    )
