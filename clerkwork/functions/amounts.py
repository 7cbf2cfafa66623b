"""Column expressions for monetary amounts and order numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    printf,
    replace,
    rpad,
    substring_index,
    transform,
    when,
)

MONEY_TYPE = "decimal(19,4)"
# At or above this magnitude, Java may format a double with more digits than it needs to round-trip.
_LARGE_NUMBER_THRESHOLD = 1e15


def is_finite(number: Column) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def money_delta(old: Column, new: Column) -> Column:
    """Compute ``new - old`` in exact decimal arithmetic. With doubles, 1.1 - 1.0 would exceed a tolerance of 0.1."""
    return new.cast(MONEY_TYPE) - old.cast(MONEY_TYPE)


def _to_shortest_scientific(number: Column) -> Column:
    """Format a finite number in scientific notation with the fewest digits that round-trip."""
    candidates = transform(
        lit([f"%.{precision}e" for precision in range(18)]),
        lambda fmt: printf(fmt, number),
    )
    return get(F.filter(candidates, lambda text: text.cast("double") == number), 0)


def _to_fixed_point(scientific: Column) -> Column:
    """Convert scientific notation to fixed point with two decimal places, even beyond Spark's decimal range."""
    digits = replace(substring_index(scientific, "e", 1), lit("."))
    width = (
        substring_index(scientific, "e", -1).cast("int")
        + 1
        + scientific.startswith("-").cast("int")
    )
    overflow_fallback = concat(rpad(digits, width, "0"), lit(".00"))
    return coalesce(
        scientific.try_cast("decimal(38,2)").cast("string"), overflow_fallback
    )


def order_label(order_number: Column) -> Column:
    """``for order 7.13``: the shortest decimal form with two decimals, halves away from zero. Null unless finite."""
    standard_case = when(
        F.abs(order_number) < _LARGE_NUMBER_THRESHOLD,
        order_number.cast("decimal(38,2)").cast("string"),
    )
    formatted = standard_case.when(
        is_finite(order_number), _to_fixed_point(_to_shortest_scientific(order_number))
    )
    return concat(lit("for order "), formatted)
