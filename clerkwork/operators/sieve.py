"""Join results for a subset of rows back to the full table, using a bitmap prefilter to reduce shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from clerkwork.operators import skew
from clerkwork.operators.frames import unique_column_name

# The bitmap filter is at most 16 MB, split into pages of the size produced by Spark's bitmap functions.
SIEVE_BITS = 1 << 27
_PAGE_BITS = 1 << 15


def prefiltered_join(
    rows: DataFrame, findings: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys``, whose data types must match on both sides.

    ``findings`` is broadcast if its measured size is small. Otherwise a bitmap of its key hashes (a single-hash
    Bloom filter) is broadcast, and only candidate matches are shuffled for the exact join. If ``findings`` has more
    rows than the bitmap has bits, all rows are shuffled. The result always equals that of a regular join, but
    ``rows`` may be scanned more than once.
    """
    return skew.dimension_join(
        rows, findings, keys, how, large_join=_bitmap_filtered_join
    )


def _bitmap_filtered_join(
    rows: DataFrame, findings: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    if findings.count() > SIEVE_BITS:
        return skew.skew_join(rows, skew.force_shuffle_join(findings), keys, how)
    page_col, bitmap_col = (
        unique_column_name(base_name, rows) for base_name in ("_page", "_bitmap")
    )
    bit_index = pmod(xxhash64(*keys), lit(SIEVE_BITS))
    page_number = floor(bit_index / _PAGE_BITS)
    bit_offset = bit_index % _PAGE_BITS

    # Repartition by page before aggregating; otherwise every task would shuffle its own partial bitmap filter.
    bit_positions = findings.select(
        page_number.alias(page_col), bit_offset.alias("bit")
    ).repartition(page_col)
    bitmap_filter = bit_positions.groupBy(page_col).agg(
        bitmap_construct_agg("bit").alias(bitmap_col)
    )
    probed = rows.withColumn(page_col, page_number).join(
        broadcast(bitmap_filter), page_col, "left"
    )
    may_match = _has_bit(col(bitmap_col), bit_offset.cast("int"))
    candidates, unmatched = (
        probed.filter(cond).drop(page_col, bitmap_col)
        for cond in (may_match, ~may_match)
    )

    joined = skew.skew_join(
        candidates, skew.force_shuffle_join(findings), keys, how, keys_like=rows
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _has_bit(bitmap: Column, bit_offset: Column) -> Column:
    """Check whether the bit at ``bit_offset`` is set. Returns false for a null bitmap."""
    byte = conv(
        F.hex(substring(bitmap, shiftright(bit_offset, 3) + 1, 1)), 16, 10
    ).cast("int")
    return bit_get(byte, bit_offset % 8).eqNullSafe(1)
