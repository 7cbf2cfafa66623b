"""Sample training rows for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def sample_training_rows(df: DataFrame, total_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of the ``total_rows`` distinct rows by hashing their values.

    Most rows are filtered out before the sort, which would otherwise collect ``max_rows`` from every partition.
    """
    row_hash = xxhash64(*df.columns)
    candidates = df.filter(pmod(row_hash, lit(max(total_rows, 1))) < 2 * max_rows + 100)
    return candidates.orderBy(row_hash).limit(max_rows)
