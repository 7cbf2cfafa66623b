"""A persistent table of date ranges that merges new and late-arriving dates without rescanning history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from clerkwork.operators.ranges import date_ranges, merge_ranges
from clerkwork.sinks.tables import KeyedTable


class RangeStore:
    """Stores the maximal contiguous date ranges per key, equivalent to running ``date_ranges`` on the full history.

    ``key_ddl`` declares the key columns, for example ``"dataset_id BIGINT"``.
    """

    def __init__(self, spark: SparkSession, folder: str, key_ddl: str):
        self.keys: Sequence[str] = StructType.fromDDL(key_ddl).names
        schema = f"{key_ddl}, range_start DATE, range_end DATE, days INT"
        self._table = KeyedTable(spark, folder, self.keys, schema)

    def add_days(
        self, df: DataFrame, date_col: Column | str, version: int | None = None
    ) -> None:
        """Merge the dates in ``df``, rewriting only the keys it contains. Dates already covered have no effect."""
        self._table.merge(
            date_ranges(df, date_col, self.keys),
            lambda ranges: merge_ranges(ranges, self.keys),
            version,
        )

    def read(self) -> DataFrame:
        return self._table.read()
