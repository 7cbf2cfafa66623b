"""DataFrame utilities shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).filter(lit(False))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, lit(True))


def with_constant_columns(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add or replace constant columns, given as Python values or Column expressions."""
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def split_failures(df: DataFrame, error_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and failed rows. Valid rows have a null ``error_column`` and are returned without it."""
    has_error = col(error_column).isNotNull()
    return df.filter(~has_error).drop(error_column), df.filter(has_error)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window: partial aggregation reduces the rows before the shuffle,
    so heavily skewed keys are safe.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)
