"""Run Python inside Spark tasks for file and network I/O that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from itertools import islice
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clerkwork
from clerkwork.runtime.batches import rebatch_by_group

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(clerkwork)

# Limits on how much input a task holds in memory as Python objects at once.
_RECORDS_AT_A_TIME = 256
_BYTES_AT_A_TIME = 1 << 20

Record = dict[str, Any]
T = TypeVar("T")


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[Record]],
    added_fields: str = "",
    drops: Iterable[str] = (),
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dictionaries, using Arrow batches for input and output.

    The result has the columns of ``df`` except ``drops``, followed by the DDL fields in ``added_fields``.
    Keys missing from an output record become null.
    """
    retained_fields = [field for field in df.schema if field.name not in drops]
    schema = StructType(
        retained_fields
        + (StructType.fromDDL(added_fields).fields if added_fields else [])
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = rebatch_by_group(
            batches, [], _RECORDS_AT_A_TIME, _BYTES_AT_A_TIME
        )
        results = iter(
            func(record for batch in resized_batches for record in batch.to_pylist())
        )
        while chunk := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def batch_udf(
    func: Callable[..., Iterable[pa.Array]], return_type: str, *inputs: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes one array per input column and may yield its result in chunks."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(*batch.flatten())

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    return arrow_udf(map_batches, return_type)(input_struct)


def one_partition_per_value(
    spark: SparkSession, values: Sequence[Any], column_name: str
) -> DataFrame:
    """Create a single-column DataFrame from a small sequence of ``values``, with one value per partition."""
    index_df = spark.range(len(values), numPartitions=len(values))
    return index_df.select(
        get(lit(list(values)), col("id").cast("int")).alias(column_name)
    )


def ensure_parallelism(df: DataFrame, scan_df: DataFrame | None = None) -> DataFrame:
    """Repartition ``df`` to the default parallelism unless its scan already has enough partitions.

    If ``df`` is not itself a scan, pass its source scan as ``scan_df``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if (df if scan_df is None else scan_df).rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and wait for all of them to finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
