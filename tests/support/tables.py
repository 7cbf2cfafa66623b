"""Build input tables from row dictionaries. Omitted columns default to null."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from clerkwork.sources.catalog import TABLE_DDL, table_schema
from clerkwork.streaming.job import read_feed


def _to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema(name)))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), table_schema(name))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every catalog table as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_DDL:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class FileStreamSource:
    """Streaming source for tests. Each batch of rows is written as one file and read as one micro-batch."""

    def __init__(self, spark: SparkSession, source_dir: Path, name: str):
        self._spark = spark
        self._folder = source_dir
        self._name = name
        self._clock = int(time.time()) - 3600
        source_dir.mkdir()

    def deliver(self, *batches: Iterable[dict]) -> DataFrame:
        """Write the batches and return a streaming DataFrame over the whole directory."""
        for rows in batches:
            self._clock += 1
            path = self._folder / f"{self._clock}.parquet"
            pq.write_table(_to_arrow_table(self._name, rows), path)
            os.utime(path, (self._clock, self._clock))
        return read_feed(self._spark, str(self._folder), self._name, max_files=1)
