"""Helpers for reading corpus tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from clerkwork.operators.skew import get_shuffle_partitions
from clerkwork.runtime import folders
from clerkwork.sources.catalog import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Parquet files above this size have multiple row groups, which Spark reads in parallel.
MAX_ROW_GROUP_BYTES = 1 << 30


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a single small file, which may have only one row group and so run as a single task."""
    spark, files = df.sparkSession, df.inputFiles()
    if (
        len(files) == 1
        and folders.size(spark, unquote(files[0])) <= MAX_ROW_GROUP_BYTES
    ):
        return df.repartition(get_shuffle_partitions(spark))
    return df
