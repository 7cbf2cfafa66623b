"""Distributed file listing on the executors, one task per folder.

Spark's built-in file listing skips empty files and names that start with ``_``, both of which are valid data here.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.runtime.files import FolderFiles
from clerkwork.runtime.folders import qualify
from clerkwork.runtime.scratch import materialize
from clerkwork.runtime.tasks import (
    Record,
    map_records,
    one_partition_per_value,
    ensure_parallelism,
)


def _list_entries(folders_df: DataFrame, root: str) -> DataFrame:
    root = qualify(folders_df.sparkSession, root)

    def list_partition(records: Iterator[Record]) -> Iterator[Record]:
        files = FolderFiles(root)
        for record in records:
            for entry in files.entries(record["path"]):
                yield {
                    "path": posixpath.join(record["path"], entry.base_name),
                    "file_name": entry.base_name,
                    "size_bytes": entry.size,
                    "is_file": entry.is_file,
                    "modified_at": entry.mtime and entry.mtime.replace(tzinfo=None),
                }

    added_ddl = "file_name STRING, size_bytes BIGINT, is_file BOOLEAN, modified_at TIMESTAMP_NTZ"
    return map_records(folders_df, list_partition, added_ddl)


def scan_file_manifest(
    spark: SparkSession, root: str, folders: Sequence[str] = ("",)
) -> DataFrame:
    """List ``path``, ``file_name`` and ``size_bytes`` for the files in ``root``, non-recursively.

    If a dataset is too large for one listing, split it into ``folders`` under the root, which are listed in parallel.
    """
    return (
        _list_entries(one_partition_per_value(spark, folders, "path"), root)
        .filter("is_file")
        .drop("is_file", "modified_at")
    )


def walk_files(spark: SparkSession, root: str, with_times: bool = False) -> DataFrame:
    """List files like ``scan_file_manifest``, but recursively. Folders at the same depth are listed in parallel.

    ``with_times`` adds ``modified_at``, in UTC.
    """
    level_dfs = []
    folders_df = one_partition_per_value(spark, [""], "path")
    while not folders_df.isEmpty():
        entries_df = materialize(_list_entries(folders_df, root))
        level_dfs.append(entries_df.filter("is_file").drop("is_file"))
        folders_df = ensure_parallelism(
            entries_df.filter(~col("is_file")).select("path")
        )
    files_df = reduce(DataFrame.union, level_dfs)
    return files_df if with_times else files_df.drop("modified_at")
