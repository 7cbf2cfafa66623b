"""Object stores for workbooks, backed by a table or by a folder laid out as ``<root>/<bucket>/<key>``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from clerkwork.operators.pruning import build_pushdown_filter
from clerkwork.operators.sieve import prefiltered_join
from clerkwork.operators.workbooks.arrivals import OBJECT_KEY
from clerkwork.runtime.files import FolderFiles, is_name_error
from clerkwork.runtime.folders import qualify
from clerkwork.runtime.tasks import Record, map_records, ensure_parallelism
from clerkwork.sources.listing import walk_files

_OBJECTS_PER_TASK = 2000


class ObjectStore(Protocol):
    def keys(self) -> DataFrame:
        """Return ``bucket`` and ``object_key`` for every stored object."""
        return self.listing().select(*OBJECT_KEY)

    def listing(self) -> DataFrame:
        """Return ``bucket``, ``object_key`` and ``stored_at`` for every stored object."""

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Add ``stored_at`` and ``content`` to distinct keys, partitioning the result for parallel parsing.

        ``stored_at`` is null if the object does not exist; ``content`` is null if it cannot be read. ``keys_df``
        is scanned more than once and its size determines the plan, so it should come from a stored table.
        """


@dataclass(frozen=True)
class TableStore(ObjectStore):
    """An object store backed by a table with the ``stored_objects`` schema.

    Keep its files sorted by ``object_key`` so that fetching a few objects can skip most of the data.
    """

    objects: DataFrame

    def listing(self) -> DataFrame:
        return self.objects.select(*OBJECT_KEY, "stored_at")

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        # An outer join would shuffle the whole store even for a few keys. A semi join can filter it without a shuffle.
        matched_df = prefiltered_join(
            self.objects.filter(build_pushdown_filter(keys_df, "object_key")),
            keys_df,
            OBJECT_KEY,
            "left_semi",
        )
        missing_df = keys_df.join(
            matched_df.select(*OBJECT_KEY), OBJECT_KEY, "left_anti"
        )
        return ensure_parallelism(matched_df, self.objects).unionByName(
            missing_df, allowMissingColumns=True
        )


@dataclass(frozen=True)
class FolderStore(ObjectStore):
    """An object store backed by a shared folder. Executors list the files, and read them through ``open_folder``."""

    spark: SparkSession
    root: str
    open_folder: Callable[[str], FolderFiles] = FolderFiles

    def listing(self) -> DataFrame:
        """List objects, splitting each path into bucket and key at the first slash. Ignore files outside a bucket."""
        parts = split("path", "/", 2)
        files_df = walk_files(self.spark, self.root, with_times=True).filter(
            col("path").contains("/")
        )
        return files_df.select(parts[0], get(parts, 1), "modified_at").toDF(
            *OBJECT_KEY, "stored_at"
        )

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read the requested objects. A storage outage fails the fetch instead of being reported per object."""
        root = qualify(self.spark, self.root)
        open_folder = self.open_folder

        def read_partition(records: Iterator[Record]) -> Iterator[Record]:
            files = open_folder(root)
            for record in records:
                path = f"{record['bucket']}/{record['object_key']}"
                try:
                    if (info := files.info(path)).is_file:
                        record["stored_at"] = info.mtime.replace(tzinfo=None)
                        record["content"] = files.read(path)
                except OSError as error:
                    if not (
                        isinstance(error, FileNotFoundError | PermissionError)
                        or is_name_error(error)
                    ):
                        raise
                yield record

        parallelism = self.spark.sparkContext.defaultParallelism
        partitioned_df = keys_df.repartition(
            max(parallelism, keys_df.count() // _OBJECTS_PER_TASK)
        )
        return map_records(
            partitioned_df,
            read_partition,
            "stored_at TIMESTAMP_NTZ, content BINARY",
            rows_per_batch=1,
        )
