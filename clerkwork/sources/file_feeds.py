"""Feeds of dated files, listed by month."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, octet_length, when

from clerkwork.operators.frames import latest_per_key
from clerkwork.operators.ingest.lookback import LISTING_MONTH, Lookback
from clerkwork.runtime.files import FolderFiles
from clerkwork.runtime.folders import qualify
from clerkwork.runtime.tasks import Record, map_records, one_partition_per_value

FETCHED_SCHEMA = """
    file_name STRING, source_year INT, source_month INT, content BINARY, size_bytes BIGINT, error STRING
"""


class FileFeed(Protocol):
    def fetch(self, lookback: Lookback, skip: DataFrame) -> DataFrame:
        """Return one ``FETCHED_SCHEMA`` row per file name listed in the months of the lookback window.

        A failed transfer sets ``error`` instead of ``content`` and does not affect other files. Files in ``skip``
        are listed but not transferred, so both columns are null.
        """


def with_transfer_result(files_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``error`` to a listing, treating null ``content`` as a failed transfer."""
    error = when(col("content").isNull(), "the source delivered no content")
    return files_df.withColumns(
        {"size_bytes": octet_length("content").cast("bigint"), "error": error}
    )


def _mark_skipped(listing_df: DataFrame, skip: DataFrame) -> DataFrame:
    return listing_df.join(
        skip.select("file_name", lit(True).alias("skipped")).distinct(),
        "file_name",
        "left",
    )


@dataclass(frozen=True)
class TableFeed:
    """A file feed backed by a table with the ``source_files`` schema."""

    files: DataFrame

    def fetch(self, lookback: Lookback, skip: DataFrame) -> DataFrame:
        listing_df = self.files.filter(lookback.covers_listing()).select(
            "file_name", *LISTING_MONTH, "content"
        )
        fetched_df = _mark_skipped(
            with_transfer_result(listing_df.dropDuplicates(["file_name"])), skip
        )
        result_cols = {
            name: when(isnull("skipped"), col(name))
            for name in ("content", "size_bytes", "error")
        }
        return fetched_df.withColumns(result_cols).drop("skipped")


@dataclass(frozen=True)
class RemoteFeed:
    """A file feed backed by a web or FTP site, accessed through two functions that run on the executors.

    ``list_month(year, month)`` returns file names, and ``download(year, month, name)`` returns bytes. Months
    are listed in parallel; downloads are then repartitioned across ``connections`` tasks, so a large
    month does not cause skew.
    """

    list_month: Callable[[int, int], Iterable[str]]
    download: Callable[[int, int, str], bytes]
    connections: int = 32

    def fetch(self, lookback: Lookback, skip: DataFrame) -> DataFrame:
        list_month = self.list_month
        download = self.download

        def list_partition(records: Iterator[Record]) -> Iterator[Record]:
            for month in (record["month"] for record in records):
                for name in list_month(month.year, month.month):
                    yield {
                        "file_name": name,
                        "source_year": month.year,
                        "source_month": month.month,
                    }

        def download_partition(files: Iterator[Record]) -> Iterator[Record]:
            for file in files:
                try:
                    if not file["skipped"]:
                        content = download(
                            file["source_year"], file["source_month"], file["file_name"]
                        )
                        file.update(content=content, size_bytes=len(content))
                except Exception as error:
                    file.update(error=f"{type(error).__name__}: {error}")
                yield file

        months_df = one_partition_per_value(skip.sparkSession, lookback.months, "month")
        listing_df = map_records(
            months_df,
            list_partition,
            "file_name STRING, source_year INT, source_month INT",
            ["month"],
        )
        partitioned_df = _mark_skipped(
            latest_per_key(listing_df, ["file_name"], LISTING_MONTH), skip
        ).repartition(self.connections)
        added_ddl = "content BINARY, size_bytes BIGINT, error STRING"
        return map_records(
            partitioned_df,
            download_partition,
            added_ddl,
            drops=["skipped"],
            rows_per_batch=1,
        )


def folder_feed(
    spark: SparkSession,
    root: str,
    open_folder: Callable[[str], FolderFiles] = FolderFiles,
) -> RemoteFeed:
    """Create a feed for a shared folder laid out as ``<root>/<yyyy>/<MM>/<name>``."""
    files = open_folder(qualify(spark, root))

    def list_month(year: int, month: int) -> list[str]:
        return [
            entry.base_name
            for entry in files.entries(f"{year}/{month:02}")
            if entry.is_file
        ]

    def download(year: int, month: int, name: str) -> bytes:
        return files.read(f"{year}/{month:02}/{name}")

    return RemoteFeed(
        list_month, download, connections=4 * spark.sparkContext.defaultParallelism
    )
