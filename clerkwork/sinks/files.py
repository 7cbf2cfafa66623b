"""Sinks that write files with explicit names, which Spark's built-in writers do not support.

Executors write each file atomically, so task retries are idempotent. Writes happen lazily, whenever the
returned DataFrames are evaluated: materialize them once and use the materialized result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from clerkwork.runtime.files import FolderFiles, is_name_error
from clerkwork.runtime.folders import qualify
from clerkwork.runtime.tasks import Record, map_records


def sink_land_files(
    files: DataFrame, folder: str, name_column: str = "file_name"
) -> DataFrame:
    """Write each row's ``content`` to ``<folder>/<name>`` and return the rows without that column.

    An invalid file name sets the row's ``error`` column and does not affect other files. A storage error
    fails the task so that the write is retried. Existing files with identical content are skipped.
    Rows with null content pass through.
    """
    root = qualify(files.sparkSession, folder)

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        target = FolderFiles(root)
        for record in records:
            name = record[name_column]
            content = record.pop("content")
            try:
                if content is not None and not target.holds(name, content):
                    with target.writer(name) as stream:
                        stream.write(content)
            except OSError as error:
                if not is_name_error(error):
                    raise
                record["error"] = str(error)
            yield record

    return map_records(files, write_partition, drops=["content"])


def sink_csv_per_source(blocks: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``text`` to its ``csv_path`` in ``block`` order and return the rows without ``text``.

    All blocks of a file must be in the same partition, as the sheet reader produces them. Blocks are streamed
    to the file rather than collected in memory. Rows with a null path pass through.
    """
    root = qualify(blocks.sparkSession, folder)

    def write_partition(records: Iterator[Record]) -> Iterator[Record]:
        target = FolderFiles(root)
        for path, file_blocks in groupby(records, itemgetter("csv_path")):
            if path is None:
                yield from file_blocks
                continue
            with target.writer(path) as stream:
                for block in file_blocks:
                    stream.write(block.pop("text").encode())
                    yield block

    return map_records(
        blocks.sortWithinPartitions("csv_path", "block"),
        write_partition,
        drops=["text"],
    )
