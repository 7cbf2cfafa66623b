"""Write pages to WARC archives and read them back, one file per task."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.llm.texts import whole_text
from clerkwork.llm.warc_records import (
    format_sha1_digest,
    serialize_record,
    scan_records,
)
from clerkwork.operators import skew
from clerkwork.operators.frames import column_named, unique_column_name
from clerkwork.operators.sieve import prefiltered_join
from clerkwork.runtime import folders
from clerkwork.runtime.files import FolderFiles
from clerkwork.runtime.scratch import keep_only_result, materialize
from clerkwork.runtime.tasks import Record, map_records
from clerkwork.sources.listing import walk_files

MIN_REVISIT_BYTES = 1000
MAX_RECORD_BYTES = 1 << 30
PAGE_ID_HEADER = "page-id"
RECORD_COLUMNS = """
    file STRING, offset BIGINT, record_type STRING, record_id STRING, refers_to STRING, url STRING,
    headers MAP<STRING, STRING>, http_head STRING, payload BINARY, error STRING
"""
# The WARC standard's profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096


@keep_only_result
def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must not already contain archives.

    Identical HTML payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the highest ID become
    response records, and the rest become revisit records that refer to one of them. Duplicate rows each get a
    record, null IDs sort lowest, null HTML is treated as empty, and other columns are ignored. Returns each
    ``file`` with its count of ``records``.

    Each task commits its file atomically and names it after the partition ID, so task retries are idempotent.
    """
    root = folders.qualify(pages.sparkSession, output_dir)
    if any(
        filename.endswith(".warc.gz")
        for filename in folders.modification_times(pages.sparkSession, root)
    ):
        raise FileExistsError(f"{root} already holds archives")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[Record]) -> Iterator[Record]:
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with FolderFiles(root).writer(filename) as archive:
            for count, row in enumerate(chain([first_row], rows), start=1):
                archive.write(_serialize_page_record(row, warc_date, compression_level))
        yield {"file": filename, "records": count}

    records = _plan_records(pages, min_revisit_bytes)
    return map_records(
        records, write_partition, "file STRING, records BIGINT", drops=records.columns
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign record IDs and link duplicates to their original, grouping by digest to avoid shuffling payloads."""
    rows = pages.select(
        "page_id", "url", whole_text("html").cast("binary").alias("payload")
    )
    rows = rows.withColumns({"digest": sha2("payload", 256), "size": length("payload")})
    rows = rows.withColumn(
        "record_id", _record_id(to_json(struct("page_id", "url", "digest")))
    )
    groups = rows.where(col("size") >= min_revisit_bytes).groupBy("digest")
    groups = groups.agg(
        F.count("*").alias("count"),
        F.max(struct("page_id", "record_id", "url")).alias("original"),
    )
    return prefiltered_join(
        rows, materialize(groups.where("count > 1").drop("count")), ["digest"], "left"
    )


def _record_id(record_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that any task can reference a record written by another."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(
        sha2(record_key, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialize_page_record(
    row: Record, warc_date: str, compression_level: int
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": format_sha1_digest(
            hashlib.sha1(row["payload"]).digest()
        ),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: row["page_id"],
    }
    http_head = _HTTP_HEAD % row["size"]
    original = row["original"]
    if original is None or original["page_id"] == row["page_id"]:
        return serialize_record(headers, http_head + row["payload"], compression_level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": warc_date,
    }
    return serialize_record(headers | revisit_headers, http_head, compression_level)


def read_archives(
    spark: SparkSession, input_dir: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read every record in the ``*.warc.gz`` files under ``input_dir``, using the ``RECORD_COLUMNS`` schema.

    The result is empty if there are no such files. ``payload`` is the body as stored for HTTP records, and null for
    revisits. Nothing is silently dropped: a record with a digest mismatch keeps its values and gets an ``error``,
    while a corrupt byte range or a block larger than ``max_record_bytes`` produces a row with only ``file``,
    ``offset`` and ``error``.
    """
    root = folders.qualify(spark, input_dir)
    paths = (
        walk_files(spark, root).select("path").where(col("path").endswith(".warc.gz"))
    )
    schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with FolderFiles(root).open(path) as stream:
                records = scan_records(
                    io.BufferedReader(stream, _BUFFER_BYTES), max_record_bytes
                )
                for record_batch in _batch_records(
                    record | {"file": path} for record in records
                ):
                    yield pa.RecordBatch.from_pylist(record_batch, arrow_schema)

    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, schema
    )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("payload") or b"")
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the response that each revisit refers to.

    It is null for other record types and when the response is missing from ``records``. The input is scanned more
    than once, so materialize it first.
    """
    join_key = unique_column_name("_target", records)
    original_col = unique_column_name("_original", records)
    responses = records.where(col("record_type") == "response").groupBy(
        col("record_id").alias(join_key)
    )
    originals = responses.agg(
        first(struct(*map(column_named, columns))).alias(original_col)
    )
    # Non-revisit records use their own ID as the join key, which spreads them across partitions and avoids skew.
    is_revisit = col("record_type") == "revisit"
    keyed = records.withColumn(
        join_key, when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    )
    joined = skew.skew_join(keyed, originals, [join_key], "left")
    return joined.withColumn("original", when(is_revisit, col(original_col))).drop(
        join_key, original_col
    )
