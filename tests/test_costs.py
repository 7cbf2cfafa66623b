"""Check that a job's read, shuffle and write volumes scale with batch size rather than table size."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
)

from clerkwork.operators.frames import create_empty_df
from clerkwork.plans.order_audit import audit_order_changes
from clerkwork.sinks.tables import KeyedTable
from clerkwork.sources.catalog import table_schema
from clerkwork.sources.object_stores import TableStore
from clerkwork.streaming.job import read_feed
from clerkwork.streaming.orders import OrderAuditStream
from tests.support.compare import assert_rows
from tests.support.event_log import event_log

TOLERANCE_BYTES = 2048


def noise():
    return concat(
        *(
            sha2(concat_ws("/", "id", lit(part)), 512)
            for part in range(TOLERANCE_BYTES // 128)
        )
    )


def align_to_table_schema(df: DataFrame, table_name: str) -> DataFrame:
    return create_empty_df(df.sparkSession, table_schema(table_name)).unionByName(
        df, allowMissingColumns=True
    )


@pytest.fixture(params=["few keys", "too many keys to broadcast"])
def any_number_of_keys(request) -> None:
    if request.param != "few keys":
        request.getfixturevalue("no_table_is_small")


@pytest.mark.usefixtures("any_number_of_keys")
@pytest.mark.parametrize("streamed", [False, True])
def test_shuffles_full_rows_only_for_updates_that_trigger_audit(
    spark, tmp_path, streamed
):
    num_images, path = 2000, f"{tmp_path}/images"
    df = spark.range(num_images).withColumn("hold_comment", noise())
    df = df.selectExpr(
        *(
            "1L AS statement_id",
            "DOUBLE(id DIV 2) AS order_number",
            "if(id % 2 = 0, 'deleted', 'inserted') AS image",
        ),
        *(
            "'invoice' AS stage",
            "'reg' AS order_type_code",
            "if(id = 1, 20, 10) AS total_charges",
            "hold_comment",
        ),
    )
    align_to_table_schema(df, "order_images").write.parquet(path)
    job = OrderAuditStream(spark, f"{tmp_path}/job")
    with event_log(spark, tmp_path / "log") as log:
        if streamed:
            job.catch_up(read_feed(spark, path, "order_images"))
        else:
            audit_order_changes(
                spark.read.parquet(path), job.audit, job.outbox, datetime(2024, 3, 15)
            )
    assert_rows(
        job.audit.read().select("order_number", length("hold_comment")),
        [(0.0, TOLERANCE_BYTES)] * 2,
    )
    assert (
        0
        < log.total("Shuffle Write Metrics", "Shuffle Bytes Written")
        < 0.05 * num_images * TOLERANCE_BYTES
    )


def test_fetch_from_sorted_store_avoids_full_scan(spark, tmp_path):
    num_objects = 20_000
    df = spark.range(num_objects).select(
        format_string("%05d", "id").alias("object_key"), noise().alias("content")
    )
    df = df.selectExpr("object_key", "'in' AS bucket", "BINARY(content) AS content")
    align_to_table_schema(df, "stored_objects").write.option(
        "parquet.page.row.count.limit", 100
    ).parquet(f"{tmp_path}/store")
    keys_df = spark.createDataFrame(
        [("in", "00007"), ("in", "19990")], "bucket STRING, object_key STRING"
    )
    with event_log(spark, tmp_path / "log") as log:
        fetched_df = TableStore(spark.read.parquet(f"{tmp_path}/store")).fetch(keys_df)
        assert [len(row.content) for row in fetched_df.collect()] == [
            TOLERANCE_BYTES
        ] * 2
    assert log.total("Input Metrics", "Records Read") < num_objects / 10


@pytest.mark.usefixtures("no_table_is_small")
def test_large_fetch_shuffles_only_requested_content(spark, tmp_path):
    num_objects = 4000
    key_exprs = ("'in' AS bucket", "STRING(id) AS object_key")
    df = (
        spark.range(num_objects)
        .withColumn("content", noise())
        .selectExpr(*key_exprs, "BINARY(content) AS content")
    )
    keys_df = spark.range(0, num_objects + 1, 20).selectExpr(*key_exprs)
    with event_log(spark, tmp_path / "log") as log:
        fetched_rows = (
            TableStore(align_to_table_schema(df, "stored_objects"))
            .fetch(keys_df)
            .collect()
        )
    assert sorted(len(row.content or b"") for row in fetched_rows) == [0] + [
        TOLERANCE_BYTES
    ] * (num_objects // 20)
    assert (
        0
        < log.total("Shuffle Write Metrics", "Shuffle Bytes Written")
        < 0.15 * num_objects * TOLERANCE_BYTES
    )


def test_small_upserts_never_rewrite_a_large_table(spark, tmp_path):
    num_rows = 20_000
    table = KeyedTable(spark, f"{tmp_path}/table", ["id"], compact_after=2)
    table.upsert(
        spark.range(num_rows).withColumn("value", sha2(col("id").cast("string"), 256))
    )
    with event_log(spark, tmp_path / "log") as log:
        for step in range(4):
            table.upsert(
                spark.range(step, step + 2).withColumn("value", lit(str(step)))
            )
    assert log.total("Output Metrics", "Records Written") < 50
    assert_rows(table.lookup(spark.range(5)), enumerate("01233"))
    assert table.read().count() == num_rows
