"""Tests for atomic and idempotent table writes under retries and crashes."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clerkwork.runtime import folders
from clerkwork.sinks.outbox import Outbox
from clerkwork.sinks.tables import HistoryTable, KeyedTable, RunStore
from clerkwork.sources.catalog import SchemaMismatch, read_table
from tests.support.compare import assert_rows
from tests.support.faults import SimulatedCrash, crash_before_publishing

SCHEMA = "key STRING, value BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_append_is_atomic_and_idempotent(spark, tmp_path, rows):
    table = HistoryTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    table.append(rows(("a", 1), ("a", 1)), 1)
    with crash_before_publishing("run=2"):
        table.append(rows(("b", 2)), 2)
    assert_rows(table.read(), [("a", 1), ("a", 1)])

    for _ in range(2):
        table.append(rows(("b", 2)), 2)
    assert_rows(table.read(2), [("b", 2)])
    assert_rows(
        spark.read.parquet(str(tmp_path)), [("a", 1, 1), ("a", 1, 1), ("b", 2, 2)]
    )


def test_non_atomic_rename_does_not_expose_partial_data(spark, tmp_path, monkeypatch):
    def crash_mid_rename(spark, source: str, target: str) -> None:
        Path(target).mkdir()
        shutil.copy(min(Path(source).glob("*.parquet")), target)
        raise SimulatedCrash

    table = HistoryTable(spark, str(tmp_path), "id BIGINT")
    df = spark.range(4, numPartitions=4)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "rename", crash_mid_rename)
        table.append(df, 1)
    assert_rows(table.read(), [])
    table.append(df, 1)
    assert_rows(table.read(), df.collect())


def test_runs_are_published_in_order(spark, tmp_path, rows):
    store = RunStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.table("t")
    store.publish(9, {"t": rows(("a", 1))})
    store.publish(10, {"t": rows(("b", 2))})
    assert_rows(store.table("t"), [("b", 2)])
    assert_rows(store.history("t"), [("a", 1), ("b", 2)])
    assert store.is_due(11) and not store.is_due(9)
    with pytest.raises(ValueError, match="comes before"):
        store.is_due(8)


def test_upsert_replaces_all_rows_for_a_key_across_compactions(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected: dict = {}
    for batch in [
        {"a": [1, 2], "b": [1], None: [1]},
        {"a": [3]},
        {None: [4], "c": [4]},
        {},
        {"a": [5, 6]},
        {"b": [7]},
    ]:
        table.upsert(
            rows(*((key, value) for key, values in batch.items() for value in values))
        )
        expected |= batch
        assert_rows(
            table.read(),
            [(key, value) for key, values in expected.items() for value in values],
        )
    reloaded_df = KeyedTable(spark, str(tmp_path), ["key"]).read()
    assert {file.split("/")[-3] for file in reloaded_df.inputFiles()} == {
        "snapshots",
        "changes",
    }
    assert len({file.rpartition("/")[0] for file in reloaded_df.inputFiles()}) == 2


def test_table_remains_usable_after_removing_superseded_directories(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, f"{tmp_path}/full", ["key"], compact_after=1)
    for key in "abc":
        table.upsert(rows((key, 1)))
    superseded_dirs = table.superseded()
    assert len(superseded_dirs) == 3

    def ignore_superseded(directory: str, names: list[str]) -> list[str]:
        return [name for name in names if f"{directory}/{name}" in superseded_dirs]

    vacuumed_table = KeyedTable(
        spark,
        shutil.copytree(table.folder, f"{tmp_path}/tidied", ignore=ignore_superseded),
        ["key"],
    )
    vacuumed_table.upsert(rows(("a", 2)))
    assert_rows(vacuumed_table.read(), [("a", 2), ("b", 1), ("c", 1)])


def test_merge_writes_only_affected_keys_and_is_idempotent(spark, tmp_path, rows):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(rows(("a", 1), ("b", 1), (None, 1)), sum_by_key, version=0)
    for _ in range(2):
        table.merge(rows(("b", 10), (None, 10)), sum_by_key, version=1)
    assert_rows(table.read(), [("a", 1), ("b", 11), (None, 11)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/changes/version=1"), [("b", 11), (None, 11)]
    )


def test_outbox_is_idempotent_per_job_run(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    alerts_df = spark.range(2).selectExpr(
        "'error' AS kind", "'s' AS subject", "'same text' AS message"
    )
    for job, day in [("audit", 1), ("ingest", 1), ("audit", 2), ("audit", 1)]:
        outbox.post(alerts_df, job, datetime(2024, 1, day))
    assert_rows(outbox.read().groupBy(F.day("created_at")).count(), [(1, 4), (2, 2)])


def test_read_table_widens_types_and_rejects_incompatible_schemas(spark, tmp_path):
    spark.sql(
        "SELECT 'x' AS other, CAST(1 AS SMALLINT) AS BOOKSTORE, '7' AS id"
    ).write.parquet(f"{tmp_path}/fits")
    conformed_df = read_table(spark, f"{tmp_path}/fits", "member_attrs")
    assert conformed_df.dtypes == [("id", "string"), ("bookstore", "int")]

    spark.sql("SELECT 7 AS id").write.parquet(f"{tmp_path}/misfit")
    with pytest.raises(
        SchemaMismatch, match="id is int, expected string; bookstore is missing"
    ):
        read_table(spark, f"{tmp_path}/misfit", "member_attrs")
