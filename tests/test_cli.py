from __future__ import annotations

from pathlib import Path

import pytest

from clerkwork.cli import STREAMS, main
from clerkwork.queries import (
    addresses_sql,
    ingest_sql,
    orders_sql,
    quotes_sql,
    ranges_sql,
)
from clerkwork.sinks.tables import KeyedTable, RunStore
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.plain_workbooks import get_reference_store


@pytest.fixture
def out(tmp_path) -> str:
    return f"{tmp_path}/out"


@pytest.fixture
def run(spark, sample_dir, out):
    return lambda command: main([*command.split(), "--data", sample_dir, "--out", out])


def test_date_ranges(spark, sample_dir, out, run):
    run("date-ranges --table events --date ts --keys user_id")
    assert_matches_sql(
        spark.read.parquet(out), sample_dir, ranges_sql.USER_ACTIVITY_RANGES
    )


def test_apply_moves_continues_from_last_run(spark, sample_dir, out, run):
    command = "apply-moves --export-date 2024-01-15 --exclude 22218"
    run(f"{command} --run-time 2024-03-15T06:00")
    run(f"{command} --run-time 2024-03-16T06:00 --after-last-run")
    archive_df = RunStore(spark, out).history("address_archive")
    assert_matches_sql(archive_df, sample_dir, addresses_sql.ADDRESS_CHANGE_ARCHIVE)


def test_audit_orders(spark, sample_dir, out, run):
    run("audit-orders")
    assert_matches_sql(
        spark.read.parquet(f"{out}/audit").drop("run"),
        sample_dir,
        orders_sql.ORDER_AUDIT_RUN,
    )


def test_convert_workbooks(spark, sample_dir, out, run):
    run("convert-workbooks")
    key_columns = ["bucket", "object_key"]
    assert_rows(
        KeyedTable(spark, f"{out}/outcomes", key_columns).read().select(key_columns),
        get_reference_store(sample_dir).announced,
    )


def test_ingest_files_after_recovery(tmp_path, sample_dir, run):
    run("recover-ingest")
    run(f"ingest-files --target {tmp_path}/target --run-time 2024-03-15T06:00")
    landed_files_sql = f"SELECT file_name FROM ({ingest_sql.INCREMENTAL_FILE_INGEST}) WHERE outcome = 'landed'"
    assert {(path.name,) for path in (tmp_path / "target").iterdir()} == set(
        run_sql(sample_dir, landed_files_sql)[1]
    )


def test_fetch_quotes(spark, sample_dir, out, run):
    run("fetch-quotes --run-time 2024-03-10")
    assert_matches_sql(
        spark.read.parquet(f"{out}/quotes"),
        sample_dir,
        quotes_sql.PORTFOLIO_LAST_QUOTES,
    )


def test_query(spark, sample_dir, out, run):
    run("query ingest_run_history")
    assert_matches_sql(
        spark.read.parquet(out), sample_dir, ingest_sql.INGEST_RUN_HISTORY
    )


@pytest.mark.parametrize("job", STREAMS)
def test_each_stream_runs_on_its_default_source(spark, empty_dir, out, job):
    main(["stream", job, "--data", empty_dir, "--out", out])
    assert Path(out, "_checkpoint", "commits", "0").exists()
