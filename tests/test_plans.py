"""Test query plan properties that matter at scale but are not visible in results on small tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from clerkwork.operators.ingest.lookback import Lookback
from clerkwork.operators.ingest.reports import build_dataset_lookup
from clerkwork.operators.ingest.selection import annotate_data_files, find_new_stems
from clerkwork.queries import orders, ranges, workbooks
from clerkwork.runtime.scratch import materialize
from clerkwork.sinks.tables import KeyedTable
from clerkwork.sources.catalog import scan_table
from clerkwork.sources.object_stores import TableStore


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def extract_plan_details(plan: str, label: str) -> list[str]:
    return re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE)


def test_unkeyed_ranges_prune_columns_and_avoid_single_partition(
    spark, sample_dir, plan_of
):
    plan = plan_of(ranges.date_ranges(spark, sample_dir))
    assert extract_plan_details(plan, "ReadSchema") == ["struct<trade_date:date>"]
    assert "SinglePartition" not in plan


def test_pairing_scans_rule_columns_once_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(orders.order_charge_changes(spark, sample_dir))
    assert [
        schema.count(":") for schema in extract_plan_details(plan, "ReadSchema")
    ] == [8]
    assert plan.count("hashpartitioning") == 1


def test_collision_detection_does_not_read_workbook_content(spark, sample_dir, plan_of):
    assert "content" not in plan_of(
        workbooks.workbook_output_collisions(spark, sample_dir)
    )


def test_lookback_filters_are_pushed_down_to_listing_and_ledger_scans(
    spark, sample_dir, plan_of
):
    lookback = Lookback(date(2024, 3, 15))
    manifest_df = annotate_data_files(
        scan_table(spark, sample_dir, "source_files").filter(lookback.covers_listing()),
        lookback,
    )
    plan = plan_of(
        find_new_stems(
            manifest_df, scan_table(spark, sample_dir, "ingest_ledger"), lookback
        )
    )
    listing_filters, ledger_filters = extract_plan_details(plan, "PushedFilters")
    assert "In(source_month, [1,2,3])" in listing_filters
    assert (
        "GreaterThanOrEqual(file_date,2024-01-15)" in ledger_filters
        and "EqualTo(event,completed)" in ledger_filters
    )


def test_small_fetch_avoids_shuffle_join_and_repartitions_across_cores(
    spark, sample_dir, plan_of
):
    store = TableStore(scan_table(spark, sample_dir, "stored_objects"))
    fetched_df = store.fetch(
        materialize(store.keys().filter("object_key LIKE '%2023-05%'"))
    )
    assert "hashpartitioning" not in plan_of(fetched_df)
    assert fetched_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_keyed_table_lookup_pushes_filters_down_to_every_scan(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for batch_df in (spark.range(1000), spark.range(900, 1100)):
        table.upsert(batch_df)
    for end, expected_filter in (
        (960, "EqualTo(id,950)"),
        (2000, "GreaterThanOrEqual(id,950)"),
    ):
        scan_filters = extract_plan_details(
            plan_of(table.lookup(spark.range(950, end))), "PushedFilters"
        )
        assert scan_filters and all(
            expected_filter in filters for filters in scan_filters
        )


def test_incremental_dataset_lookup_reads_only_new_jobs(spark, sample_dir, plan_of):
    ledger_df = scan_table(spark, sample_dir, "ingest_ledger")
    median_id = ledger_df.selectExpr("percentile_approx(job_id, 0.5)").first()[0]
    updated_df = build_dataset_lookup(
        ledger_df,
        materialize(
            build_dataset_lookup(ledger_df.filter(ledger_df.job_id <= median_id))
        ),
    )
    assert f"GreaterThan(job_id,{median_id})" in plan_of(updated_df)
    assert sorted(updated_df.collect(), key=str) == sorted(
        build_dataset_lookup(ledger_df).collect(), key=str
    )
