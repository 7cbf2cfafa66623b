"""Compare every query expressible in SQL against its DuckDB reference result."""

from __future__ import annotations

import pytest

from clerkwork.queries import (
    addresses,
    addresses_sql,
    ingest,
    ingest_sql,
    orders,
    orders_sql,
    quotes,
    quotes_sql,
    ranges,
    ranges_sql,
    workbooks,
    workbooks_sql,
)
from tests.support.compare import assert_matches_sql, run_sql

REFERENCE_SQL_BY_QUERY = {
    ranges.dataset_missing_ranges: ranges_sql.DATASET_MISSING_RANGES,
    ranges.date_chain_walk: ranges_sql.DATE_CHAIN_WALK,
    ranges.date_neighbours: ranges_sql.DATE_NEIGHBOURS,
    ranges.date_ranges: ranges_sql.DATE_RANGES,
    ranges.date_ranges_closed: ranges_sql.DATE_RANGES_CLOSED,
    ranges.date_ranges_incremental_merge: ranges_sql.DATE_RANGES_INCREMENTAL_MERGE,
    ranges.stream_date_ranges: ranges_sql.STREAM_DATE_RANGES,
    ranges.user_activity_ranges: ranges_sql.USER_ACTIVITY_RANGES,
    addresses.address_change_archive: addresses_sql.ADDRESS_CHANGE_ARCHIVE,
    addresses.address_change_feed_status: addresses_sql.ADDRESS_CHANGE_FEED_STATUS,
    addresses.address_change_log: addresses_sql.ADDRESS_CHANGE_LOG,
    addresses.address_change_members: addresses_sql.ADDRESS_CHANGE_MEMBERS,
    addresses.address_change_rejects: addresses_sql.ADDRESS_CHANGE_REJECTS,
    addresses.address_change_run: addresses_sql.ADDRESS_CHANGE_RUN,
    addresses.address_change_successive_runs: addresses_sql.ADDRESS_CHANGE_SUCCESSIVE_RUNS,
    addresses.address_cleared_companies: addresses_sql.ADDRESS_CLEARED_COMPANIES,
    addresses.address_feed_labels: addresses_sql.ADDRESS_FEED_LABELS,
    addresses.address_feed_skip_reasons: addresses_sql.ADDRESS_FEED_SKIP_REASONS,
    addresses.address_move_candidates: addresses_sql.ADDRESS_MOVE_CANDIDATES,
    addresses.chapter_migration: addresses_sql.CHAPTER_MIGRATION,
    addresses.member_address_drift: addresses_sql.MEMBER_ADDRESS_DRIFT,
    addresses.open_orders_to_old_address: addresses_sql.OPEN_ORDERS_TO_OLD_ADDRESS,
    addresses.shared_address_groups: addresses_sql.SHARED_ADDRESS_GROUPS,
    addresses.stream_address_changes: addresses_sql.STREAM_ADDRESS_CHANGES,
    addresses.stream_address_move_intake: addresses_sql.STREAM_ADDRESS_MOVE_INTAKE,
    orders.merged_order_account_groups: orders_sql.MERGED_ORDER_ACCOUNT_GROUPS,
    orders.merged_order_lost_values: orders_sql.MERGED_ORDER_LOST_VALUES,
    orders.order_audit_run: orders_sql.ORDER_AUDIT_RUN,
    orders.order_audit_summary: orders_sql.ORDER_AUDIT_SUMMARY,
    orders.order_capture_faults: orders_sql.ORDER_CAPTURE_FAULTS,
    orders.order_charge_changes: orders_sql.ORDER_CHARGE_CHANGES,
    orders.order_column_changes: orders_sql.ORDER_COLUMN_CHANGES,
    orders.order_regression_recovery: orders_sql.ORDER_REGRESSION_RECOVERY,
    orders.order_stage_alerts: orders_sql.ORDER_STAGE_ALERTS,
    orders.order_stage_history: orders_sql.ORDER_STAGE_HISTORY,
    orders.stream_order_audit: orders_sql.STREAM_ORDER_AUDIT,
    orders.stream_order_daily_counts: orders_sql.STREAM_ORDER_DAILY_COUNTS,
    workbooks.workbook_output_collisions: workbooks_sql.WORKBOOK_OUTPUT_COLLISIONS,
    ingest.alert_outbox: ingest_sql.ALERT_OUTBOX,
    ingest.file_name_attributes: ingest_sql.FILE_NAME_ATTRIBUTES,
    ingest.incremental_file_ingest: ingest_sql.INCREMENTAL_FILE_INGEST,
    ingest.ingest_interrupted_recovery: ingest_sql.INGEST_INTERRUPTED_RECOVERY,
    ingest.ingest_missed_files: ingest_sql.INGEST_MISSED_FILES,
    ingest.ingest_run_history: ingest_sql.INGEST_RUN_HISTORY,
    ingest.ingest_run_notice: ingest_sql.INGEST_RUN_NOTICE,
    ingest.ingest_staging_rotation: ingest_sql.INGEST_STAGING_ROTATION,
    ingest.source_month_pull: ingest_sql.SOURCE_MONTH_PULL,
    ingest.source_period_check: ingest_sql.SOURCE_PERIOD_CHECK,
    ingest.stream_file_ingest: ingest_sql.STREAM_FILE_INGEST,
    ingest.stream_ingest_job_status: ingest_sql.STREAM_INGEST_JOB_STATUS,
    quotes.portfolio_last_quotes: quotes_sql.PORTFOLIO_LAST_QUOTES,
    quotes.portfolio_quote_failures: quotes_sql.PORTFOLIO_QUOTE_FAILURES,
    quotes.portfolio_quote_history: quotes_sql.PORTFOLIO_QUOTE_HISTORY,
    quotes.portfolio_service_quotes: quotes_sql.PORTFOLIO_LAST_QUOTES,
    quotes.portfolio_year_returns: quotes_sql.PORTFOLIO_YEAR_RETURNS,
    quotes.quote_store_upsert: quotes_sql.QUOTE_STORE_UPSERT,
    quotes.stream_last_quotes: quotes_sql.STREAM_LAST_QUOTES,
    quotes.symbol_trading_ranges: quotes_sql.SYMBOL_TRADING_RANGES,
}

# Queries that use a different plan when they detect hot keys.
SPLITTING_QUERIES = [
    addresses.address_change_feed_status,
    addresses.address_feed_skip_reasons,
    addresses.address_move_candidates,
    addresses.open_orders_to_old_address,
    addresses.shared_address_groups,
    addresses.stream_address_changes,
    orders.order_capture_faults,
    orders.order_stage_history,
    orders.order_regression_recovery,
    workbooks.workbook_output_collisions,
    ingest.incremental_file_ingest,
    ingest.file_name_attributes,
    ingest.ingest_missed_files,
    ingest.ingest_interrupted_recovery,
    quotes.portfolio_quote_history,
    quotes.portfolio_quote_failures,
    quotes.portfolio_year_returns,
]


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        query
        for query, sql in REFERENCE_SQL_BY_QUERY.items()
        if not run_sql(awkward_dir, sql)[1]
    ] == []


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_matches_sql(result_of(query), data_dir, REFERENCE_SQL_BY_QUERY[query])


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("query", SPLITTING_QUERIES)
def test_hot_key_splitting_preserves_results(spark, awkward_dir, caplog, query):
    caplog.set_level("INFO", "clerkwork")
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, REFERENCE_SQL_BY_QUERY[query]
    )
    assert "hot value" in caplog.text
