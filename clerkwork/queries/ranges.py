"""Gaps-and-islands queries: ranges of consecutive days and the gaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.functions.dates import timestamp_ntz_literal
from clerkwork.operators import ranges
from clerkwork.operators.ingest.ledger import get_loaded_days
from clerkwork.plans.range_store import RangeStore
from clerkwork.queries.closing import LAST_FULL_DAY, PREVIOUS_CLOSING
from clerkwork.runtime.scratch import create_scratch_folder
from clerkwork.sources.catalog import scan_table
from clerkwork.streaming.ingest import LoadedRangesStream
from clerkwork.streaming.job import stream_table


def _scan_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "order_images").filter(col("bt_id").isNotNull())


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive calendar days with at least one quote."""
    return ranges.date_ranges(
        scan_table(spark, data_dir, "symbol_quotes"), "trade_date"
    ).drop("days")


def user_activity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive days on which each user was active."""
    return ranges.date_ranges(scan_table(spark, data_dir, "events"), "ts", ["user_id"])


def date_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date on which an account's orders changed, with its previous and next change dates."""
    return ranges.find_date_neighbours(
        _scan_account_activity(spark, data_dir), "changed_at", ["bt_id"]
    )


def date_ranges_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ranges of active days, excluding the latest range, which may still be open."""
    activity = _scan_account_activity(spark, data_dir)
    return ranges.date_ranges(
        activity, "changed_at", ["bt_id"], include_last=False
    ).drop("days")


def date_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded day per dataset, with the start of its range and its offset from that start."""
    loaded_days = get_loaded_days(scan_table(spark, data_dir, "ingest_ledger"))
    return ranges.chain_consecutive_dates(loaded_days, "file_date", ["dataset_id"])


def dataset_missing_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges for which a dataset has no loaded file, through the last full day."""
    loaded_days = get_loaded_days(scan_table(spark, data_dir, "ingest_ledger"))
    return ranges.find_missing_ranges(
        loaded_days, "file_date", ["dataset_id"], through=LAST_FULL_DAY
    )


def date_ranges_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the days loaded since the previous closing into the stored ranges and return the result.

    ``stored_ranges`` is the number of ranges from the previous closing that each merged range contains.
    """
    ledger = scan_table(spark, data_dir, "ingest_ledger")
    is_before_closing = col("event_ts") < timestamp_ntz_literal(PREVIOUS_CLOSING)
    store = RangeStore(
        spark, create_scratch_folder(spark, "ranges"), "dataset_id BIGINT"
    )
    store.add_days(get_loaded_days(ledger.filter(is_before_closing)), "file_date")
    previous_ranges = store.read()
    store.add_days(get_loaded_days(ledger.filter(~is_before_closing)), "file_date")
    return ranges.count_inner_ranges(
        store.read(), previous_ranges, store.keys, "stored_ranges"
    ).drop("days")


def stream_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the ingest ledger as a stream and return the ranges of loaded days per dataset."""
    job = LoadedRangesStream(spark, create_scratch_folder(spark, "ranges"))
    job.catch_up(stream_table(spark, data_dir, "ingest_ledger"))
    return job.ranges.read()
