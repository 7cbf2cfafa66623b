"""Queries for the change-of-address job, its individual outputs, and related reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.functions.dates import make_run_id, timestamp_ntz_literal
from clerkwork.operators.addresses import eligibility, reports, trail, updates
from clerkwork.operators.addresses.eligibility import (
    ADDRESS_KEY,
    FEED_KEY,
    POSTAL_FIELDS,
)
from clerkwork.operators.orders.pairing import get_current_orders
from clerkwork.plans.address_run import (
    ARCHIVE_TABLE,
    CHANGE_LOG_TABLE,
    REJECTS_TABLE,
    AddressInputs,
    apply_address_changes,
)
from clerkwork.queries.closing import (
    MOVE_RULES,
    PREVIOUS_CLOSING,
    PREVIOUS_RUN_TS,
    RUN_TS,
    SECOND_EXPORT_DATE,
)
from clerkwork.runtime.scratch import materialize, create_scratch_folder
from clerkwork.sinks.tables import RunStore
from clerkwork.sources.catalog import scan_table
from clerkwork.streaming.addresses import AddressChangeStream, MoveIntakeStream
from clerkwork.streaming.job import stream_table


def _assess_moves(inputs: AddressInputs) -> DataFrame:
    return eligibility.assess_moves(
        inputs.address_moves, inputs.registry, MOVE_RULES, RUN_TS
    )


def _get_accepted_moves(inputs: AddressInputs) -> DataFrame:
    return eligibility.get_accepted_moves(_assess_moves(inputs))


def _create_run_store(spark: SparkSession) -> RunStore:
    return RunStore(spark, create_scratch_folder(spark, "address_runs"))


def _stored(df: DataFrame, table_name: str) -> DataFrame:
    """Write one output table and read it back, without computing the job's other five outputs."""
    store = _create_run_store(df.sparkSession)
    store.publish(make_run_id(RUN_TS), {table_name: df})
    return store.history(table_name)


def address_change_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job and return the address table. Also writes members, feed, archive, log and rejects."""
    store = _create_run_store(spark)
    apply_address_changes(
        AddressInputs.read(spark, data_dir), store, MOVE_RULES, RUN_TS
    )
    return store.table("member_addresses")


def address_change_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after two runs. The second reads the first run's output plus newer feed rows."""
    inputs = AddressInputs.read(spark, data_dir)
    feed = inputs.address_moves
    is_before_cutoff = col("received_at") < timestamp_ntz_literal(PREVIOUS_CLOSING)
    store = _create_run_store(spark)
    apply_address_changes(
        replace(inputs, address_moves=feed.filter(is_before_cutoff)),
        store,
        MOVE_RULES,
        PREVIOUS_RUN_TS,
    )
    second_inputs = inputs.after(store).with_delivery(feed.filter(~is_before_cutoff))
    apply_address_changes(
        second_inputs,
        store,
        replace(MOVE_RULES, export_date=SECOND_EXPORT_DATE),
        RUN_TS,
    )
    return (
        store.history(ARCHIVE_TABLE)
        .select(*ADDRESS_KEY, "date_time", *POSTAL_FIELDS)
        .drop("country")
    )


def address_change_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member table with main addresses updated, chapters reassigned and former employers cleared."""
    inputs = AddressInputs.read(spark, data_dir)
    accepted_moves = materialize(
        _get_accepted_moves(inputs).filter(updates.is_main_address())
    )
    return _stored(
        updates.propagate_main_address(
            accepted_moves, inputs.registry, inputs.products
        ),
        "members",
    )


def address_change_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with applied moves marked as processed so that later runs skip them."""
    inputs = AddressInputs.read(spark, data_dir)
    return _stored(
        updates.mark_moves_processed(inputs.address_moves, _get_accepted_moves(inputs)),
        "address_moves",
    )


def address_change_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous values of the addresses that the run updates."""
    return _stored(
        trail.archive_old_addresses(
            _get_accepted_moves(AddressInputs.read(spark, data_dir))
        ),
        ARCHIVE_TABLE,
    )


def address_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's audit log of address changes, archived addresses and cleared companies."""
    inputs = AddressInputs.read(spark, data_dir)
    return _stored(
        trail.build_change_log(
            materialize(_get_accepted_moves(inputs)), inputs.registry
        ),
        CHANGE_LOG_TABLE,
    )


def address_change_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses whose move is rejected because the feed contains conflicting versions of it."""
    return _stored(
        eligibility.rejected_moves(_assess_moves(AddressInputs.read(spark, data_dir))),
        REJECTS_TABLE,
    )


def address_move_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible feed rows, ranked by member and address."""
    inputs = AddressInputs.read(spark, data_dir)
    candidates = eligibility.join_move_candidates(
        inputs.address_moves, inputs.registry, MOVE_RULES
    )
    return eligibility.add_move_order(
        candidates.select(*FEED_KEY, "ncoa_mtype", "company")
    )


def address_feed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ZIP+4 code and mailing label of every feed row, including incomplete addresses."""
    moves = scan_table(spark, data_dir, "address_moves")
    return moves.select(
        *FEED_KEY,
        updates.new_zip().alias("zip"),
        updates.new_mailing_label().alias("full_address"),
    )


def address_feed_skip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible and skipped feed rows in each delivery, by skip reason."""
    inputs = AddressInputs.read(spark, data_dir)
    return eligibility.count_skip_reasons(
        inputs.address_moves, inputs.registry, MOVE_RULES
    )


def address_cleared_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose company is cleared, with the old value, so they can be asked for the new one."""
    inputs = AddressInputs.read(spark, data_dir)
    return trail.detect_company_change(
        _get_accepted_moves(inputs), inputs.registry
    ).select("id", "company")


def chapter_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members moved by the run, by old and new regional chapter."""
    inputs = AddressInputs.read(spark, data_dir)
    return reports.count_chapter_moves(
        _get_accepted_moves(inputs), inputs.members, inputs.products
    )


def open_orders_to_old_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unshipped orders that still use an address the run replaces, with the new mailing label."""
    orders = get_current_orders(
        scan_table(spark, data_dir, "order_images"),
        ["stage", "st_id", "address_1", "zip"],
    )
    return reports.find_orders_to_old_address(
        orders, _get_accepted_moves(AddressInputs.read(spark, data_dir))
    )


def member_address_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members whose denormalized main address does not match the address table."""
    members = scan_table(spark, data_dir, "members")
    return reports.find_address_mismatches(
        members, scan_table(spark, data_dir, "member_addresses")
    )


def shared_address_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members connected by shared addresses, such as households, workplaces and duplicate records."""
    return reports.group_by_shared_address(
        scan_table(spark, data_dir, "member_addresses")
    )


def stream_address_move_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the moves that are ready for the next run or in conflict."""
    registry = AddressInputs.read(spark, data_dir).registry
    job = MoveIntakeStream(
        spark, create_scratch_folder(spark, "move_intake"), registry, MOVE_RULES
    )
    job.catch_up(stream_table(spark, data_dir, "address_moves"))
    return job.moves.read().drop("least_version", "greatest_version")


def stream_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the updated address table. Each move uses its earliest feed timestamp."""
    inputs = AddressInputs.read(spark, data_dir)
    job = AddressChangeStream(
        spark,
        create_scratch_folder(spark, "moves"),
        inputs.registry,
        inputs.products,
        MOVE_RULES,
    )
    job.catch_up(stream_table(spark, data_dir, "address_moves"))
    return job.addresses.read()
