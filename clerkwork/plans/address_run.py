"""Batch job that applies a postal change-of-address feed to the member tables."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clerkwork.functions.dates import make_run_id
from clerkwork.operators.addresses import trail, updates
from clerkwork.operators.addresses.eligibility import (
    MoveRules,
    Registry,
    get_accepted_moves,
    assess_moves,
    rejected_moves,
)
from clerkwork.runtime.scratch import materialize, scratch_scope
from clerkwork.runtime.tasks import run_concurrently
from clerkwork.sinks.tables import RunStore
from clerkwork.sources.catalog import require_schema, scan_table

# Each run writes a full snapshot of these tables, which the next run uses as input.
UPDATED_TABLES = ("address_moves", "members", "member_addresses")
# These tables are append-only; ``RunStore.history`` reads them across runs.
ARCHIVE_TABLE = "address_archive"
CHANGE_LOG_TABLE = "change_log"
REJECTS_TABLE = "rejected_moves"


@dataclass(frozen=True)
class AddressInputs:
    """The five input tables of a run. Schemas are validated on construction to fail fast."""

    address_moves: DataFrame
    members: DataFrame
    member_addresses: DataFrame
    member_attrs: DataFrame
    products: DataFrame

    def __post_init__(self) -> None:
        for table in fields(self):
            require_schema(getattr(self, table.name), table.name)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> AddressInputs:
        scans = [
            partial(scan_table, spark, data_dir, table.name) for table in fields(cls)
        ]
        return cls(*run_concurrently(spark, scans))

    @property
    def registry(self) -> Registry:
        return Registry(self.members, self.member_addresses, self.member_attrs)

    def after(self, store: RunStore) -> AddressInputs:
        """Return a copy with ``UPDATED_TABLES`` read from the latest completed run in ``store``."""
        return replace(self, **{name: store.table(name) for name in UPDATED_TABLES})

    def with_delivery(self, new_moves: DataFrame) -> AddressInputs:
        """Return a copy with ``new_moves`` appended to the feed."""
        return replace(self, address_moves=self.address_moves.unionByName(new_moves))


def apply_address_changes(
    inputs: AddressInputs, store: RunStore, rules: MoveRules, run_ts: datetime
) -> None:
    """Apply the feed and publish the three updated tables, the archive, the change log and the rejects as one run.

    ``rules`` holds the export date and the excluded members; ``run_ts`` timestamps every change and identifies
    the run. Moves are evaluated once, and all six tables are derived from that result and published atomically.
    The job is idempotent: a retry completes an interrupted run and is a no-op for a completed one.
    """
    run_id = make_run_id(run_ts)
    if not store.is_due(run_id):
        return
    with scratch_scope():
        assessed_df = materialize(
            assess_moves(inputs.address_moves, inputs.registry, rules, run_ts)
        )
        accepted_df = get_accepted_moves(assessed_df)
        tables = {
            "address_moves": updates.mark_moves_processed(
                inputs.address_moves, accepted_df
            ),
            "members": updates.propagate_main_address(
                accepted_df, inputs.registry, inputs.products
            ),
            "member_addresses": updates.update_addresses(
                inputs.member_addresses, accepted_df
            ),
            ARCHIVE_TABLE: trail.archive_old_addresses(accepted_df),
            CHANGE_LOG_TABLE: trail.build_change_log(accepted_df, inputs.registry),
            REJECTS_TABLE: rejected_moves(assessed_df),
        }
        store.publish(run_id, tables)
