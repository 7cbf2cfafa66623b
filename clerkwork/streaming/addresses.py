"""Streaming jobs that process the change-of-address feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from clerkwork.operators.addresses import eligibility, trail, updates
from clerkwork.operators.addresses.eligibility import (
    ADDRESS_KEY,
    FEED_KEY,
    MOVE_FIELDS,
    MoveRules,
    Registry,
)
from clerkwork.operators.frames import create_empty_df
from clerkwork.operators.pruning import build_pushdown_filter
from clerkwork.operators.skew import skew_join
from clerkwork.plans.address_run import ARCHIVE_TABLE, CHANGE_LOG_TABLE, AddressInputs
from clerkwork.runtime.scratch import materialize
from clerkwork.runtime.tasks import run_concurrently
from clerkwork.sinks.tables import HistoryTable, KeyedTable, RunStore
from clerkwork.streaming.job import StreamJob

READY = "ready"
CONFLICT = "conflict"


def _is_eligible() -> Column:
    return col("reason") == eligibility.ELIGIBLE


def _filter_registry(moves: DataFrame, registry: Registry) -> Registry:
    """Filter the registry to the members in a micro-batch. Pushdown skips most other rows of tables sorted by id."""
    member_ids = moves.select(col("clientid").alias("id")).distinct()
    id_filter = build_pushdown_filter(member_ids, "id")
    return Registry(
        registry.members.filter(id_filter).join(member_ids, "id", "left_semi"),
        skew_join(
            registry.addresses.filter(id_filter), member_ids, ["id"], "left_semi"
        ),
        registry.attrs.filter(id_filter).join(member_ids, "id", "left_semi"),
    )


def _summarize_moves(labelled_moves: DataFrame) -> DataFrame:
    """Aggregate the eligible rows of a micro-batch into one summary per address."""
    summary_columns = {
        "eligible_rows": lit(1),
        **dict.fromkeys(["first_received", "last_received"], col("received_at")),
        **dict.fromkeys(["least_version", "greatest_version"], struct(*MOVE_FIELDS)),
    }
    return _merge_move_summaries(
        labelled_moves.filter(_is_eligible()).withColumns(summary_columns)
    )


def _merge_move_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries per address. All versions of a move agree if min equals max, so only those two are stored."""
    min_version = F.min("least_version")
    max_version = F.max("greatest_version")
    return summaries.groupBy(*FEED_KEY).agg(
        when(min_version == max_version, READY).otherwise(CONFLICT).alias("state"),
        F.sum("eligible_rows").alias("eligible_rows"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        min_version.alias("least_version"),
        max_version.alias("greatest_version"),
    )


def _get_conflict_free_moves(summaries: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the moves without conflicts, in the same format as ``get_accepted_moves``."""
    ready = summaries.filter(col("state") == READY).withColumnsRenamed(
        dict(zip(FEED_KEY, ADDRESS_KEY))
    )
    moves = ready.select(
        *ADDRESS_KEY, "least_version.*", col("first_received").alias("moved_at")
    )
    return moves.join(addresses, ADDRESS_KEY)


class MoveIntakeStream(StreamJob):
    """Validates feed rows ahead of the next address run, without changing any member.

    ``moves`` records, for each address with eligible rows, whether they agree (``ready``) or not (``conflict``).
    ``skipped`` holds all other rows with their skip reason.
    """

    feed = "address_moves"

    def __init__(
        self, spark: SparkSession, folder: str, registry: Registry, rules: MoveRules
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.rules = rules
        self.moves = KeyedTable(spark, f"{folder}/moves", FEED_KEY)
        self.skipped = HistoryTable(spark, f"{folder}/skipped")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        labelled_moves = materialize(
            eligibility.label_moves(
                batch, _filter_registry(batch, self.registry), self.rules
            )
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.skipped.append(
                    labelled_moves.filter(~_is_eligible()), batch_id
                ),
                lambda: self.moves.merge(
                    _summarize_moves(labelled_moves), _merge_move_summaries, batch_id
                ),
            ],
        )


class AddressChangeStream(StreamJob):
    """Incrementally updates ``members`` and ``addresses`` to match a batch address run over all feed rows so far.

    The batch rules apply regardless of row order or batch boundaries: an address is updated if its eligible rows
    all agree, unless it was edited since the export date. A move takes the timestamp of its earliest row, and
    duplicates have no effect. A move that conflicts with a later row is reverted, which the archive and change
    log also reflect.

    The two tables start as copies of the ``registry``, which must not change while the job is in use. ``moves`` has
    the state of each address, and ``runs`` the archive, log and feed rows (with their reasons) of each micro-batch.
    """

    feed = "address_moves"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: Registry,
        products: DataFrame,
        rules: MoveRules,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.products = products
        self.rules = rules
        self.members = KeyedTable(spark, f"{folder}/members", ["id"])
        self.addresses = KeyedTable(spark, f"{folder}/member_addresses", ADDRESS_KEY)
        self.moves = KeyedTable(spark, f"{folder}/moves", FEED_KEY)
        self.runs = RunStore(spark, f"{folder}/runs")

    def rejected_moves(self) -> DataFrame:
        """Return the addresses with conflicting feed rows. Those rows stay pending."""
        return (
            self.moves.read()
            .filter(col("state") == CONFLICT)
            .select(*FEED_KEY, "eligible_rows")
        )

    def tables(self) -> AddressInputs:
        """Return the input tables for the next export. Feed rows of moved addresses have status 1."""
        moved_keys = (
            self.moves.read()
            .filter(col("state") == READY)
            .select(*FEED_KEY)
            .toDF(*ADDRESS_KEY)
        )
        feed = updates.mark_moves_processed(
            self.runs.history("address_moves").drop("reason"), moved_keys
        )
        return AddressInputs(
            feed,
            self.members.read(),
            self.addresses.read(),
            self.registry.attrs,
            self.products,
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self.runs.run_ids():
            self._upsert(
                {
                    self.members: self.registry.members,
                    self.addresses: self.registry.addresses,
                },
                version=0,
            )
        return super().start(stream, trigger_interval)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Persist the full change set before updating any table, so that a replay applies the same changes."""
        version = batch_id + 1
        if self.runs.is_due(version):
            self.runs.publish(version, self._decide(batch))
        table_names = {
            self.members: "members",
            self.addresses: "member_addresses",
            self.moves: "moves",
        }
        self._upsert(
            {
                table: self.runs.table(name, version)
                for table, name in table_names.items()
            },
            version,
        )

    def _decide(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Build a micro-batch's change set by recomputing its members from the registry and all their moves."""
        filtered_registry = _filter_registry(batch, self.registry)
        registry = Registry(
            *self._store(
                filtered_registry.members,
                filtered_registry.addresses,
                filtered_registry.attrs,
            )
        )
        labelled_moves = materialize(
            eligibility.label_moves(batch, registry, self.rules)
        )
        batch_summaries = materialize(_summarize_moves(labelled_moves))
        old_state = self._known_tallies(batch_summaries)
        new_state = materialize(
            _merge_move_summaries(old_state.unionByName(batch_summaries))
        )
        before, after = self._store(
            *(
                _get_conflict_free_moves(state, registry.addresses)
                for state in (old_state, new_state)
            )
        )

        affected_keys = batch_summaries.select(*FEED_KEY, "last_received").toDF(
            *ADDRESS_KEY, "changed_at"
        )
        addresses = registry.addresses.join(affected_keys, ADDRESS_KEY, "left_semi")
        member_ids = addresses.filter(updates.is_main_address()).select("id").distinct()
        archive, change_log = trail.revise_audit_trail(
            before, after, affected_keys, registry
        )
        return {
            "members": updates.propagate_main_address(
                after, registry, self.products
            ).join(member_ids, "id"),
            "member_addresses": updates.update_addresses(addresses, after),
            "moves": new_state.join(batch_summaries, FEED_KEY, "left_semi"),
            "address_moves": labelled_moves,
            ARCHIVE_TABLE: archive,
            CHANGE_LOG_TABLE: change_log,
        }

    def _known_tallies(self, batch_summaries: DataFrame) -> DataFrame:
        """Look up the stored state for all addresses of the members in ``batch_summaries``."""
        if not self.moves.exists():
            return create_empty_df(self.spark, batch_summaries.schema)
        return materialize(self.moves.lookup(batch_summaries, keys=["clientid"]))

    def _store(self, *tables: DataFrame) -> list[DataFrame]:
        return run_concurrently(
            self.spark, [partial(materialize, table) for table in tables]
        )

    def _upsert(self, changes: dict[KeyedTable, DataFrame], version: int) -> None:
        run_concurrently(
            self.spark,
            [partial(table.upsert, df, version) for table, df in changes.items()],
        )
