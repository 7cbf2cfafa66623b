"""Determine which change-of-address feed rows are eligible and which addresses to update."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_date

from clerkwork.functions.dates import timestamp_ntz_literal
from clerkwork.functions.text import (
    first_failed_check,
    is_blank,
    matches_any_code,
    normalize_code,
)
from clerkwork.operators.frames import all_of
from clerkwork.operators.ordering import add_row_number
from clerkwork.operators.skew import skew_join
from clerkwork.runtime.scratch import materialize

FEED_KEY = ["clientid", "addressid"]
ADDRESS_KEY = ["id", "address_num"]
REQUIRED_FIELDS = ["new_add1", "new_city", "new_state", "new_zip"]
# Two feed rows describe the same move if they match on all of these columns.
MOVE_FIELDS = [
    "ncoa_mtype",
    "new_add1",
    "new_add2",
    "new_city",
    "new_state",
    "new_zip",
    "new_zip4",
]
POSTAL_FIELDS = [
    "address_1",
    "address_2",
    "city",
    "state_province",
    "zip",
    "country",
    "full_address",
]
ELIGIBLE = "eligible"


@dataclass(frozen=True)
class Registry:
    """The member tables that the feed is validated against."""

    members: DataFrame
    addresses: DataFrame
    attrs: DataFrame


@dataclass(frozen=True)
class MoveRules:
    """Eligibility rules that control which addresses the feed may update.

    ``export_date`` is when the addresses were sent to the postal service. An address edited since then is
    newer than the feed and is not overwritten. If it is None, each feed row's ``received_at`` is used instead.
    ``excluded_ids`` lists members that the postal service is known to match incorrectly. The excluded titles
    identify trade accounts, whose addresses are maintained manually.
    """

    export_date: date | None
    excluded_ids: Sequence[str] = ()
    excluded_titles: Sequence[str] = ("SWETS",)
    excluded_title_prefixes: Sequence[str] = ("EXHIBIT", "DISTRIBUTOR")


def feed_requirements() -> dict[str, Column]:
    """Return the checks on a feed row's own columns, keyed by failure reason."""
    return {
        "not_pending": col("status") == 0,
        "incomplete": all_of(~is_blank(field) for field in REQUIRED_FIELDS),
    }


def member_requirements(rules: MoveRules) -> dict[str, Column]:
    """Return the checks on a feed row's member, keyed by failure reason.

    A null title or bookstore flag fails, because eligibility cannot be confirmed.
    """
    prefix_matches = [
        normalize_code("title").startswith(prefix.upper())
        for prefix in rules.excluded_title_prefixes
    ]
    title_exclusions = [
        matches_any_code("title", rules.excluded_titles),
        *prefix_matches,
    ]
    return {
        "excluded_id": ~col("clientid").isin(list(rules.excluded_ids)),
        "title": col("title").isNotNull()
        & all_of(~is_excluded for is_excluded in title_exclusions),
        "bookstore": col("bookstore") == 0,
    }


def is_unchanged_since_export(rules: MoveRules) -> Column:
    """Check that the address has not been updated since it was exported to the postal service."""
    exported_at = (
        col("received_at")
        if rules.export_date is None
        else timestamp_ntz_literal(rules.export_date)
    )
    return col("last_updated").isNull() | (col("last_updated") < exported_at)


def _select_members(registry: Registry) -> DataFrame:
    return registry.members.join(registry.attrs, "id", "left").select(
        col("id").alias("clientid"),
        "title",
        "company",
        "bookstore",
        lit(True).alias("_has_member"),
    )


def _select_addresses(registry: Registry) -> DataFrame:
    return registry.addresses.withColumnsRenamed(
        dict(zip(ADDRESS_KEY, FEED_KEY))
    ).select(
        *FEED_KEY,
        "purpose",
        *POSTAL_FIELDS,
        "last_updated",
        lit(True).alias("_has_address"),
    )


def _pending_for_eligible_members(
    moves: DataFrame, registry: Registry, rules: MoveRules
) -> DataFrame:
    pending = moves.filter(all_of(feed_requirements().values()))
    eligible_members = _select_members(registry).filter(
        all_of(member_requirements(rules).values())
    )
    return skew_join(
        pending,
        eligible_members.select("clientid", "company"),
        ["clientid"],
        keys_like=moves,
    )


def label_moves(moves: DataFrame, registry: Registry, rules: MoveRules) -> DataFrame:
    """Add a ``reason`` to every feed row: ``'eligible'``, or the name of the first failed check."""
    checks = {
        **feed_requirements(),
        "no_member": col("_has_member"),
        "no_address": col("_has_address"),
        **member_requirements(rules),
        "updated_since": is_unchanged_since_export(rules),
    }
    with_member = skew_join(moves, _select_members(registry), ["clientid"], "left")
    with_address = skew_join(
        with_member, _select_addresses(registry), FEED_KEY, "left", keys_like=moves
    )
    return with_address.select(
        *moves.columns,
        coalesce(first_failed_check(checks), lit(ELIGIBLE)).alias("reason"),
    )


def count_skip_reasons(
    moves: DataFrame, registry: Registry, rules: MoveRules
) -> DataFrame:
    """Count ``feed_rows`` per ``delivery_date`` and ``reason``."""
    return (
        label_moves(moves, registry, rules)
        .groupBy(to_date("received_at").alias("delivery_date"), "reason")
        .agg(count("*").alias("feed_rows"))
    )


def join_move_candidates(
    moves: DataFrame, registry: Registry, rules: MoveRules
) -> DataFrame:
    """Return the eligible feed rows, including duplicates, each with its member's ``company``."""
    pending = _pending_for_eligible_members(moves, registry, rules)
    with_address = skew_join(
        pending, _select_addresses(registry), FEED_KEY, keys_like=moves
    )
    return with_address.filter(is_unchanged_since_export(rules)).select(
        *moves.columns, "company"
    )


def add_move_order(candidates: DataFrame) -> DataFrame:
    """Prepend a ``move_order`` column: the 1-based dense rank by member and address."""
    candidates = materialize(candidates)
    ranked_keys = add_row_number(
        candidates.select(*FEED_KEY).distinct(), FEED_KEY, "move_order"
    )
    return skew_join(candidates, ranked_keys, FEED_KEY).select(
        "move_order", *candidates.columns
    )


def _count_move_versions(pending: DataFrame) -> DataFrame:
    return (
        pending.groupBy(*FEED_KEY, *MOVE_FIELDS)
        .count()
        .groupBy(*FEED_KEY)
        .agg(
            F.sum("count").alias("eligible_rows"),
            count("*").alias("versions"),
            F.min(struct(*MOVE_FIELDS)).alias("move"),
        )
    )


def assess_moves(
    moves: DataFrame, registry: Registry, rules: MoveRules, run_ts: datetime
) -> DataFrame:
    """Aggregate the eligible feed rows into one row per address.

    Each row contains the old address, the ``eligible_rows`` count, the number of distinct move ``versions``,
    the feed columns of one of those versions, and ``run_ts`` as ``moved_at``. The feed is aggregated before
    it is joined to the address table, so that join cannot be skewed.
    """
    if rules.export_date is None:
        raise ValueError("A run over the whole feed needs an export date")
    version_counts = _count_move_versions(
        _pending_for_eligible_members(moves, registry, rules)
    )
    unchanged = version_counts.join(_select_addresses(registry), FEED_KEY).filter(
        is_unchanged_since_export(rules)
    )
    assessed = unchanged.select(
        *FEED_KEY, "purpose", *POSTAL_FIELDS, "eligible_rows", "versions", "move.*"
    )
    return assessed.withColumn(
        "moved_at", timestamp_ntz_literal(run_ts)
    ).withColumnsRenamed(dict(zip(FEED_KEY, ADDRESS_KEY)))


def get_accepted_moves(assessed: DataFrame) -> DataFrame:
    """Return the non-conflicting moves to apply.

    All updates and audit records derive from these rows, so a move appears in all of them or in none.
    """
    return assessed.filter(col("versions") == 1).drop("eligible_rows", "versions")


def rejected_moves(assessed: DataFrame) -> DataFrame:
    """Return the addresses with conflicting feed rows. Those feed rows remain pending."""
    return assessed.filter(col("versions") > 1).select(
        "id",
        col("address_num").alias("addressid"),
        "eligible_rows",
        "versions",
        lit("conflict").alias("reject_reason"),
    )
