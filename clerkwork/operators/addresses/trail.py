"""Audit trail for an address update run: the archive of old addresses and the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct

from clerkwork.functions.text import is_blank
from clerkwork.operators.addresses.eligibility import (
    ADDRESS_KEY,
    POSTAL_FIELDS,
    Registry,
)
from clerkwork.operators.addresses.updates import (
    FEED_USER,
    find_members_leaving_company,
    new_address_fields,
    new_mailing_label,
)
from clerkwork.operators.frames import with_constant_columns

# The archive also records returned mail. The remark columns used for that are left empty for moves.
ARCHIVE_REMARKS = {
    "postal_changes": "Change of Address",
    "status_changes": "",
    "requests": "",
    "data_issues": "",
    "source": "",
}


def archive_old_addresses(accepted_moves: DataFrame) -> DataFrame:
    """Build one archive row per move, containing the previous address."""
    audit_cols = ARCHIVE_REMARKS | {
        "date_time": col("moved_at"),
        "entered_by": FEED_USER,
    }
    return with_constant_columns(accepted_moves, audit_cols).select(
        *ADDRESS_KEY, *POSTAL_FIELDS, *audit_cols
    )


def detect_company_change(accepted_moves: DataFrame, registry: Registry) -> DataFrame:
    """Return the members from ``find_members_leaving_company`` whose company is not already blank."""
    return find_members_leaving_company(accepted_moves, registry).filter(
        ~is_blank("company")
    )


def _build_log_entry(sub_type: str, *text_parts: Column | str) -> Column:
    """Build a log entry struct. The text is null if any part is null, to avoid logging an incomplete message."""
    return struct(
        lit(sub_type).alias("sub_type"), concat(*map(lit, text_parts)).alias("log_text")
    )


def _build_log_rows(df: DataFrame, *entries: Column) -> DataFrame:
    return df.select("id", "moved_at", inline(array(*entries))).select(
        col("moved_at").alias("date_time"),
        lit("Change").alias("log_type"),
        "sub_type",
        lit(FEED_USER).alias("user_id"),
        "id",
        "log_text",
    )


def _build_move_log(moves: DataFrame, new_address: Column) -> DataFrame:
    old_address = concat("purpose", lit(", "), "full_address")
    return _build_log_rows(
        moves,
        _build_log_entry("Change", old_address, " -> ", new_address),
        _build_log_entry("Delete", "Nixie, ", old_address),
    )


def _build_company_log(
    members: DataFrame, old_company: Column | str, new_company: Column | str
) -> DataFrame:
    return _build_log_rows(
        members,
        _build_log_entry("Change", "Name.Company: ", old_company, " -> ", new_company),
    )


def build_change_log(accepted_moves: DataFrame, registry: Registry) -> DataFrame:
    """Build two log rows per move (address change and archival) and one per member whose company is cleared."""
    company_log = _build_company_log(
        detect_company_change(accepted_moves, registry), col("company"), ""
    )
    return _build_move_log(accepted_moves, new_mailing_label()).union(company_log)


def revise_audit_trail(
    previous_moves: DataFrame,
    current_moves: DataFrame,
    changed_keys: DataFrame,
    registry: Registry,
) -> tuple[DataFrame, DataFrame]:
    """Build the archive and log rows for the difference between the previous and current accepted moves.

    A move that is no longer accepted is recorded as a reversal, at its address's ``changed_at`` in ``changed_keys``.
    """
    new_moves = current_moves.join(previous_moves, ADDRESS_KEY, "left_anti")
    reversal_cols = new_address_fields() | {
        "restored": col("full_address"),
        "moved_at": col("changed_at"),
    }
    reversals = (
        previous_moves.join(current_moves, ADDRESS_KEY, "left_anti")
        .join(changed_keys, ADDRESS_KEY)
        .withColumns(reversal_cols)
    )
    reversal_times = reversals.groupBy("id").agg(F.max("moved_at").alias("moved_at"))
    previously_cleared, currently_cleared = (
        detect_company_change(moves, registry)
        for moves in (previous_moves, current_moves)
    )
    restored_companies = (
        previously_cleared.drop("moved_at")
        .join(currently_cleared, "id", "left_anti")
        .join(reversal_times, "id")
    )
    change_log = (
        _build_move_log(new_moves, new_mailing_label())
        .union(_build_move_log(reversals, col("restored")))
        .union(
            _build_company_log(
                currently_cleared.join(previously_cleared, "id", "left_anti"),
                col("company"),
                "",
            )
        )
        .union(_build_company_log(restored_companies, "", col("company")))
    )
    return (
        archive_old_addresses(new_moves).union(archive_old_addresses(reversals)),
        change_log,
    )
