"""Apply accepted moves to the address, member and feed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clerkwork.functions.postal import format_full_address, format_zip
from clerkwork.functions.text import matches_any_code, normalize_code, null_to_blank
from clerkwork.operators.addresses.eligibility import ADDRESS_KEY, FEED_KEY, Registry
from clerkwork.operators.frames import latest_per_key, with_constant_columns
from clerkwork.operators.skew import dimension_join, skew_join

# Codes used by the member database.
FEED_USER = "NCOA"
MAIN_PURPOSE = "MAIN"
OFFICE_PURPOSE = "OFFICE"
INDIVIDUAL_MOVE = "I"
CHAPTER_PRODUCT = "CHAPT"

# Main address fields that are denormalized into the member table.
COPIED_FIELDS = ["full_address", "city", "state_province", "zip"]


def is_main_address() -> Column:
    return matches_any_code("purpose", [MAIN_PURPOSE])


def new_zip() -> Column:
    """Format the new ZIP code from a feed row."""
    return format_zip(col("new_zip"), col("new_zip4"))


def new_mailing_label() -> Column:
    """Format the new mailing label from a feed row."""
    fields = ["new_add1", "new_add2", "new_city", "new_state", "new_zip", "new_zip4"]
    return format_full_address(*map(col, fields))


def _update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``updates`` to the matching rows of ``target``. Both inputs must be unique on ``keys``."""
    value_columns = [column for column in updates.columns if column not in keys]
    joined = target.join(
        updates.select(*keys, struct(*value_columns).alias("_new")), list(keys), "left"
    )
    is_matched = col("_new").isNotNull()
    assignments = {
        name: when(is_matched, col("_new")[name]).otherwise(col(name))
        for name in value_columns
    }
    return joined.withColumns(assignments).select(*target.columns)


def new_address_fields() -> dict[str, Column]:
    """Map each address field replaced by a move to its new value."""
    return {
        "address_1": col("new_add1"),
        "address_2": null_to_blank("new_add2"),
        "city": col("new_city"),
        "state_province": col("new_state"),
        "zip": new_zip(),
        "full_address": new_mailing_label(),
    }


def update_addresses(addresses: DataFrame, accepted: DataFrame) -> DataFrame:
    """Apply accepted moves (at most one per address) and clear the carrier route, which is stale after a move."""
    new_values = new_address_fields() | {
        "mail_code": lit(""),
        "last_updated": col("moved_at"),
    }
    return _update_by_key(
        addresses,
        accepted.withColumns(new_values).select(*ADDRESS_KEY, *new_values),
        ADDRESS_KEY,
    )


def mark_moves_processed(moves: DataFrame, accepted: DataFrame) -> DataFrame:
    """Set ``status`` to 1 on every feed row for a moved address, including rows that were not eligible."""
    processed_keys = accepted.select(*ADDRESS_KEY, lit(1)).toDF(*FEED_KEY, "_status")
    updated = skew_join(moves, processed_keys, FEED_KEY, "left").withColumn(
        "status", coalesce("_status", "status")
    )
    return updated.select(*moves.columns)


def lookup_chapter(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``chapter``: the row's ``state_province`` if that state has a chapter product, otherwise ``''``."""
    chapters = products.filter(
        matches_any_code("product_major", [CHAPTER_PRODUCT])
    ).select(
        normalize_code("product_minor").alias("_state"), lit(True).alias("_has_chapter")
    )
    with_state_key = df.withColumn("_state", normalize_code("state_province"))
    chapter = when(col("_has_chapter"), col("state_province")).otherwise("")
    joined = dimension_join(with_state_key, chapters.distinct(), ["_state"], "left")
    return joined.select(*df.columns, chapter.alias("chapter"))


def get_new_main_addresses(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``COPIED_FIELDS``, ``chapter`` and ``last_updated`` for each member whose main address moved.

    If several of a member's main addresses moved, the one with the highest ``address_num`` is used.
    """
    moves = accepted.filter(is_main_address()).withColumns(
        new_address_fields() | {"last_updated": col("moved_at")}
    )
    latest = latest_per_key(
        moves.select(*ADDRESS_KEY, *COPIED_FIELDS, "last_updated"),
        ["id"],
        ["address_num"],
    )
    return lookup_chapter(latest.drop("address_num"), products)


def find_members_leaving_company(accepted: DataFrame, registry: Registry) -> DataFrame:
    """Return ``id``, previous ``company`` and ``moved_at`` for members whose employer is presumed stale.

    These are non-company members with an individual move on their main address and no office address.
    """
    individual_moves = accepted.filter(
        is_main_address() & matches_any_code("ncoa_mtype", [INDIVIDUAL_MOVE])
    )
    offices = registry.addresses.filter(matches_any_code("purpose", [OFFICE_PURPOSE]))
    return (
        registry.members.filter(col("company_record") == 0)
        .join(
            individual_moves.groupBy("id").agg(F.min("moved_at").alias("moved_at")),
            "id",
        )
        .join(offices.select("id").distinct(), "id", "left_anti")
        .select("id", "company", "moved_at")
    )


def propagate_main_address(
    accepted: DataFrame, registry: Registry, products: DataFrame
) -> DataFrame:
    """Update the member table with new main addresses and chapters, and clear stale employers."""
    address_updates = with_constant_columns(
        get_new_main_addresses(accepted, products), {"updated_by": FEED_USER}
    )
    company_updates = with_constant_columns(
        find_members_leaving_company(accepted, registry).select("id"),
        {"company": "", "company_sort": ""},
    )
    return _update_by_key(
        _update_by_key(registry.members, address_updates, ["id"]),
        company_updates,
        ["id"],
    )
