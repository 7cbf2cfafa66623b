"""Reports on the address tables and on the effects of an address update run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    rtrim,
    struct,
    substring,
    when,
)

from clerkwork.functions.text import matches_any_code, normalize_code, null_to_blank
from clerkwork.operators.addresses.updates import (
    COPIED_FIELDS,
    is_main_address,
    new_mailing_label,
    get_new_main_addresses,
)
from clerkwork.operators.components import connected_groups
from clerkwork.operators.frames import latest_per_key
from clerkwork.operators.skew import skew_join
from clerkwork.runtime.scratch import materialize

UNSHIPPED_STAGES = ("quote", "pending", "shippaper", "backorder")


def find_address_mismatches(members: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find members whose main address is missing or differs from the denormalized copy on the member record.

    Returns ``id``, ``address_num`` and ``problem``.
    """
    main_addresses = addresses.filter(is_main_address()).select(
        "id", "address_num", struct(*COPIED_FIELDS).alias("main")
    )
    mismatched_fields = [
        when(
            rtrim(null_to_blank(field)) != rtrim(null_to_blank(col("main")[field])),
            field,
        )
        for field in COPIED_FIELDS
    ]
    problem = when(col("address_num").isNull(), "no_main").otherwise(
        concat_ws(",", *mismatched_fields)
    )
    return (
        members.join(
            latest_per_key(main_addresses, ["id"], ["address_num"]), "id", "left"
        )
        .select("id", "address_num", problem.alias("problem"))
        .filter(col("problem") != "")
    )


def count_chapter_moves(
    accepted_moves: DataFrame, members: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the moved ``members`` for each ``old_chapter`` and ``new_chapter`` pair."""
    old_chapters = members.select(
        "id", normalize_code(null_to_blank("chapter")).alias("old_chapter")
    )
    new_chapters = get_new_main_addresses(accepted_moves, products).select(
        "id", normalize_code("chapter").alias("new_chapter")
    )
    return (
        new_chapters.join(old_chapters, "id")
        .groupBy("old_chapter", "new_chapter")
        .agg(count("*").alias("members"))
    )


def find_orders_to_old_address(
    orders: DataFrame, accepted_moves: DataFrame
) -> DataFrame:
    """Find unshipped ``orders`` whose street and ZIP match an address that their ship-to member has moved from."""
    join_keys = ["st_id", "_street", "_zip"]
    normalized_cols = {
        "_street": normalize_code("address_1"),
        "_zip": normalize_code("zip"),
    }
    unshipped = materialize(
        orders.filter(matches_any_code("stage", UNSHIPPED_STAGES)).withColumns(
            normalized_cols
        )
    )
    old_addresses = accepted_moves.withColumns(
        {"st_id": col("id"), **normalized_cols}
    ).select(*join_keys, "address_num", new_mailing_label().alias("new_full_address"))
    matches = skew_join(
        unshipped, latest_per_key(old_addresses, join_keys, ["address_num"]), join_keys
    )
    return matches.select(
        "order_number", "st_id", "stage", "address_num", "new_full_address"
    )


def group_by_shared_address(addresses: DataFrame) -> DataFrame:
    """Group members into connected components by shared address, returning ``id``, ``group_id`` and ``group_size``.

    Members are linked only to the minimum ID at each address, so the edge count is linear in the number of residents.
    """
    address_cols = ["line1", "line2", "zip5"]
    residents = addresses.select(
        "id",
        normalize_code("address_1").alias("line1"),
        normalize_code(null_to_blank("address_2")).alias("line2"),
        normalize_code(substring("zip", 1, 5)).alias("zip5"),
    ).filter((col("line1") != "") & (col("zip5") != ""))
    id_bounds = residents.groupBy(*address_cols).agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    shared_addresses = id_bounds.filter(col("least") != col("greatest"))
    edges = skew_join(residents, shared_addresses, address_cols).select(
        col("id").alias("a"), col("least").alias("b")
    )
    components = connected_groups(edges).withColumnRenamed("node", "id")
    return (
        addresses.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumns(
            {
                "group_id": coalesce("group_id", "id"),
                "group_size": coalesce("group_size", lit(1)),
            }
        )
    )
