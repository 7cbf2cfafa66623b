"""Build update records from CDC images or snapshots.

Each update is one row with the structs ``old`` and ``new``, which hold the order before and after the change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, lag, lit, stack, struct, when

from clerkwork.operators.frames import latest_per_key
from clerkwork.operators.sieve import prefiltered_join

UPDATE_KEY = ["statement_id", "order_number"]
IMAGE_KEY = [*UPDATE_KEY, "image"]
# Change feed markers for the before and after images of an update.
OLD_IMAGE = "deleted"
NEW_IMAGE = "inserted"


def is_old_image() -> Column:
    return col("image") == OLD_IMAGE


def is_new_image() -> Column:
    return col("image") == NEW_IMAGE


def is_paired() -> Column:
    return col("old").isNotNull() & col("new").isNotNull()


def pack_images(images: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pack ``columns`` (default: all non-key columns) into a ``row`` struct, which Spark shuffles as one value."""
    row = struct(
        *(columns or [column for column in images.columns if column not in IMAGE_KEY])
    )
    return images.filter(is_old_image() | is_new_image()).select(
        *IMAGE_KEY, row.alias("row")
    )


def pivot_images(packed_images: DataFrame) -> DataFrame:
    """Pivot images to one row per statement and order. ``old`` or ``new`` is null if that image is missing.

    A single aggregation deduplicates and pairs the images, so the feed is read and shuffled once.
    """
    return packed_images.groupBy(*UPDATE_KEY).agg(
        first(when(is_old_image(), col("row")), ignorenulls=True).alias("old"),
        first(when(is_new_image(), col("row")), ignorenulls=True).alias("new"),
    )


def pair_images(images: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pair before and after images into updates, dropping duplicate and unmatched images."""
    return pivot_images(pack_images(images, columns)).filter(is_paired())


def get_images_for_updates(images: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the images of materialized ``updates``. Use this to fetch full rows after pairing on a few columns."""
    return prefiltered_join(
        images, updates.select(*UPDATE_KEY), UPDATE_KEY, "left_semi"
    )


def unpivot_images(updates: DataFrame) -> DataFrame:
    """Unpivot updates to one row per non-null image, with the update's other columns first."""
    other_columns = [
        column for column in updates.columns if column not in ("old", "new")
    ]
    stacked = stack(lit(2), lit(OLD_IMAGE), "old", lit(NEW_IMAGE), "new").alias(
        "image", "_row"
    )
    return (
        updates.select(*other_columns, stacked)
        .filter(col("_row").isNotNull())
        .select(*other_columns, "image", "_row.*")
    )


def get_current_orders(images: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``order_number`` and ``columns`` for each order as of its latest update."""
    order_by = ["changed_at", "statement_id"]
    new_images = images.filter(is_new_image()).select(
        "order_number", *order_by, *columns
    )
    return latest_per_key(new_images, ["order_number"], order_by).drop(*order_by)


def join_before_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two full snapshots of the order table into updates. Orders in only one snapshot are dropped."""

    def pack_snapshot(snapshot: DataFrame, alias: str) -> DataFrame:
        return snapshot.select(
            "order_number", struct(*snapshot.drop("order_number").columns).alias(alias)
        )

    return pack_snapshot(before, "old").join(
        pack_snapshot(after, "new"), "order_number"
    )


def pair_snapshots(snapshots: DataFrame) -> DataFrame:
    """Derive updates from nightly snapshots, with the ``snapshot_date`` on which each update appears.

    ``snapshots`` has at most one row per order and ``snapshot_date``. A row is valid until the order's next row,
    so unchanged orders need not be stored again. Each window partition has at most one row per calendar day.
    """
    keys = ["snapshot_date", "order_number"]
    packed_snapshots = snapshots.select(
        *keys, struct(*snapshots.drop(*keys).columns).alias("new")
    )
    previous = lag("new").over(
        Window.partitionBy("order_number").orderBy("snapshot_date")
    )
    return packed_snapshots.select(*keys, previous.alias("old"), "new").filter(
        is_paired()
    )
