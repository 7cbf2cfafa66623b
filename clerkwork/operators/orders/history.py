"""Analyze order update history: stage periods, CDC gaps and recoveries from stage regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_count,
    rtrim,
    struct,
    when,
)

from clerkwork.functions.dates import seconds_between
from clerkwork.operators.frames import all_of
from clerkwork.operators.orders.audit import STANDARD_RULES, AuditRules
from clerkwork.operators.orders.pairing import (
    IMAGE_KEY,
    UPDATE_KEY,
    pivot_images,
    is_new_image,
    is_old_image,
    is_paired,
    pack_images,
    pair_images,
    unpivot_images,
)
from clerkwork.operators.timeline import RunningAggregator


def _build_order_timeline(
    df: DataFrame, images: DataFrame, *tie_breakers: str
) -> RunningAggregator:
    return RunningAggregator.of(
        df,
        "order_number",
        ["changed_at", "statement_id", *tie_breakers],
        keys_like=images,
    )


def changed_columns(images: DataFrame) -> DataFrame:
    """Return ``changed_count`` and the sorted names of the changed order columns for each update."""
    columns = sorted(
        column.lower() for column in images.drop(*IMAGE_KEY, "changed_at").columns
    )
    diff_sql = ", ".join(
        f"IF(old.`{name}` <=> new.`{name}`, NULL, '{name}')" for name in columns
    )
    diffs = pair_images(images, columns).withColumn(
        "changed_columns", expr(f"concat_ws(',', {diff_sql})")
    )
    changed_count = regexp_count("changed_columns", lit("[^,]+"))
    return diffs.select(
        *UPDATE_KEY, changed_count.alias("changed_count"), "changed_columns"
    )


def build_stage_periods(images: DataFrame) -> DataFrame:
    """Group each order's consecutive same-stage updates into numbered periods. The last has a null ``valid_to``."""
    updates = (
        images.filter(is_new_image())
        .select(*UPDATE_KEY, "changed_at", lower(rtrim("stage")).alias("stage"))
        .distinct()
    )
    starts_period = col("previous").isNull() | ~col("previous.stage").eqNullSafe(
        col("stage")
    )
    timeline = _build_order_timeline(updates, images).with_previous(
        "previous", lit(True), "stage"
    )
    updates = timeline.with_earlier_count("opened", starts_period).rows

    # Each row belongs to its current period. A row that starts a period also ends the previous one.
    current_period = struct(
        (col("opened") + starts_period.cast("int")).alias("number"),
        lit(True).alias("own"),
    )
    previous_period = struct(
        when(starts_period, col("opened")).alias("number"), lit(False).alias("own")
    )
    return (
        updates.select(
            "order_number",
            "stage",
            "changed_at",
            inline(array(current_period, previous_period)),
        )
        .filter(col("number") > 0)
        .groupBy("order_number", col("number").alias("period_number"))
        .agg(
            F.min(when(col("own"), col("stage"))).alias("stage"),
            F.min("changed_at").alias("valid_from"),
            F.min(when(~col("own"), col("changed_at"))).alias("valid_to"),
            count_if("own").alias("updates"),
        )
    )


def detect_cdc_gaps(images: DataFrame) -> DataFrame:
    """Detect missing rows in the CDC feed.

    ``no_new`` and ``no_old`` mark unpaired images. ``break`` marks an old image whose stage or total
    differs from the order's previous new image, indicating a missing update between the two.
    """
    state_columns = ["stage", "total_charges"]
    history = unpivot_images(
        pivot_images(pack_images(images, ["changed_at", *state_columns])).withColumn(
            "paired", is_paired()
        )
    )
    timeline = _build_order_timeline(history, images, "image").with_previous(
        "last", is_new_image(), *state_columns
    )
    history = timeline.with_previous("before", is_new_image(), "last").rows

    # If the new image preceding an old image belongs to the same update, look back one more new image.
    is_same_update = col("last.statement_id") == col("statement_id")
    previous = when(is_same_update, col("before.last")).otherwise(col("last"))
    is_continuous = previous.isNull() | all_of(
        previous[name].eqNullSafe(col(name)) for name in state_columns
    )
    faults = array(
        when(~col("paired"), when(is_old_image(), "no_new").otherwise("no_old")),
        when(is_old_image() & ~is_continuous, "break"),
    )
    return history.select(
        *UPDATE_KEY, explode(faults).alias("fault"), "changed_at"
    ).dropna(subset="fault")


def find_regression_recoveries(
    images: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return each stage regression with the time and total when the order next reached a finished stage, if ever."""
    candidates = images.filter(rules.could_regress() | rules.is_finished("stage"))
    updates = (
        pivot_images(pack_images(candidates, ["stage", "changed_at", "total_charges"]))
        .withColumns(
            {
                "regressed": rules.stage_regressed(),
                "finished": rules.is_finished("new.stage"),
            }
        )
        .filter(col("regressed") | col("finished"))
        .select(
            *UPDATE_KEY,
            "regressed",
            "finished",
            "new.changed_at",
            "new.total_charges",
            col("old.total_charges").alias("total_before"),
        )
    )
    updates = (
        _build_order_timeline(updates, images)
        .with_next("recovery", col("finished"), "total_charges")
        .rows
    )
    seconds_open = seconds_between(col("changed_at"), col("recovery.changed_at"))
    return updates.filter("regressed").select(
        *UPDATE_KEY,
        col("changed_at").alias("regressed_at"),
        "total_before",
        col("recovery.changed_at").alias("recovered_at"),
        col("recovery.total_charges").alias("total_after"),
        seconds_open.cast("bigint").alias("seconds_open"),
    )
