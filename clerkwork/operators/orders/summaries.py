"""Totals, distributions and groupings of audit findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    when,
    zeroifnull,
)

from clerkwork.functions.statistics import distinct_sketch
from clerkwork.operators.components import connected_groups
from clerkwork.operators.orders.audit import (
    RULE_COLUMNS,
    STANDARD_RULES,
    AuditRules,
    detect_charge_change,
    detect_stage_regression,
    total_change,
)
from clerkwork.operators.orders.pairing import is_new_image, pair_images
from clerkwork.operators.quantiles import compute_monthly_quantiles


def rule_counts(rules: AuditRules) -> list[Column]:
    """Return aggregate expressions that count all updates and the updates that trigger each rule."""
    return [
        count("*").alias("updates"),
        count_if(rules.stage_regressed()).alias("stage_regressions"),
        count_if(rules.charges_changed()).alias("charge_changes"),
    ]


def summarize_by_account(
    images: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Aggregate finding counts and the ``net_change`` in charges by month and pre-update billing account."""
    net_change = F.sum(
        when(rules.charges_changed(), total_change()).otherwise(0).cast("decimal(28,4)")
    )
    return (
        pair_images(images, [*RULE_COLUMNS, "changed_at", "bt_id"])
        .groupBy(trunc("new.changed_at", "month").alias("month_start"), "old.bt_id")
        .agg(*rule_counts(rules), net_change.alias("net_change"))
    )


def compute_charge_quantiles(
    images: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return the monthly count of charge ``changes`` and approximate quantiles of their size."""
    changes = detect_charge_change(images, rules)
    return compute_monthly_quantiles(
        changes, "changed_at", "difference"
    ).withColumnRenamed("count", "changes")


def estimate_distinct_counts(images: DataFrame) -> DataFrame:
    """Count captured rows and estimate distinct orders and accounts, per month and overall (``'all'``).

    The overall estimates are computed by merging the monthly HyperLogLog sketches.
    """
    sketch_columns = {"orders_estimate": "order_number", "accounts_estimate": "bt_id"}
    sketches = [
        distinct_sketch(column).alias(name) for name, column in sketch_columns.items()
    ]
    monthly = (
        images.filter(is_new_image())
        .groupBy(trunc("changed_at", "month").alias("period"))
        .agg(count("*").alias("captured_rows"), *sketches)
        .withColumn("period", date_format("period", "yyyy-MM"))
    )
    overall = monthly.agg(
        lit("all"),
        zeroifnull(F.sum("captured_rows")),
        *map(hll_union_agg, sketch_columns),
    )
    return monthly.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def find_merged_account_groups(
    images: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Find connected components of accounts linked by stage regressions that moved an order between them."""
    merges = detect_stage_regression(images, ["bt_id"], rules)
    edges = merges.select(col("old.bt_id").alias("a"), col("new.bt_id").alias("b"))
    return connected_groups(edges).withColumnRenamed("node", "bt_id")
