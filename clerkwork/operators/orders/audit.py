"""Audit rules that detect edits to finished orders, typically caused by merging two orders.

The ``stage`` rule fires when a finished order regresses to shipping. The ``charges`` rule fires when the total of
a finished order changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from clerkwork.functions.amounts import money_delta, order_label
from clerkwork.functions.text import matches_any_code
from clerkwork.operators.orders.pairing import (
    IMAGE_KEY,
    UPDATE_KEY,
    is_old_image,
    pair_images,
    unpivot_images,
)

STAGE_RULE = "stage"
CHARGE_RULE = "charges"
# Recipients identify the alert by this subject line.
STAGE_ALERT_SUBJECT = "Merged order happens (stage)"
RULE_COLUMNS = ["stage", "order_type_code", "total_charges"]


@dataclass(frozen=True)
class AuditRules:
    """Audit predicates for order updates. Code matching ignores case and trailing spaces, and nulls never match.

    The defaults are the order system's stage and type codes. Total changes within ``tolerance`` are not audited.
    """

    finished_stages: Sequence[str] = ("completed", "invoice")
    shipping_stages: Sequence[str] = ("shippaper",)
    charged_types: Sequence[str] = ("return", "credit", "reg")
    tolerance: Decimal = Decimal("0.1")

    def is_finished(self, stage_column: str) -> Column:
        return matches_any_code(stage_column, self.finished_stages)

    def stage_regressed(self) -> Column:
        return self.is_finished("old.stage") & matches_any_code(
            "new.stage", self.shipping_stages
        )

    def charges_changed(self) -> Column:
        """Match updates that trigger the charge rule. A total set to zero is a cancellation and is excluded."""
        return (
            self.is_finished("old.stage")
            & matches_any_code("old.order_type_code", self.charged_types)
            & matches_any_code("new.order_type_code", self.charged_types)
            & (col("new.total_charges") != 0)
            & (F.abs(total_change()) > self.tolerance)
        )

    def fired(self) -> Column:
        return self.stage_regressed() | self.charges_changed()

    def could_regress(self) -> Column:
        """Match images that could be part of a stage regression, so the rest can be dropped before the shuffle."""
        return when(is_old_image(), self.is_finished("stage")).otherwise(
            matches_any_code("stage", self.shipping_stages)
        )

    def could_change_charges(self) -> Column:
        """Match images that could be part of a charge change."""
        is_candidate = when(is_old_image(), self.is_finished("stage")).otherwise(
            col("total_charges") != 0
        )
        return is_candidate & matches_any_code("order_type_code", self.charged_types)

    def could_fire(self) -> Column:
        return self.could_regress() | self.could_change_charges()


STANDARD_RULES = AuditRules()


def total_change() -> Column:
    return money_delta(col("old.total_charges"), col("new.total_charges"))


def project_order_image(images: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Select ``columns`` plus the columns required by the audit, or all columns if ``columns`` is None."""
    if columns is None:
        return images
    return images.select(
        *dict.fromkeys([*IMAGE_KEY, "changed_at", *RULE_COLUMNS, *columns])
    )


def detect_stage_regression(
    images: DataFrame,
    columns: Sequence[str] | None = (),
    rules: AuditRules = STANDARD_RULES,
) -> DataFrame:
    """Return updates that trigger the stage rule, with ``stage`` and ``columns`` (all columns if None)."""
    selected_columns = None if columns is None else ["stage", *columns]
    return pair_images(images.filter(rules.could_regress()), selected_columns).filter(
        rules.stage_regressed()
    )


def detect_charge_change(
    images: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return updates that trigger the charge rule, with timestamp, user, both totals and their absolute difference."""
    updates = pair_images(
        images.filter(rules.could_change_charges()),
        [*RULE_COLUMNS, "changed_at", "updated_by"],
    )
    return updates.filter(rules.charges_changed()).select(
        *UPDATE_KEY,
        "new.changed_at",
        "new.updated_by",
        col("old.total_charges").alias("old_total"),
        col("new.total_charges").alias("new_total"),
        F.abs(total_change()).alias("difference"),
    )


def find_suspicious_update_keys(
    images: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return the keys of updates that trigger any rule. Only key and rule columns are read and shuffled."""
    return (
        pair_images(images.filter(rules.could_fire()), RULE_COLUMNS)
        .filter(rules.fired())
        .select(*UPDATE_KEY)
    )


def flag_updates(updates: DataFrame, rules: AuditRules = STANDARD_RULES) -> DataFrame:
    """Return one row per update and triggered ``rule``."""
    triggered = array(
        when(rules.stage_regressed(), STAGE_RULE),
        when(rules.charges_changed(), CHARGE_RULE),
    )
    return updates.withColumn("rule", explode(array_compact(triggered)))


def build_audit_rows(
    updates: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return each update's before and after images, with all their columns, once per triggered rule."""
    return unpivot_images(flag_updates(updates, rules))


def build_stage_alerts(regressions: DataFrame) -> DataFrame:
    """Build an alert for each stage regression. Charge changes are audited but do not raise alerts."""
    return regressions.select(
        *UPDATE_KEY,
        lit(STAGE_RULE).alias("kind"),
        lit(STAGE_ALERT_SUBJECT).alias("subject"),
        order_label(col("order_number")).alias("message"),
    )


def build_alerts_from_audit(audit: DataFrame) -> DataFrame:
    """Build stage alerts from the persisted output of ``build_audit_rows``."""
    return build_stage_alerts(
        audit.filter((col("rule") == STAGE_RULE) & is_old_image())
    )


def find_overwritten_values(regressions: DataFrame) -> DataFrame:
    """Return ``column_name``, ``old_value`` and ``new_value`` for each column changed by a stage regression.

    Used to restore the original values when an order merge is reverted. Values are cast to strings.
    """
    columns = [
        name
        for name in regressions.schema["old"].dataType.names
        if name != "changed_at"
    ]
    stack_args = ", ".join(
        f"'{name}', STRING(old.`{name}`), STRING(new.`{name}`)" for name in columns
    )
    unpivot_expr = expr(f"stack({len(columns)}, {stack_args})").alias(
        "column_name", "old_value", "new_value"
    )
    return regressions.select(*UPDATE_KEY, unpivot_expr).filter(
        ~col("old_value").eqNullSafe(col("new_value"))
    )


def build_audit_findings(
    updates: DataFrame, rules: AuditRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per update and triggered rule, with the old and new stages and totals."""
    comparison_columns = {
        "old_stage": col("old.stage"),
        "new_stage": col("new.stage"),
        "old_total": col("old.total_charges"),
        "new_total": col("new.total_charges"),
    }
    return (
        flag_updates(updates, rules).withColumns(comparison_columns).drop("old", "new")
    )
