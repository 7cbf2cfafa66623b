"""Queries for the order audit, and reports on the order change data capture (CDC) feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clerkwork.functions.dates import timestamp_ntz_literal
from clerkwork.operators.orders import audit, history, summaries
from clerkwork.operators.orders.pairing import UPDATE_KEY
from clerkwork.operators.orders.risk import RiskModel, build_risk_examples
from clerkwork.plans.order_audit import ORDER_AUDIT_JOB, audit_order_changes
from clerkwork.queries.closing import RUN_TS
from clerkwork.runtime.scratch import materialize, create_scratch_folder
from clerkwork.sinks.outbox import Outbox
from clerkwork.sinks.tables import HistoryTable
from clerkwork.sources.catalog import scan_table
from clerkwork.streaming.job import stream_table
from clerkwork.streaming.orders import DailyCountStream, OrderAuditStream

TRAINING_END = date(2023, 12, 1)


def _scan_order_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "order_images")


def order_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch audit and return each update's full before and after images, once per triggered rule."""
    folder = create_scratch_folder(spark, "order_audit")
    audit_table = HistoryTable(spark, f"{folder}/audit")
    audit_order_changes(
        _scan_order_images(spark, data_dir),
        audit_table,
        Outbox(spark, f"{folder}/outbox"),
        RUN_TS,
    )
    return audit_table.read()


def order_stage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox alerts for finished orders that regressed to the shipping stage."""
    outbox = Outbox(spark, create_scratch_folder(spark, "outbox"))
    outbox.post(
        audit.build_stage_alerts(
            audit.detect_stage_regression(_scan_order_images(spark, data_dir))
        ),
        ORDER_AUDIT_JOB,
        RUN_TS,
    )
    return outbox.read().select(*UPDATE_KEY, "subject", "message")


def order_charge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to the totals of finished orders, with the old and new amounts."""
    return audit.detect_charge_change(_scan_order_images(spark, data_dir))


def order_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order columns whose values changed in each update."""
    return history.changed_columns(_scan_order_images(spark, data_dir))


def merged_order_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values overwritten by each stage regression so that the order can be repaired."""
    return audit.find_overwritten_values(
        audit.detect_stage_regression(_scan_order_images(spark, data_dir), columns=None)
    )


def order_capture_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched before or after images, and gaps that suggest the CDC feed missed an update."""
    return history.detect_cdc_gaps(_scan_order_images(spark, data_dir))


def order_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each continuous period that an order spent in a stage."""
    return history.build_stage_periods(_scan_order_images(spark, data_dir))


def order_regression_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage regression, with the recovery time and total if the order was finished again."""
    return history.find_regression_recoveries(_scan_order_images(spark, data_dir))


def order_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audit findings and their net change in charges by month and billing account."""
    return summaries.summarize_by_account(_scan_order_images(spark, data_dir))


def charge_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quantiles of the size of audited changes to order totals."""
    return summaries.compute_charge_quantiles(_scan_order_images(spark, data_dir))


def updated_accounts_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of updated orders and accounts, per month and overall, to size the audit."""
    return summaries.estimate_distinct_counts(_scan_order_images(spark, data_dir))


def merged_order_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by merged orders so that they can be repaired together."""
    return summaries.find_merged_account_groups(_scan_order_images(spark, data_dir))


def order_audit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a risk model on updates to finished orders before ``TRAINING_END`` and score those from then on."""
    examples = materialize(build_risk_examples(_scan_order_images(spark, data_dir)))
    is_training = col("changed_at") < timestamp_ntz_literal(TRAINING_END)
    return RiskModel.fit(examples.filter(is_training)).score(
        examples.filter(~is_training).drop("changed_at")
    )


def stream_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming audit on the CDC images and return the main columns of the audit table."""
    job = OrderAuditStream(spark, create_scratch_folder(spark, "order_audit"))
    job.catch_up(stream_table(spark, data_dir, "order_images"))
    output_columns = [
        "rule",
        "image",
        "changed_at",
        *audit.RULE_COLUMNS,
        "bt_id",
        "updated_by",
    ]
    return job.audit.read().select(*UPDATE_KEY, *output_columns)


def stream_order_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC images and count updates and triggered rules per day and source system."""
    job = DailyCountStream(spark, create_scratch_folder(spark, "order_counts"))
    job.catch_up(stream_table(spark, data_dir, "order_images"))
    return job.counts.read()
