from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from clerkwork.operators.orders.audit import (
    AuditRules,
    build_audit_findings,
    detect_charge_change,
)
from clerkwork.operators.orders.pairing import join_before_after
from clerkwork.plans.order_audit import audit_order_changes
from clerkwork.sinks.outbox import Outbox
from clerkwork.sinks.tables import HistoryTable
from tests.support.compare import assert_rows
from tests.support.faults import crash_before_publishing
from tests.support.tables import table

RUN_TS = datetime(2024, 3, 15, 6)

# Old and new (stage, type, total), and the rules triggered. A single statement updates all these orders.
UPDATE_CASES = [
    (("completed", "gift", "10"), ("shippaper", "gift", "10"), ["stage"]),
    (("INVOICE", "reg", "10"), ("shippaper ", "reg", "20"), ["stage", "charges"]),
    (("quote", "reg", "10"), ("shippaper", "reg", "20"), []),
    (("invoice", "reg", "1.0"), ("invoice", "reg", "1.1"), []),
    (("invoice", "reg", "1.0"), ("invoice", "credit", "1.1001"), ["charges"]),
    (("invoice", "reg", "10"), ("invoice", "reg", "0"), []),
    (("invoice", "reg", "0"), (None, "reg", "10"), ["charges"]),
    (("invoice", "reg", "10"), ("invoice", "gift", "20"), []),
    (("invoice", "reg", None), ("invoice", "reg", "20"), []),
]
EXPECTED_FINDINGS = [
    (float(number), rule)
    for number, (_, _, rules) in enumerate(UPDATE_CASES)
    for rule in rules
]


@pytest.fixture(scope="module")
def images(spark):
    rows = [
        {
            "statement_id": 1,
            "image": image,
            "changed_at": RUN_TS,
            "order_number": float(number),
            "fax": image,
        }
        | {
            "stage": stage,
            "order_type_code": order_type,
            "total_charges": total and Decimal(total),
        }
        for number, (old, new, _) in enumerate(UPDATE_CASES)
        for image, (stage, order_type, total) in [("deleted", old), ("inserted", new)]
    ]
    return table(spark, "order_images", rows * 2)


def test_each_finding_stores_both_images_exactly_once_after_crash(
    spark, tmp_path, images
):
    audit_table = HistoryTable(spark, f"{tmp_path}/audit")
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    with crash_before_publishing("order_audit-20240315060000"):
        audit_order_changes(images, audit_table, outbox, RUN_TS)
    for _ in range(2):
        audit_order_changes(images, audit_table, outbox, RUN_TS)

    assert set(audit_table.read().columns) == {"rule", *images.columns}
    expected = [
        (*finding, image, image)
        for finding in EXPECTED_FINDINGS
        for image in ("deleted", "inserted")
    ]
    assert_rows(
        audit_table.read().select("order_number", "rule", "image", "fax"), expected
    )
    assert_rows(
        outbox.read().select("kind", "message"),
        [("stage", "for order 0.00"), ("stage", "for order 1.00")],
    )


def test_incremental_runs_do_not_duplicate_rows_or_lose_alerts(spark, tmp_path, images):
    audit_table = HistoryTable(spark, f"{tmp_path}/audit")
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    with crash_before_publishing("order_audit-20240315060000"):
        audit_order_changes(
            images.filter("order_number = 0 OR image = 'deleted'"),
            audit_table,
            outbox,
            RUN_TS,
        )
    for day in (16, 17):
        audit_order_changes(images, audit_table, outbox, RUN_TS.replace(day=day))
    assert_rows(
        audit_table.read().select("order_number", "rule"), EXPECTED_FINDINGS * 2
    )
    assert_rows(
        outbox.read().selectExpr("order_number", "day(created_at)"),
        [(0.0, 15), (1.0, 16)],
    )


def test_column_selection_excludes_card_details_from_audit(spark, tmp_path, images):
    audit_table = HistoryTable(spark, f"{tmp_path}/audit")
    audit_order_changes(
        images,
        audit_table,
        Outbox(spark, f"{tmp_path}/outbox"),
        RUN_TS,
        columns=["bt_id", "stage"],
    )
    assert (
        "bt_id" in audit_table.read().columns
        and "pay_number" not in audit_table.read().columns
    )
    assert audit_table.read().count() == 2 * len(EXPECTED_FINDINGS)


def test_snapshot_comparison_produces_same_findings(images):
    before_df, after_df = (
        images.filter(images.image == image_type)
        for image_type in ("deleted", "inserted")
    )
    findings_df = build_audit_findings(
        join_before_after(before_df.distinct(), after_df.distinct())
    )
    assert_rows(findings_df.select("order_number", "rule"), EXPECTED_FINDINGS)


def test_audit_rules_are_configurable(images):
    rules = AuditRules(charged_types=["reg", "gift"], tolerance=Decimal(5))
    assert_rows(
        detect_charge_change(images, rules).select("order_number"),
        [(1.0,), (6.0,), (7.0,)],
    )
