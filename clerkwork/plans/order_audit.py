"""Order audit job: record the before and after images of suspicious updates and alert on stage regressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from clerkwork.functions.dates import make_run_id, run_time
from clerkwork.operators.orders.audit import (
    STANDARD_RULES,
    AuditRules,
    build_alerts_from_audit,
    build_audit_rows,
    project_order_image,
    find_suspicious_update_keys,
)
from clerkwork.operators.orders.pairing import (
    UPDATE_KEY,
    get_images_for_updates,
    pair_images,
)
from clerkwork.runtime.scratch import materialize, scratch_scope
from clerkwork.sinks.outbox import Outbox
from clerkwork.sinks.tables import HistoryTable

ORDER_AUDIT_JOB = "order_audit"


def audit_order_changes(
    images: DataFrame,
    audit_table: HistoryTable,
    outbox: Outbox,
    run_ts: datetime,
    rules: AuditRules = STANDARD_RULES,
    columns: Sequence[str] | None = None,
) -> None:
    """Audit the updates not yet in ``audit_table``. Retries and later runs do not create duplicates.

    Audit rows include every order column unless ``columns`` selects a subset, for example to exclude
    card details.
    """

    def post_alerts(run_id: int) -> None:
        outbox.post(
            build_alerts_from_audit(audit_table.read(run_id)),
            ORDER_AUDIT_JOB,
            run_time(run_id),
        )

    pending_keys = find_suspicious_update_keys(images, rules)
    if previous_run_ids := audit_table.run_ids():
        # The previous run may have failed after writing its audit rows but before posting its alerts.
        post_alerts(int(previous_run_ids[-1]))
        pending_keys = pending_keys.join(audit_table.read(), UPDATE_KEY, "left_anti")
    with scratch_scope():
        candidates = project_order_image(images.filter(rules.could_fire()), columns)
        updates = pair_images(
            get_images_for_updates(candidates, materialize(pending_keys))
        )
        audit_table.append(build_audit_rows(updates, rules), make_run_id(run_ts))
    post_alerts(make_run_id(run_ts))
