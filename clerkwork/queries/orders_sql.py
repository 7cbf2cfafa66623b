"""DuckDB SQL equivalents of ``queries.orders``. Approximate aggregates and model scores have no exact equivalent."""


def _code_in(column: str, *codes: str) -> str:
    return f"lower(rtrim({column}, ' ')) IN {list(codes)}"


# Audit rule predicates, where ``o`` is the before image and ``n`` is the after image.
WAS_FINISHED = _code_in("o.stage", "completed", "invoice")
STAGE_REGRESSED = f"{WAS_FINISHED} AND {_code_in('n.stage', 'shippaper')}"
CHARGES_CHANGED = f"""{WAS_FINISHED}
    AND {_code_in("o.order_type_code", "return", "credit", "reg")}
    AND {_code_in("n.order_type_code", "return", "credit", "reg")}
    AND n.total_charges <> 0 AND abs(n.total_charges::DECIMAL(20, 4) - o.total_charges) > 0.1"""

_OLD_IMAGES = "(SELECT DISTINCT * FROM order_images WHERE image = 'deleted')"
_NEW_IMAGES = "(SELECT DISTINCT * FROM order_images WHERE image = 'inserted')"
UPDATES = f"{_OLD_IMAGES} o JOIN {_NEW_IMAGES} n USING (statement_id, order_number)"

ORDER_AUDIT_RUN = f"""
WITH fired AS (
    SELECT statement_id, order_number, 'stage' AS rule FROM {UPDATES} WHERE {STAGE_REGRESSED}
    UNION ALL SELECT statement_id, order_number, 'charges' FROM {UPDATES} WHERE {CHARGES_CHANGED}
)
SELECT * FROM fired JOIN ({_OLD_IMAGES} UNION ALL {_NEW_IMAGES}) USING (statement_id, order_number)
"""

STREAM_ORDER_AUDIT = f"""
SELECT statement_id, order_number, rule, image, changed_at, stage, order_type_code, total_charges, bt_id, updated_by
FROM ({ORDER_AUDIT_RUN})
"""

ORDER_STAGE_ALERTS = f"""
SELECT statement_id, order_number, 'Merged order happens (stage)' AS subject,
       'for order ' || try_cast(order_number::VARCHAR AS DECIMAL(38, 2)) AS message
FROM {UPDATES} WHERE {STAGE_REGRESSED}
"""

ORDER_CHARGE_CHANGES = f"""
SELECT statement_id, order_number, n.changed_at, n.updated_by, o.total_charges AS old_total,
       n.total_charges AS new_total, abs(new_total::DECIMAL(20, 4) - old_total)::DECIMAL(20, 4) AS difference
FROM {UPDATES} WHERE {CHARGES_CHANGED}
"""

_COLUMN_DIFF_CTES = f"""texts AS (
    SELECT statement_id, order_number, image,
           COLUMNS(* EXCLUDE (statement_id, order_number, image, changed_at))::VARCHAR
    FROM ({_OLD_IMAGES} UNION ALL {_NEW_IMAGES})
), cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (statement_id, order_number, image))))
), compared AS (
    SELECT statement_id, order_number, name, o.value AS old_value, n.value AS new_value,
           old_value IS DISTINCT FROM new_value AS differs
    FROM cells o JOIN cells n USING (statement_id, order_number, name)
    WHERE o.image = 'deleted' AND n.image = 'inserted'
)"""

MERGED_ORDER_LOST_VALUES = f"""
WITH {_COLUMN_DIFF_CTES}
SELECT statement_id, order_number, name AS column_name, old_value, new_value
FROM compared SEMI JOIN ({ORDER_STAGE_ALERTS}) USING (statement_id, order_number) WHERE differs
"""

ORDER_COLUMN_CHANGES = f"""
WITH {_COLUMN_DIFF_CTES}
SELECT statement_id, order_number, count_if(differs)::INT AS changed_count,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (differs), '') AS changed_columns
FROM compared GROUP BY ALL
"""

ORDER_CAPTURE_FAULTS = f"""
SELECT statement_id, order_number, 'no_new' AS fault, changed_at
FROM {_OLD_IMAGES} ANTI JOIN {_NEW_IMAGES} USING (statement_id, order_number)
UNION ALL
SELECT statement_id, order_number, 'no_old', changed_at
FROM {_NEW_IMAGES} ANTI JOIN {_OLD_IMAGES} USING (statement_id, order_number)
UNION ALL
SELECT o.statement_id, o.order_number, 'break', o.changed_at
FROM {_OLD_IMAGES} o JOIN {_NEW_IMAGES} p ON p.order_number = o.order_number AND p.statement_id <> o.statement_id
 AND (p.changed_at, p.statement_id) < (o.changed_at, o.statement_id)
QUALIFY row_number() OVER (
            PARTITION BY o.statement_id, o.order_number ORDER BY p.changed_at DESC, p.statement_id DESC) = 1
    AND (p.stage IS DISTINCT FROM o.stage OR p.total_charges IS DISTINCT FROM o.total_charges)
"""

ORDER_STAGE_HISTORY = f"""
WITH placed AS (
    SELECT order_number, changed_at, lower(rtrim(stage, ' ')) AS stage,
           row_number() OVER (PARTITION BY order_number ORDER BY changed_at, statement_id) AS place
    FROM {_NEW_IMAGES}
), periods AS (
    SELECT order_number, stage, min(place) AS place, min(changed_at) AS valid_from, count(*) AS updates
    FROM (SELECT *, place - row_number() OVER (PARTITION BY order_number, stage ORDER BY place) AS run FROM placed)
    GROUP BY order_number, stage, run
)
SELECT order_number, row_number() OVER w AS period_number, stage, valid_from,
       lead(valid_from) OVER w AS valid_to, updates
FROM periods WINDOW w AS (PARTITION BY order_number ORDER BY place)
"""

ORDER_REGRESSION_RECOVERY = f"""
WITH regressions AS (
    SELECT statement_id, order_number, n.changed_at AS regressed_at, o.total_charges AS total_before
    FROM {UPDATES} WHERE {STAGE_REGRESSED}
)
SELECT r.*, f.changed_at AS recovered_at, f.total_charges AS total_after,
       (epoch_us(f.changed_at) - epoch_us(regressed_at)) // 1000000 AS seconds_open
FROM regressions r LEFT JOIN (SELECT * FROM {_NEW_IMAGES} WHERE {_code_in("stage", "completed", "invoice")}) f
  ON f.order_number = r.order_number AND (f.changed_at, f.statement_id) > (r.regressed_at, r.statement_id)
QUALIFY row_number() OVER (PARTITION BY r.statement_id, r.order_number ORDER BY f.changed_at, f.statement_id) = 1
"""

_RULE_COUNTS = f"""count(*) AS updates, count(*) FILTER ({STAGE_REGRESSED}) AS stage_regressions,
       count(*) FILTER ({CHARGES_CHANGED}) AS charge_changes"""

ORDER_AUDIT_SUMMARY = f"""
SELECT date_trunc('month', n.changed_at)::DATE AS month_start, o.bt_id, {_RULE_COUNTS},
       sum(if({CHARGES_CHANGED}, n.total_charges::DECIMAL(20, 4) - o.total_charges, 0)) AS net_change
FROM {UPDATES} GROUP BY ALL
"""

STREAM_ORDER_DAILY_COUNTS = f"""
SELECT n.changed_at::DATE AS change_date, n.source_system, {_RULE_COUNTS} FROM {UPDATES} GROUP BY ALL
"""

MERGED_ORDER_ACCOUNT_GROUPS = f"""
WITH RECURSIVE merges AS (
    SELECT o.bt_id AS a, n.bt_id AS b FROM {UPDATES} WHERE {STAGE_REGRESSED} AND o.bt_id <> n.bt_id
), links AS (
    SELECT a, b FROM merges UNION SELECT b, a FROM merges
), reach(bt_id, other) AS (
    SELECT a, a FROM links UNION SELECT bt_id, b FROM reach JOIN links ON a = other
)
SELECT bt_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY bt_id
"""
