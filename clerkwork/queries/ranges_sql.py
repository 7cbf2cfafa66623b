"""DuckDB SQL equivalents of the queries in ``queries.ranges``."""


def _runs(relation: str) -> str:
    """Build a subquery of consecutive-day ranges from a relation of distinct ``(k, day)`` rows.

    Each range start (a day with no predecessor) is paired with the first range end on or after it.
    """
    return f"""(
    SELECT s.k, s.day AS range_start, min(e.day) AS range_end, (min(e.day) - s.day + 1)::INT AS days
    FROM (SELECT k, day FROM {relation} EXCEPT SELECT k, day + 1 FROM {relation}) s
    JOIN (SELECT k, day FROM {relation} EXCEPT SELECT k, day - 1 FROM {relation}) e
      ON s.k IS NOT DISTINCT FROM e.k AND e.day >= s.day
    GROUP BY s.k, s.day
)"""


_ACCOUNT_DAYS_CTE = "active AS (SELECT DISTINCT bt_id AS k, changed_at::DATE AS day FROM order_images WHERE k NOTNULL)"

_LOADED_DAYS_CTE = """loaded AS (
    SELECT dataset_id AS k, file_date AS day, min(event_ts) AS first_loaded
    FROM ingest_ledger
    WHERE process = 'file_pull' AND entity = 'job' AND event = 'completed'
      AND dataset_id IS NOT NULL AND file_date IS NOT NULL
    GROUP BY ALL
)"""

DATE_RANGES = f"""
WITH quoted AS (SELECT DISTINCT 0 AS k, trade_date AS day FROM symbol_quotes WHERE trade_date IS NOT NULL)
SELECT range_start, range_end FROM {_runs("quoted")}
"""

USER_ACTIVITY_RANGES = f"""
WITH active AS (SELECT DISTINCT user_id AS k, ts::DATE AS day FROM events WHERE ts IS NOT NULL)
SELECT k AS user_id, range_start, range_end, days FROM {_runs("active")}
"""

DATE_NEIGHBOURS = f"""
WITH {_ACCOUNT_DAYS_CTE}
SELECT k AS bt_id, day AS active_date, lag(day) OVER w AS prev_date, lead(day) OVER w AS next_date,
       (day - prev_date)::INT AS gap_days, prev_date IS NULL OR gap_days > 1 AS starts_range
FROM active WINDOW w AS (PARTITION BY k ORDER BY day)
"""

DATE_RANGES_CLOSED = f"""
WITH {_ACCOUNT_DAYS_CTE}
SELECT k AS bt_id, range_start, range_end FROM {_runs("active")} r
WHERE EXISTS (SELECT 1 FROM active a WHERE a.k = r.k AND a.day > r.range_end)
"""

DATE_CHAIN_WALK = f"""
WITH RECURSIVE {_LOADED_DAYS_CTE}, walk(k, day, start, depth) AS (
    SELECT k, day, day, 0 FROM (SELECT k, day FROM loaded EXCEPT SELECT k, day + 1 FROM loaded)
    UNION ALL
    SELECT l.k, l.day, w.start, w.depth + 1 FROM walk w JOIN loaded l ON l.k = w.k AND l.day = w.day + 1
)
SELECT k AS dataset_id, day AS reached_date, start AS range_start, depth FROM walk
"""

DATASET_MISSING_RANGES = f"""
WITH {_LOADED_DAYS_CTE}, missing AS (
    SELECT k, unnest(generate_series(min(day), DATE '2024-03-14', INTERVAL 1 DAY))::DATE AS day
    FROM loaded GROUP BY k
    EXCEPT SELECT k, day FROM loaded
)
SELECT k AS dataset_id, range_start AS gap_start, range_end AS gap_end, days,
       range_end = DATE '2024-03-14' AS still_open
FROM {_runs("missing")}
"""

DATE_RANGES_INCREMENTAL_MERGE = f"""
WITH {_LOADED_DAYS_CTE}, earlier AS (SELECT * FROM loaded WHERE first_loaded < TIMESTAMP '2024-02-01')
SELECT r.k AS dataset_id, r.range_start, r.range_end, count(stored.k) AS stored_ranges
FROM {_runs("loaded")} r
LEFT JOIN {_runs("earlier")} stored ON stored.k = r.k AND stored.range_start BETWEEN r.range_start AND r.range_end
GROUP BY ALL
"""

STREAM_DATE_RANGES = f"""
WITH {_LOADED_DAYS_CTE}
SELECT k AS dataset_id, range_start, range_end, days FROM {_runs("loaded")}
"""
