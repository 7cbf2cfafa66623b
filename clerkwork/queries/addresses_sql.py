"""DuckDB SQL equivalents of the queries in ``queries.addresses``."""

_HAS_COMPLETE_ADDRESS = " AND ".join(
    f"trim({field}, ' ') <> ''"
    for field in ("new_add1", "new_city", "new_state", "new_zip")
)
_HAS_ELIGIBLE_TITLE = (
    "NOT regexp_matches(upper(title), '^(SWETS *$|EXHIBIT|DISTRIBUTOR)')"
)
_RUN_TS = "TIMESTAMP '2024-03-15 06:00:00'"


def _normalize_code(expr: str) -> str:
    return f"upper(rtrim({expr}, ' '))"


def _run(
    feed_table: str = "address_moves",
    address_table: str = "member_addresses",
    export_date: str = "DATE '2024-01-15'",
) -> str:
    """Build the CTEs ``eligible`` (feed rows), ``versions`` (per address and export) and ``moved``."""
    return f"""eligible AS (
    SELECT f.*, a.*, m.company
    FROM {feed_table} f
    JOIN {address_table} a ON a.id = f.clientid AND a.address_num = f.addressid
    JOIN members m ON m.id = f.clientid
    JOIN member_attrs t ON t.id = f.clientid
    WHERE status = 0 AND {_HAS_COMPLETE_ADDRESS} AND {_HAS_ELIGIBLE_TITLE} AND bookstore = 0 AND m.id <> '22218'
      AND coalesce(a.last_updated < {export_date}, true)
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY id, address_num, exported) AS versions
    FROM (SELECT * EXCLUDE (received_at), {export_date} AS exported, count(*) AS copies FROM eligible GROUP BY ALL)
), moved AS (
    SELECT *, if(trim(new_zip4, ' ') <> '', rtrim(new_zip, ' ') || '-' || new_zip4, new_zip) AS next_zip,
           concat_ws(chr(13), new_add1, if(trim(new_add2, ' ') <> '', new_add2, NULL), rtrim(new_city, ' '))
               || ', ' || new_state || ' ' || next_zip AS next_label
    FROM versions WHERE versions = 1
)"""


def _updated_addresses_sql(run_ts: str, moves_table: str = "moved") -> str:
    return f"""
SELECT * FROM member_addresses ANTI JOIN {moves_table} USING (id, address_num)
UNION ALL
SELECT id, address_num, purpose, new_add1, coalesce(new_add2, ''), new_city, new_state, next_zip, country,
       next_label, '', {run_ts}
FROM {moves_table}
"""


_MEMBER_UPDATE_CTES = f"""{_run()}, main AS (
    SELECT *, CASE WHEN {_normalize_code("new_state")} IN (
                  SELECT {_normalize_code("product_minor")} FROM products WHERE {_normalize_code("product_major")} = 'CHAPT'
              ) THEN new_state ELSE '' END AS next_chapter
    FROM moved WHERE {_normalize_code("purpose")} = 'MAIN'
    QUALIFY address_num = max(address_num) OVER (PARTITION BY id)
), leavers AS (
    SELECT id FROM moved WHERE {_normalize_code("purpose")} = 'MAIN' AND {_normalize_code("ncoa_mtype")} = 'I'
    INTERSECT SELECT id FROM members WHERE company_record = 0
    EXCEPT SELECT id FROM member_addresses WHERE {_normalize_code("purpose")} = 'OFFICE'
)"""

ADDRESS_CHANGE_RUN = f"WITH {_run()} {_updated_addresses_sql(_RUN_TS)}"

_SECOND_RUN_CTES = _run("second_feed", "second_addresses", "DATE '2024-02-15'")

ADDRESS_CHANGE_SUCCESSIVE_RUNS = f"""
WITH first_feed AS (SELECT * FROM address_moves WHERE received_at < TIMESTAMP '2024-02-01'),
{_run("first_feed")},
second_addresses AS ({_updated_addresses_sql("TIMESTAMP '2024-02-01 06:00:00'")}),
second_feed AS (
    SELECT * FROM first_feed ANTI JOIN moved USING (clientid, addressid)
    UNION ALL SELECT * FROM address_moves WHERE received_at >= TIMESTAMP '2024-02-01'
), both_runs AS (
    SELECT TIMESTAMP '2024-02-01 06:00:00' AS date_time, * FROM moved
    UNION ALL (WITH {_SECOND_RUN_CTES} SELECT {_RUN_TS}, * FROM moved)
)
SELECT id, address_num, date_time, address_1, address_2, city, state_province, zip, full_address FROM both_runs
"""

ADDRESS_CHANGE_MEMBERS = f"""
WITH {_MEMBER_UPDATE_CTES}
SELECT * FROM members ANTI JOIN main USING (id)
UNION ALL
SELECT m.id, title, if(l.id IS NULL, m.company, ''), if(l.id IS NULL, company_sort, ''), company_record,
       next_label, new_city, new_state, next_zip, next_chapter, {_RUN_TS}, 'NCOA'
FROM members m JOIN main ON main.id = m.id LEFT JOIN leavers l ON l.id = m.id
"""

ADDRESS_CHANGE_FEED_STATUS = f"""
WITH {_run()}
SELECT * FROM address_moves ANTI JOIN moved USING (clientid, addressid)
UNION ALL
SELECT * REPLACE (1 AS status) FROM address_moves SEMI JOIN moved USING (clientid, addressid)
"""

ADDRESS_CHANGE_ARCHIVE = f"""
WITH {_run()}
SELECT id, address_num, address_1, address_2, city, state_province, zip, country, full_address,
       'Change of Address' AS postal_changes, '' AS status_changes, '' AS requests, '' AS data_issues,
       '' AS source, {_RUN_TS} AS date_time, 'NCOA' AS entered_by
FROM moved
"""

ADDRESS_CHANGE_LOG = f"""
WITH {_MEMBER_UPDATE_CTES}, entries(sub_type, id, log_text) AS (
    SELECT 'Change', id, purpose || ', ' || full_address || ' -> ' || next_label FROM moved
    UNION ALL SELECT 'Delete', id, 'Nixie, ' || purpose || ', ' || full_address FROM moved
    UNION ALL SELECT 'Change', id, 'Name.Company: ' || company || ' -> '
              FROM leavers JOIN members USING (id) WHERE trim(company, ' ') <> ''
)
SELECT {_RUN_TS} AS date_time, 'Change' AS log_type, sub_type, 'NCOA' AS user_id, id, log_text FROM entries
"""

ADDRESS_CHANGE_REJECTS = f"""
WITH {_run()}
SELECT id, addressid, sum(copies)::BIGINT AS eligible_rows, versions, 'conflict' AS reject_reason
FROM versions WHERE versions > 1 GROUP BY ALL
"""

ADDRESS_MOVE_CANDIDATES = f"""
WITH {_run()}
SELECT dense_rank() OVER (ORDER BY clientid, addressid) AS move_order, clientid, addressid, ncoa_mtype, company
FROM eligible
"""

ADDRESS_FEED_LABELS = """
WITH marked AS (
    SELECT *, coalesce(trim(new_zip, ' '), '') <> '' AS has_zip, coalesce(trim(new_zip4, ' '), '') <> '' AS has_zip4
    FROM address_moves
)
SELECT clientid, addressid,
       if(has_zip4, if(has_zip, rtrim(new_zip, ' ') || '-' || new_zip4, ''), new_zip) AS zip,
       concat(if(trim(new_add1, ' ') <> '', new_add1, ''),
              if(trim(new_add2, ' ') <> '', chr(13) || new_add2, ''),
              chr(13) || nullif(rtrim(new_city, ' '), ''),
              if(trim(new_state, ' ') <> '', ', ' || new_state, ''),
              if(has_zip OR NOT has_zip4, ' ', '')) || zip AS full_address
FROM marked
"""

ADDRESS_FEED_SKIP_REASONS = f"""
SELECT received_at::DATE AS delivery_date,
       CASE WHEN status IS DISTINCT FROM 0 THEN 'not_pending'
            WHEN ({_HAS_COMPLETE_ADDRESS}) IS NOT TRUE THEN 'incomplete'
            WHEN m.id IS NULL THEN 'no_member'
            WHEN a.id IS NULL THEN 'no_address'
            WHEN clientid = '22218' THEN 'excluded_id'
            WHEN ({_HAS_ELIGIBLE_TITLE}) IS NOT TRUE THEN 'title'
            WHEN bookstore IS DISTINCT FROM 0 THEN 'bookstore'
            WHEN a.last_updated >= TIMESTAMP '2024-01-15' THEN 'updated_since'
            ELSE 'eligible' END AS reason,
       count(*) AS feed_rows
FROM address_moves f
LEFT JOIN members m ON m.id = f.clientid
LEFT JOIN member_attrs t ON t.id = f.clientid
LEFT JOIN member_addresses a ON a.id = f.clientid AND a.address_num = f.addressid
GROUP BY ALL
"""

ADDRESS_CLEARED_COMPANIES = f"""
WITH {_MEMBER_UPDATE_CTES}
SELECT id, company FROM leavers JOIN members USING (id) WHERE trim(company, ' ') <> ''
"""

CHAPTER_MIGRATION = f"""
WITH {_MEMBER_UPDATE_CTES}
SELECT coalesce({_normalize_code("chapter")}, '') AS old_chapter, {_normalize_code("next_chapter")} AS new_chapter, count(*) AS members
FROM main JOIN members USING (id) GROUP BY ALL
"""

OPEN_ORDERS_TO_OLD_ADDRESS = f"""
WITH {_run()}, latest AS (
    SELECT * FROM order_images WHERE image = 'inserted'
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, statement_id DESC) = 1
)
SELECT order_number, st_id, stage, address_num, next_label AS new_full_address
FROM latest o JOIN moved a
  ON a.id = o.st_id AND {_normalize_code("a.address_1")} = {_normalize_code("o.address_1")} AND {_normalize_code("a.zip")} = {_normalize_code("o.zip")}
WHERE {_normalize_code("stage")} IN ('QUOTE', 'PENDING', 'SHIPPAPER', 'BACKORDER')
QUALIFY address_num = max(address_num) OVER (PARTITION BY order_number)
"""

_DIFFERING_FIELDS = ", ".join(
    f"if(rtrim(coalesce(m.{field}, ''), ' ') <> rtrim(coalesce(a.{field}, ''), ' '), '{field}', NULL)"
    for field in ("full_address", "city", "state_province", "zip")
)

MEMBER_ADDRESS_DRIFT = f"""
WITH main AS (
    SELECT * FROM member_addresses WHERE {_normalize_code("purpose")} = 'MAIN'
    QUALIFY address_num = max(address_num) OVER (PARTITION BY id)
)
SELECT m.id, address_num, if(a.id IS NULL, 'no_main', concat_ws(',', {_DIFFERING_FIELDS})) AS problem
FROM members m LEFT JOIN main a ON a.id = m.id WHERE problem <> ''
"""

SHARED_ADDRESS_GROUPS = f"""
WITH RECURSIVE places AS (
    SELECT id, {_normalize_code("address_1")} AS line1, coalesce({_normalize_code("address_2")}, '') AS line2,
           {_normalize_code("left(zip, 5)")} AS zip5
    FROM member_addresses WHERE line1 <> '' AND zip5 <> ''
), spokes AS (
    SELECT id AS a, min(id) OVER (PARTITION BY line1, line2, zip5) AS b FROM places
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), labels(id, group_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM member_addresses
    UNION ALL
    SELECT l.b, min(changed.group_id)
    FROM labels changed JOIN links l ON l.a = changed.id JOIN recurring.labels held ON held.id = l.b
    WHERE changed.group_id < held.group_id GROUP BY l.b
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
"""

STREAM_ADDRESS_MOVE_INTAKE = f"""
WITH {_run()}
SELECT e.clientid, e.addressid, if(moved.id IS NULL, 'conflict', 'ready') AS state, count(*) AS eligible_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM eligible e LEFT JOIN moved ON moved.id = e.id AND moved.address_num = e.address_num
GROUP BY ALL
"""

STREAM_ADDRESS_CHANGES = f"""
WITH {_run()},
arrivals AS (SELECT id, address_num, min(received_at) AS first_received FROM eligible GROUP BY ALL),
dated AS (SELECT * FROM moved JOIN arrivals USING (id, address_num))
{_updated_addresses_sql("first_received", "dated")}
"""
