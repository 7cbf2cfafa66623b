"""DuckDB SQL equivalents of ``queries.workbooks``, limited to queries that do not read workbook contents."""

WORKBOOK_OUTPUT_COLLISIONS = """
WITH named AS (
    SELECT *, 'output/' || replace(split_part(object_key, '/', -1), '.xlsx', '.csv') AS output_key
    FROM stored_objects
)
SELECT bucket, object_key, output_key, count(*) OVER same_output AS group_size,
       row_number() OVER (same_output ORDER BY stored_at DESC, object_key DESC) = 1 AS survives
FROM named WINDOW same_output AS (PARTITION BY bucket, output_key)
QUALIFY group_size > 1
"""
