"""DuckDB SQL equivalents of ``queries.ingest``. Approximate quantiles and generated job IDs have no exact equivalent."""

from clerkwork.queries.orders_sql import ORDER_STAGE_ALERTS


def _day(expr: str) -> str:
    return f"if({expr} LIKE '0000%', NULL, try_strptime({expr}, '%Y%m%d')::DATE)"


SOURCE_FILES_CTE = f"""offered AS (
    SELECT DISTINCT *, split_part(file_name, '.', 1) AS stem,
           {_day("regexp_extract(file_name, '[0-9]{8}')")} AS file_date,
           instr(file_name, '.') > 1 AND instr(file_name, '/') = 0 AS well_named
    FROM source_files
), loads AS (
    SELECT file_name, file_date, split_part(file_name, '.', 1) AS stem
    FROM ingest_ledger WHERE process = 'file_pull' AND entity = 'job' AND event = 'completed'
)"""

STAGED_CTES = f"""{SOURCE_FILES_CTE}, staged AS (
    SELECT * FROM offered WHERE source_year = 2024 AND source_month BETWEEN 1 AND 3 AND well_named
)"""

_OUTCOME_CTES = f"""{STAGED_CTES}, new_stems AS (
    SELECT stem FROM staged WHERE file_date >= DATE '2024-01-15'
    EXCEPT SELECT stem FROM loads WHERE file_date >= DATE '2024-01-15'
), outcomes AS (
    SELECT file_name, stem, file_date,
           CASE WHEN file_date IS NULL THEN 'bad_name' WHEN content IS NULL THEN 'failed' ELSE 'landed' END
               AS outcome,
           if(outcome = 'landed', octet_length(content), NULL) AS size_bytes
    FROM staged WHERE file_date IS NULL OR stem IN (SELECT stem FROM new_stems)
)"""

INCREMENTAL_FILE_INGEST = f"WITH {_OUTCOME_CTES} SELECT * FROM outcomes"


def _cumulative_pull_sql(run_date: str, previous_pulls: str) -> str:
    """Build SQL that unions the ``previous_pulls`` relation with the results of the pull on ``run_date``."""
    run_date_sql = f"DATE '{run_date}'"
    cutoff_sql = f"DATE '{run_date}' - 60"
    return f"""
    WITH staged AS (
        SELECT * FROM offered WHERE well_named AND published_at < {run_date_sql} AND source_month BETWEEN 1 AND 12
          AND source_year::BIGINT * 100 + source_month BETWEEN strftime({cutoff_sql}, '%Y%m')::INT
                                                           AND strftime({run_date_sql}, '%Y%m')::INT
    ), landed AS (
        SELECT file_name, file_date, split_part(file_name, '.', 1) FROM {previous_pulls} WHERE outcome = 'landed'
    ), new_stems AS (
        SELECT stem FROM staged WHERE file_date >= {cutoff_sql}
        EXCEPT SELECT stem FROM (FROM loads UNION ALL FROM landed) WHERE file_date >= {cutoff_sql}
    )
    SELECT {run_date_sql} AS run_date, file_name, file_date,
           CASE WHEN file_date IS NULL THEN 'bad_name'
                WHEN stem NOT IN (FROM new_stems) OR file_name IN (SELECT file_name FROM landed) THEN 'discarded'
                WHEN content IS NULL THEN 'failed' ELSE 'landed' END AS outcome,
           octet_length(content) AS length
    FROM staged UNION ALL BY NAME FROM {previous_pulls}"""


INGEST_STAGING_ROTATION = f"""
WITH {SOURCE_FILES_CTE},
no_pull AS (SELECT file_name, file_date, '' AS outcome FROM offered WHERE false),
one_pull AS MATERIALIZED ({_cumulative_pull_sql("2024-03-08", "no_pull")}),
two_pulls AS MATERIALIZED ({_cumulative_pull_sql("2024-03-15", "one_pull")})
SELECT run_date, file_name, file_date, outcome, if(outcome = 'landed', length, NULL) AS size_bytes
FROM ({_cumulative_pull_sql("2024-04-05", "two_pulls")})
"""

# Ledger events for one run. Job IDs are omitted because their values are arbitrary.
LEDGER_EVENTS_WITHOUT_IDS = f"""
WITH {_OUTCOME_CTES}, scripts(outcome, steps) AS (VALUES
    ('landed', ['job opened', 'phase opened', 'file created', 'file completed', 'phase completed', 'log INFO',
                'job completed']),
    ('failed', ['job opened', 'phase opened', 'file error', 'phase error', 'job error', 'log ERROR'])
)
SELECT file_name, list_position(steps, step) AS seq, 'file_pull' AS process, file_date,
       split_part(step, ' ', 1) AS entity, split_part(step, ' ', 2) AS event,
       if(entity = 'phase', 'RETRIEVE_TO_LOCAL', NULL) AS phase_name
FROM outcomes JOIN (SELECT *, unnest(steps) AS step FROM scripts) USING (outcome)
"""

INGEST_RUN_NOTICE = f"""
WITH {_OUTCOME_CTES}
SELECT (SELECT count(*) FROM staged) AS staged_files, (SELECT count(*) FROM new_stems) AS new_stems,
       count(*) FILTER (outcome = 'bad_name') AS bad_names, count(*) FILTER (outcome = 'landed') AS landed,
       count(*) FILTER (outcome = 'failed') AS failed,
       if(landed = 0 AND failed = 0, 'No new file to process.', NULL) AS notice
FROM outcomes
"""

ALERT_OUTBOX = f"""
WITH {_OUTCOME_CTES}, summary AS ({INGEST_RUN_NOTICE}), alerts(kind, subject, message) AS (
    SELECT 'stage', subject, message FROM ({ORDER_STAGE_ALERTS})
    UNION ALL
    SELECT 'error', 'File ingest: error', outcome || ': ' || file_name FROM outcomes WHERE outcome <> 'landed'
    UNION ALL
    SELECT 'empty', 'File ingest: nothing new', notice FROM summary WHERE notice IS NOT NULL
    UNION ALL
    SELECT 'summary', 'File ingest: summary', landed || ' landed, ' || (failed + bad_names) || ' not landed'
    FROM summary
)
SELECT *, TIMESTAMP '2024-03-15 06:00:00' AS created_at FROM alerts
"""

SOURCE_MONTH_PULL = f"""
WITH {SOURCE_FILES_CTE}, months(months_back, first_day) AS (
    VALUES (0, DATE '2024-03-01'), (1, DATE '2024-02-01'), (2, DATE '2024-01-01')
)
SELECT first_day, last_day(first_day) AS last_day, months_back, strftime(first_day, '%Y') AS file_year,
       strftime(first_day, '%m') AS file_month, monthname(first_day) AS month_name, count(file_name) AS files,
       count(file_name) - count(content) AS failed_files,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
FROM months LEFT JOIN offered ON source_year = year(first_day) AND source_month = month(first_day)
GROUP BY first_day, months_back
"""

SOURCE_PERIOD_CHECK = """
SELECT source_year, source_month,
       CASE WHEN (source_year IS NOT NULL AND source_month BETWEEN 1 AND 12) IS NOT TRUE THEN 'malformed'
            WHEN source_year > 2024 THEN 'future_year'
            WHEN source_year = 2024 AND source_month > 3 THEN 'future_month'
            ELSE 'valid' END AS verdict,
       CASE verdict WHEN 'future_year' THEN 'INVALID YEAR, MUST BE 2024 OR BEFORE'
                    WHEN 'future_month' THEN 'INVALID MONTH, MUST BE 3 OR BEFORE' END AS message,
       count(DISTINCT file_name) AS files
FROM source_files GROUP BY source_year, source_month
"""

FILE_NAME_ATTRIBUTES = f"""
WITH names AS (SELECT DISTINCT file_name FROM source_files),
split AS (
    SELECT file_name, unnest(regexp_extract(
        file_name, '^(([a-z]+)_([a-z]+)_([a-z]+)_)([0-9]{{8}})',
        ['prefix', 'source', 'market_desc', 'tablename', 'digits']))
    FROM names
), regular AS (SELECT *, {_day("digits")} AS source_file_date FROM split WHERE source_file_date IS NOT NULL),
known AS (SELECT DISTINCT file_name, dataset_id FROM ingest_ledger)
SELECT file_name, prefix IS NOT NULL AS parsed, source, market_desc, tablename, source_file_date,
       (SELECT min(dataset_id) FROM known WHERE starts_with(known.file_name, prefix)) AS dataset_id
FROM names LEFT JOIN regular USING (file_name)
"""

INGEST_MISSED_FILES = f"""
WITH {SOURCE_FILES_CTE}
SELECT file_name, file_date,
       CASE WHEN file_date IS NULL OR NOT well_named THEN 'bad_name'
            WHEN stem IN (SELECT stem FROM loads) THEN 'stem_taken'
            WHEN file_date < DATE '2024-01-15' THEN 'too_old'
            ELSE 'waiting' END AS reason,
       (SELECT count(DISTINCT job_id) FROM ingest_ledger l
        WHERE l.file_name = o.file_name AND process = 'file_pull' AND entity = 'job' AND event = 'error')
           AS failed_attempts
FROM offered o ANTI JOIN loads USING (file_name)
"""

INGEST_RUN_HISTORY = """
SELECT run_id, process, count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) FILTER (entity = 'job' AND event = 'completed') AS succeeded,
       count(DISTINCT job_id) FILTER (entity = 'job' AND event IN ('completed', 'error')) - succeeded AS failed,
       jobs - succeeded - failed AS unfinished,
       strftime(min(event_ts), '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(max(event_ts), '%Y-%m-%d %H:%M:%S') AS end_time,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000 AS duration_ms
FROM ingest_ledger GROUP BY run_id, process
"""

INGEST_INTERRUPTED_RECOVERY = """
WITH closings AS (SELECT * FROM ingest_ledger WHERE entity = 'job' AND event IN ('completed', 'error'))
SELECT job_id, process, file_name, seq AS last_seq, entity AS last_entity, event AS last_event,
       file_name IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM closings c
           WHERE c.event = 'completed' AND c.process = l.process AND c.file_name = l.file_name) AS needs_retry
FROM ingest_ledger l ANTI JOIN closings USING (job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq DESC) = 1
"""

STREAM_FILE_INGEST = f"""
WITH {SOURCE_FILES_CTE}
SELECT file_name, file_date,
       CASE WHEN file_date IS NULL OR NOT well_named THEN 'bad_name'
            WHEN published_at::DATE - file_date > 60 THEN 'too_old'
            WHEN content IS NULL THEN 'failed'
            ELSE 'landed' END AS outcome,
       if(outcome = 'landed', octet_length(content), NULL) AS size_bytes
FROM offered
"""

STREAM_INGEST_JOB_STATUS = """
SELECT job_id, first(process ORDER BY seq) AS process, first(file_name ORDER BY seq) AS file_name,
       coalesce(min(event) FILTER (entity = 'job' AND event IN ('completed', 'error')), 'open') AS status,
       count(DISTINCT seq) AS event_count, min(event_ts) AS started_at, max(event_ts) AS last_event_at
FROM ingest_ledger GROUP BY job_id
"""
