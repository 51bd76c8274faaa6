"""Plain SQL statements of what some reports return, for checking them.

Each constant is a DuckDB query over the input tables registered as views
under their own names (event_lines, backfill_lines, alert_cells,
metric_runs). Only reports that plain SQL states exactly
have one; reports that decode JSON lines do not, because SQL engines differ
on repeated keys and trailing text. Timestamps are returned as UTC wall-clock
values without a zone.
"""

# Backfill lines in force: the latest load per (file, target hour), one row per line number.
_EFFECTIVE_BACKFILL = """
effective_backfill AS (
    SELECT DISTINCT ON (b.load_id, b.line_no) b.*
    FROM backfill_lines b
    JOIN (SELECT file_name, target_hour, max(load_id) AS load_id
          FROM backfill_lines GROUP BY file_name, target_hour) latest
      USING (file_name, target_hour, load_id)
)"""

_STORE_ROWS = """
store AS (
    SELECT row_key,
           arg_max(value, write_time) FILTER (WHERE qualifier = 'm:product_id') AS product_id,
           TRY_CAST(arg_max(value, write_time) FILTER (WHERE qualifier = 'm:count') AS BIGINT) AS count,
           CAST(TRY_CAST(arg_max(value, write_time) FILTER (WHERE qualifier = 'm:window_start')
                AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
           CAST(TRY_CAST(arg_max(value, write_time) FILTER (WHERE qualifier = 'm:window_end')
                AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_end
    FROM alert_cells
    GROUP BY row_key
)"""

STORED_ALERTS_SQL = f"WITH {_STORE_ROWS} SELECT * FROM store"

FIRST_STORED_ALERTS_SQL = f"WITH {_STORE_ROWS} SELECT * FROM store ORDER BY row_key LIMIT 10"

PARTIAL_ALERTS_SQL = """
WITH cells AS (
    SELECT row_key,
           max(CASE WHEN qualifier = 'm:product_id' THEN 1 ELSE 0 END) AS has_product_id,
           max(CASE WHEN qualifier = 'm:count' THEN 1 ELSE 0 END) AS has_count,
           max(CASE WHEN qualifier = 'm:window_start' THEN 1 ELSE 0 END) AS has_window_start,
           max(CASE WHEN qualifier = 'm:window_end' THEN 1 ELSE 0 END) AS has_window_end
    FROM alert_cells GROUP BY row_key
)
SELECT row_key,
       CAST(has_product_id + has_count + has_window_start + has_window_end AS INTEGER) AS cells,
       concat_ws(',',
                 CASE WHEN has_product_id = 0 THEN 'product_id' END,
                 CASE WHEN has_count = 0 THEN 'count' END,
                 CASE WHEN has_window_start = 0 THEN 'window_start' END,
                 CASE WHEN has_window_end = 0 THEN 'window_end' END) AS missing
FROM cells
WHERE has_product_id + has_count + has_window_start + has_window_end < 4
"""

RUN_DATES_SQL = """
SELECT run_id, run_date, run_date IS NOT NULL AS valid
FROM (
    SELECT run_id,
           CASE WHEN date_arg IS NULL
                THEN CAST(requested_at AT TIME ZONE 'UTC' AS DATE) - 1
                WHEN regexp_full_match(date_arg, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(date_arg AS DATE)
           END AS run_date
    FROM metric_runs
)
"""






ARCHIVE_INVENTORY_SQL = """
SELECT regexp_extract(file_path, 'raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 1) AS year,
       regexp_extract(file_path, 'raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 2) AS month,
       regexp_extract(file_path, 'raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 3) AS day,
       regexp_extract(file_path, 'raw/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/', 4) AS hour,
       count(DISTINCT file_path) AS files,
       count(*) AS lines,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
FROM event_lines
WHERE regexp_matches(file_path, 'raw/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/')
GROUP BY ALL
"""

ARCHIVED_LINES_SQL = """
SELECT line_id,
       strftime(arrival_time AT TIME ZONE 'UTC', '%Y') AS year,
       strftime(arrival_time AT TIME ZONE 'UTC', '%m') AS month,
       strftime(arrival_time AT TIME ZONE 'UTC', '%d') AS day,
       strftime(arrival_time AT TIME ZONE 'UTC', '%H') AS hour,
       line
FROM event_lines
"""

BACKFILLED_LINES_SQL = f"""
WITH {_EFFECTIVE_BACKFILL}
SELECT file_name,
       strftime(target_hour AT TIME ZONE 'UTC', '%Y') AS year,
       strftime(target_hour AT TIME ZONE 'UTC', '%m') AS month,
       strftime(target_hour AT TIME ZONE 'UTC', '%d') AS day,
       strftime(target_hour AT TIME ZONE 'UTC', '%H') AS hour,
       line_no, line
FROM effective_backfill
"""

RAW_DAY_SQL = f"""
WITH {_EFFECTIVE_BACKFILL}
SELECT CAST(hour(arrival_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, line
FROM event_lines WHERE CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) = DATE '{{day}}'
UNION ALL
SELECT CAST(hour(target_hour AT TIME ZONE 'UTC') AS INTEGER) AS hour, line
FROM effective_backfill WHERE CAST(target_hour AT TIME ZONE 'UTC' AS DATE) = DATE '{{day}}'
"""

LINES_SINCE_SQL = """
SELECT line_id, line FROM event_lines
WHERE arrival_time >= CAST('{start}' AS TIMESTAMPTZ)
"""

ALL_LINES_SQL = "SELECT line_id, line FROM event_lines"

ALERT_WRITE_DELAY_SQL = """
SELECT row_key,
       CAST(make_timestamp(CAST(regexp_extract(row_key, '-([0-9]+)$', 1) AS BIGINT) * 1000) AS TIMESTAMP) AS window_end,
       CAST(min(write_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_write,
       CAST(max(write_time) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_write,
       CAST(floor(epoch_us(min(write_time)) / 1000) AS BIGINT)
           - CAST(regexp_extract(row_key, '-([0-9]+)$', 1) AS BIGINT) AS delay_ms
FROM alert_cells
GROUP BY row_key
"""
