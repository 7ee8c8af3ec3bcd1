"""DuckDB reference SQL for the queries in ``feeds``."""

from meterbook.plans.common_sql import MONTHLY_COSTS, build_monthly_costs_sql

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_RECORD_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 4)
_CSV_FIELD_EXPRS = ", ".join(
    f"regexp_extract(raw_line, '^{_CSV_RECORD_PATTERN}$', {group})"
    for group in range(1, 5)
)

STORAGE_CSV_INGEST = f"""
WITH split AS (
    SELECT line_id, account,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN [{_CSV_FIELD_EXPRS}]] AS field
    FROM export_lines WHERE feed = 'storage')
SELECT line_id, account,
       coalesce(regexp_full_match(field[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND try_cast(field[1] AS DATE) >= DATE '0001-01-01' AND field[2] <> ''
                AND regexp_full_match(field[3], '[0-9]{{0,18}}')
                AND regexp_full_match(field[4], '[0-9]{{0,18}}'), false) AS accepted,
       CASE WHEN accepted THEN try_cast(field[1] AS DATE) END AS usage_date,
       CASE WHEN accepted THEN field[2] END AS database_name,
       CASE WHEN accepted THEN try_cast(field[3] AS BIGINT) END AS average_database_bytes,
       CASE WHEN accepted THEN try_cast(field[4] AS BIGINT) END AS average_failsafe_bytes
FROM split
"""

METERING_JSON_INGEST = r"""
WITH objects AS (
    SELECT line_id, account, CASE WHEN json_valid(raw_line) THEN raw_line END AS document
    FROM export_lines WHERE feed = 'metering'),
members AS (
    SELECT *, document ->> 'start_time' AS started, document ->> 'warehouse_name' AS warehouse,
           document ->> 'credits_used' AS credits
    FROM objects)
SELECT line_id, account,
       coalesce(strftime(try_cast(started AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = started
                AND length(started) = 19 AND started NOT LIKE '0000%'
                AND json_type(document, '$.warehouse_name') = 'VARCHAR' AND warehouse <> ''
                AND (credits IS NULL OR (json_type(document, '$.credits_used') = 'VARCHAR'
                     AND regexp_full_match(credits, '[0-9]{1,29}(\.[0-9]{1,9})?'))),
                false) AS accepted,
       CASE WHEN accepted THEN try_cast(started AS TIMESTAMP) END AS start_time,
       CASE WHEN accepted THEN warehouse END AS warehouse_name,
       CASE WHEN accepted THEN try_cast(credits AS DECIMAL(38,9)) END AS credits_used
FROM members
"""


def _build_restated_storage_sql(export_filter: str = "true") -> str:
    return f"""
WITH winners AS (
    SELECT account, usage_date, database_name, average_database_bytes, average_failsafe_bytes,
           exported_at AS loaded_at
    FROM ({STORAGE_CSV_INGEST}) JOIN export_lines USING (line_id, account)
    WHERE accepted AND {export_filter}
    QUALIFY row_number() OVER (PARTITION BY account, usage_date, database_name
                               ORDER BY exported_at DESC, line_id DESC) = 1)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM storage_usage ANTI JOIN winners USING (account, usage_date, database_name)
"""


def _build_rebilling_sql(export_filter: str = "true") -> str:
    columns = "account, start_time, warehouse_name, credits_used"
    metering = f"""(
SELECT {columns} FROM warehouse_metering
UNION ALL
SELECT {columns} FROM ({METERING_JSON_INGEST}) JOIN export_lines USING (line_id, account)
WHERE accepted AND {export_filter})"""
    return build_monthly_costs_sql(
        f"({_build_restated_storage_sql(export_filter)})", metering
    )


STORAGE_RESTATEMENT_UPSERT = _build_restated_storage_sql()

EXPORT_REBILLING = f"""
SELECT corrected.*, original.cost AS original_cost, interim.cost AS interim_cost
FROM ({_build_rebilling_sql()}) corrected
LEFT JOIN ({MONTHLY_COSTS}) original USING (month_start, account, database_name)
LEFT JOIN ({_build_rebilling_sql("exported_at >= TIMESTAMP '2024-02-13'")}) interim
    USING (month_start, account, database_name)
"""

DAILY_CREDITS_INCREMENTAL_MERGE = """
SELECT account, warehouse_name, start_time::DATE AS usage_date, count(*) AS intervals,
       coalesce(sum(credits_used), 0) AS credits,
       CASE WHEN max(loaded_at) < TIMESTAMP '2024-01-20' THEN 'kept'
            WHEN min(loaded_at) >= TIMESTAMP '2024-01-20' THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM warehouse_metering GROUP BY account, warehouse_name, usage_date
"""

USAGE_FEED_QUALITY = """
SELECT 'storage' AS feed, account, usage_date, count(*) AS row_total,
       count(DISTINCT database_name) AS name_count,
       count(*) FILTER (average_database_bytes IS NULL OR average_failsafe_bytes IS NULL)
           AS null_rows,
       count(*) FILTER (average_database_bytes < 0 OR average_failsafe_bytes < 0) AS negative_rows,
       count(*) - count(DISTINCT (database_name, average_database_bytes, average_failsafe_bytes))
           AS repeated_rows,
       count(*) FILTER (loaded_at::DATE - usage_date >= 2) AS late_rows
FROM storage_usage GROUP BY account, usage_date
UNION ALL
SELECT 'metering', account, start_time::DATE, count(*), count(DISTINCT warehouse_name),
       count(*) FILTER (credits_used IS NULL), count(*) FILTER (credits_used < 0),
       count(*) - count(DISTINCT (warehouse_name, start_time, credits_used)),
       count(*) FILTER (loaded_at::DATE - start_time::DATE >= 2)
FROM warehouse_metering GROUP BY account, start_time::DATE
"""
