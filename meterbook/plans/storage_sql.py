"""DuckDB definitions of the queries in ``storage``."""

from meterbook.plans.common_sql import (
    TOTAL_BYTES,
    IN_JANUARY,
    bytes_to_gib,
    warehouse_name_for,
)
from meterbook.plans.ratios_sql import snapshot

MEASURED_DAYS = f"""
SELECT account, database_name, usage_date, sum({TOTAL_BYTES}) AS bytes
FROM storage_usage WHERE {TOTAL_BYTES} IS NOT NULL GROUP BY ALL
"""

STORAGE_SNAPSHOT = snapshot()

AVERAGE_DAILY_STORAGE = f"""
SELECT account, database_name, {bytes_to_gib(f"sum({TOTAL_BYTES})", 31)} AS avg_storage_gib
FROM storage_usage WHERE usage_date {IN_JANUARY} GROUP BY account, database_name
"""

STORAGE_HISTORY_GAPS = f"""
SELECT account, database_name,
       lag(usage_date) OVER (PARTITION BY account, database_name ORDER BY usage_date) + 1
           AS gap_start,
       usage_date - 1 AS gap_end, (usage_date - gap_start)::INTEGER AS missing_days
FROM ({MEASURED_DAYS}) QUALIFY missing_days > 0
"""

GAP_FILLED_AVERAGE_STORAGE = f"""
WITH measured AS ({MEASURED_DAYS}),
calendar AS (
    SELECT account, database_name, first_day, final_day,
           DATE '2024-01-01' + unnest(range(31))::INTEGER AS day
    FROM (SELECT account, database_name, min(usage_date) AS first_day, max(usage_date) AS final_day
          FROM measured GROUP BY ALL)),
totals AS (
    SELECT c.account, c.database_name,
           count(*) FILTER (day = usage_date)::INTEGER AS measured_days,
           count(*) FILTER (day > usage_date)::INTEGER AS filled_days,
           coalesce(sum(bytes) FILTER (day = usage_date), 0) AS own, sum(bytes) AS filled
    FROM calendar c
    ASOF JOIN measured m
      ON c.account = m.account AND c.database_name = m.database_name AND day >= usage_date
    WHERE day BETWEEN first_day AND final_day GROUP BY ALL)
SELECT * EXCLUDE (own, filled), {bytes_to_gib("own", 31)} AS avg_storage_gib,
       {bytes_to_gib("filled", 31)} AS filled_avg_gib
FROM totals
"""

DROPPED_DATABASE_STORAGE = f"""
SELECT account, database_name,
       EXISTS (FROM database_inventory i
               WHERE i.account = s.account AND i.database_name = s.database_name) AS in_inventory,
       min(usage_date) AS first_day, max(usage_date) AS last_day,
       count(DISTINCT usage_date)::INTEGER AS day_count,
       {bytes_to_gib(f"coalesce(sum({TOTAL_BYTES}), 0)")} AS gib_days
FROM storage_usage s
WHERE NOT EXISTS (FROM database_inventory i
                  WHERE i.account = s.account AND i.database_name = s.database_name
                    AND created_on <= usage_date
                    AND (dropped_on IS NULL OR usage_date < dropped_on))
GROUP BY account, database_name
"""

IDLE_DATABASES = f"""
WITH worked AS (
    SELECT account, warehouse_name, max(start_time::DATE) AS day FROM warehouse_metering
    WHERE credits_used > 0 AND start_time::DATE <= DATE '2024-02-01' GROUP BY ALL),
holding AS (
    SELECT *, unnest([{warehouse_name_for("database_name", "SPM")},
                      {warehouse_name_for("database_name", "INT")}]) AS warehouse_name
    FROM ({STORAGE_SNAPSHOT}) WHERE snapshot_gib > 0)
SELECT account, database_name, snapshot_gib, max(day) AS last_active,
       (DATE '2024-02-01' - last_active)::INTEGER AS idle_days
FROM holding LEFT JOIN worked USING (account, warehouse_name)
GROUP BY account, database_name, snapshot_gib HAVING idle_days IS NULL OR idle_days > 30
"""

WEEKLY_STORAGE_GROWTH = f"""
WITH weeks AS (
    SELECT account, database_name, date_trunc('week', usage_date)::DATE AS week_start,
           {bytes_to_gib(f"sum({TOTAL_BYTES})", 7)} AS avg_storage_gib,
           sum(average_failsafe_bytes) / nullif(sum({TOTAL_BYTES}), 0) AS failsafe_share
    FROM storage_usage WHERE {TOTAL_BYTES} IS NOT NULL GROUP BY account, database_name, week_start)
SELECT w.account, w.database_name, w.week_start, w.avg_storage_gib,
       w.avg_storage_gib - p.avg_storage_gib AS change_gib, w.failsafe_share
FROM weeks w
LEFT JOIN weeks p
  ON p.account = w.account AND p.database_name = w.database_name AND p.week_start + 7 = w.week_start
"""
