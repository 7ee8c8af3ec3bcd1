"""DuckDB definitions of the final results of the ``streams`` queries, after all input is processed."""

from meterbook.plans.common_sql import (
    TOTAL_BYTES,
    MONTHLY_COSTS,
    WORKLOAD,
    bytes_to_gib,
)

STREAM_METERING_LANDING = """
SELECT account, start_time::DATE AS usage_date, count(*) FILTER (credits_used >= 0) AS landed_rows,
       count(*) - landed_rows AS quarantined_rows,
       coalesce(sum(credits_used) FILTER (credits_used >= 0), 0) AS credits
FROM warehouse_metering GROUP BY account, usage_date
"""

STREAM_DAILY_WAREHOUSE_CREDITS = """
SELECT account, warehouse_name, start_time::DATE AS usage_date, count(*) AS intervals,
       coalesce(sum(credits_used), 0) AS credits
FROM warehouse_metering WHERE loaded_at <= start_time + INTERVAL 72 HOUR GROUP BY ALL
"""

STREAM_METERING_DEDUP = """
SELECT DISTINCT account, warehouse_name, start_time, credits_used FROM warehouse_metering
"""

STREAM_ROLLING_ACCOUNT_CREDITS = f"""
SELECT account, window_start, count(*) AS intervals, coalesce(sum(credits_used), 0) AS credits,
       coalesce(sum(credits_used) FILTER ({WORKLOAD} = 'SPM'), 0) AS spm_credits,
       coalesce(sum(credits_used) FILTER ({WORKLOAD} = 'INT'), 0) AS int_credits
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, start_time) - to_hours(unnest([0, 6, 12, 18]))
                    AS window_start
      FROM warehouse_metering)
GROUP BY account, window_start
"""

STREAM_LATEST_STORAGE = f"""
SELECT account, database_name, usage_date, count(*) AS row_total,
       {bytes_to_gib(f"sum({TOTAL_BYTES})")} AS snapshot_gib
FROM storage_usage WHERE {TOTAL_BYTES} IS NOT NULL GROUP BY account, database_name, usage_date
QUALIFY usage_date = max(usage_date) OVER (PARTITION BY account, database_name)
"""

STREAM_UNCACHED_DATABASES = """
SELECT account, database_name FROM storage_usage JOIN account_config USING (account)
WHERE database_name <> 'SYSTEM_SHARE'
EXCEPT
SELECT account, database_name FROM ratio_cache
"""

STREAM_MONTH_COST = MONTHLY_COSTS

STREAM_CREDIT_BUDGET_ALERTS = f"""
WITH spent AS (
    SELECT string_split(warehouse_name, '_')[-1] AS customer, start_time::DATE AS day,
           date_trunc('month', start_time)::DATE AS month_start,
           3.52 * sum(credits_used) OVER (PARTITION BY customer, month_start ORDER BY day) AS spend
    FROM warehouse_metering WHERE credits_used > 0 AND {WORKLOAD} IN ('SPM', 'INT'))
SELECT customer, month_start, budget, min(day) AS reached_on
FROM (SELECT *, unnest([250, 1000, 5000]) AS budget FROM spent)
WHERE spend >= budget GROUP BY ALL
"""
