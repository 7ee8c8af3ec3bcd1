"""DuckDB reference SQL for the queries in ``compute`` that have an exact result."""

from meterbook.plans.common_sql import DAILY_CREDITS, IN_JANUARY, WORKLOAD

_ACTIVE_DAYS = f"SELECT * FROM ({DAILY_CREDITS}) WHERE credits > 0"

WAREHOUSE_CREDIT_LISTING = f"""
SELECT account, warehouse_name, round(sum(credits_used), 2)::DECIMAL(38,2) AS credits,
       right(warehouse_name, 4) AS suffix,
       row_number() OVER (PARTITION BY account ORDER BY suffix, warehouse_name) AS position
FROM warehouse_metering WHERE start_time::DATE {IN_JANUARY} GROUP BY account, warehouse_name
"""

WAREHOUSE_ACTIVITY_SESSIONS = """
WITH marked AS (
    SELECT *,
           coalesce(start_time > lag(start_time) OVER timeline + INTERVAL 60 MINUTE, true) AS opens
    FROM warehouse_metering WHERE credits_used > 0
    WINDOW timeline AS (PARTITION BY account, warehouse_name ORDER BY start_time)),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY account, warehouse_name ORDER BY start_time) AS run
    FROM marked)
SELECT account, warehouse_name, min(start_time) AS first_start, max(start_time) AS last_start,
       count(*) AS intervals, sum(credits_used) AS credits
FROM numbered GROUP BY account, warehouse_name, run
"""

ACCOUNT_PEAK_LOAD = """
WITH warehouses AS (
    SELECT account, start_time::DATE AS usage_date, hour(start_time)::INTEGER AS peak_hour,
           warehouse_name, sum(credits_used) AS credits
    FROM warehouse_metering WHERE credits_used > 0 GROUP BY ALL),
hours AS (
    SELECT account, usage_date, peak_hour, sum(credits) AS peak_credits,
           count(*) AS active_warehouses,
           first(warehouse_name ORDER BY credits DESC, warehouse_name) AS top_warehouse
    FROM warehouses GROUP BY ALL)
SELECT account, usage_date,
       sum(peak_credits) OVER (PARTITION BY account, usage_date) AS day_credits,
       peak_hour, peak_credits, active_warehouses, top_warehouse
FROM hours
QUALIFY row_number() OVER (PARTITION BY account, usage_date
                           ORDER BY peak_credits DESC, peak_hour) = 1
"""

CUSTOMER_COHORT_USAGE = f"""
WITH used AS (
    SELECT string_split(warehouse_name, '_')[-1] AS customer,
           date_trunc('week', start_time)::DATE AS week, credits_used
    FROM warehouse_metering WHERE credits_used > 0 AND {WORKLOAD} IN ('SPM', 'INT')),
members AS (SELECT customer, min(week) AS cohort_week FROM used GROUP BY customer),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT customer) AS active_customers, sum(credits_used) AS credits
FROM used JOIN members USING (customer) JOIN cohorts USING (cohort_week) GROUP BY ALL
"""

DAILY_CREDIT_SPIKES = f"""
WITH days AS ({_ACTIVE_DAYS}),
baselines AS (
    SELECT d.*, count(*)::INTEGER AS baseline_days, list(b.credits ORDER BY b.credits) AS sorted
    FROM days d
    JOIN days b ON b.account = d.account AND b.warehouse_name = d.warehouse_name
               AND d.usage_date - b.usage_date BETWEEN 1 AND 28
    GROUP BY ALL),
medians AS (
    SELECT *, sorted[(baseline_days + 1) // 2] + sorted[baseline_days // 2 + 1] AS twice
    FROM baselines)
SELECT * EXCLUDE (sorted, twice), twice::DOUBLE / 2 AS baseline_median
FROM medians WHERE baseline_days >= 7 AND 2 * credits > 5 * twice
"""

CLIPPED_CREDIT_BASELINE = f"""
WITH RECURSIVE clipping AS (
    SELECT account, warehouse_name, 0 AS rounds, list(credits) AS kept, count(*) AS all_days,
           sum(credits) AS all_credits
    FROM ({_ACTIVE_DAYS}) GROUP BY ALL
    UNION ALL
    SELECT account, warehouse_name, rounds + 1, [c FOR c IN kept IF c::DOUBLE <= cut], all_days,
           all_credits
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 1e-6 AS cut FROM clipping)
    WHERE list_max(kept)::DOUBLE > cut)
SELECT account, warehouse_name, rounds, len(kept)::INTEGER AS kept_days,
       (all_days - len(kept))::INTEGER AS removed_days, list_avg(kept) AS baseline_credits,
       all_credits - list_sum(kept) AS removed_credits
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY account, warehouse_name)
"""
