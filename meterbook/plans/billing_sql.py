"""DuckDB reference SQL for the queries in ``billing``."""

from meterbook.plans import common_sql as sql
from meterbook.plans.inventory_sql import REPORT_PERIODS
from meterbook.plans.sizing_sql import TABLE_SIZE_ESTIMATES

DATABASE_MONTH_COST = f"""
SELECT account, database_name, {sql.CUSTOMER} AS customer, {sql.ACCOUNT_TYPE} AS account_type,
       avg_storage_gib, spm_credits, int_credits, cost
FROM ({sql.JANUARY_COSTS})
"""

CUSTOMER_INVOICES = f"""
SELECT customer, count(DISTINCT account) AS account_count, count(*) AS database_count,
       sum(avg_storage_gib) AS avg_storage_gib, sum(spm_credits) AS spm_credits,
       sum(int_credits) AS int_credits, sum(cost) AS cost
FROM ({DATABASE_MONTH_COST}) GROUP BY customer
"""

COST_ROLLUP = f"""
SELECT (3 - grouping(env) - grouping(region) - grouping(account_type))::INTEGER AS depth,
       env, region, account_type, {sql.BILL_TOTALS}
FROM (SELECT *, {sql.account_key_part(1)} AS env, {sql.account_key_part(2)} AS region
      FROM ({DATABASE_MONTH_COST}) JOIN account_config USING (account))
GROUP BY ROLLUP (env, region, account_type) HAVING count(*) > 0
"""

TOP_COST_DATABASES = f"""
SELECT account,
       row_number() OVER (PARTITION BY account ORDER BY cost DESC, database_name)::INTEGER
           AS position,
       database_name, cost,
       cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY account), 0)::DOUBLE AS account_share
FROM ({sql.JANUARY_COSTS}) QUALIFY position <= 10
"""

CUSTOMER_COST_CONCENTRATION = f"""
SELECT customer, row_number() OVER ranking AS position, cost,
       sum(cost) OVER ranking AS running_cost,
       running_cost::DOUBLE / nullif(sum(cost) OVER (), 0)::DOUBLE AS running_share
FROM ({CUSTOMER_INVOICES}) WINDOW ranking AS (ORDER BY cost DESC, customer)
"""

MONTHLY_COST_BACKFILL = (
    f"SELECT * FROM ({sql.MONTHLY_COSTS}) WHERE month_start < DATE '2024-02-01'"
)

MONTH_OVER_MONTH_COST = f"""
WITH months AS ({sql.MONTHLY_COSTS})
SELECT account, database_name,
       CASE WHEN a.cost IS NULL THEN 'new' WHEN b.cost IS NULL THEN 'gone' ELSE 'both' END
           AS presence,
       a.cost AS previous_cost, b.cost, coalesce(b.cost, 0) - coalesce(a.cost, 0) AS cost_change,
       coalesce(b.avg_storage_gib, 0) - coalesce(a.avg_storage_gib, 0) AS storage_change_gib,
       coalesce(b.spm_credits + b.int_credits, 0) - coalesce(a.spm_credits + a.int_credits, 0)
           AS credits_change
FROM (FROM months WHERE month_start = DATE '2023-12-01') a
FULL JOIN (FROM months WHERE month_start = DATE '2024-01-01') b USING (account, database_name)
"""

_REQUEST_BILLS = sql.build_bills_sql(
    f"""SELECT request_id, days, all_databases, account, database_name,
               sum({sql.TOTAL_BYTES}) FILTER (usage_date BETWEEN period_start AND period_end) AS bytes
        FROM requests
        JOIN storage_usage
          ON usage_date BETWEEN least(period_start, run_date) AND greatest(period_end, run_date)
        GROUP BY request_id, days, all_databases, account, database_name
        HAVING bool_or(usage_date = run_date)
           AND bool_or(usage_date BETWEEN period_start AND period_end)""",
    """SELECT request_id, account, warehouse_name, sum(credits_used) AS credits
       FROM requests JOIN warehouse_metering ON start_time::DATE BETWEEN period_start AND period_end
       GROUP BY ALL""",
    by="request_id",
    days="s.days",
)

REQUESTED_PERIOD_TOTALS = f"""
WITH requests AS (FROM report_requests JOIN ({REPORT_PERIODS}) USING (request_id) WHERE valid)
SELECT request_id, account, {sql.BILL_TOTALS}
FROM ({_REQUEST_BILLS}) JOIN account_config USING (account)
WHERE all_databases OR len(selected) > 0
GROUP BY request_id, account
"""

SHARED_CREDIT_ALLOCATION = f"""
WITH pools AS (
    SELECT account, (greatest(round(sum(credits_used) * 3.52, 2), 0) * 100)::HUGEINT AS pool
    FROM warehouse_metering ANTI JOIN ({sql.EXPECTED_WAREHOUSES}) USING (account, warehouse_name)
    WHERE start_time::DATE {sql.IN_JANUARY} GROUP BY account),
claims AS (
    SELECT account, database_name, cost, coalesce(pool, 0) AS cents,
           cents * (cost * 100)::HUGEINT AS claim,
           (sum(cost) OVER (PARTITION BY account) * 100)::HUGEINT AS basis
    FROM ({sql.JANUARY_COSTS}) LEFT JOIN pools USING (account) WHERE cost > 0),
shares AS (
    SELECT *, cents - sum(claim // basis) OVER (PARTITION BY account) AS left_over,
           row_number() OVER (PARTITION BY account ORDER BY claim % basis DESC, database_name)
               AS place
    FROM claims)
SELECT account, database_name, cost AS direct_cost,
       ((claim // basis + (place <= left_over)::INTEGER)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2)
           AS shared_cost,
       direct_cost + shared_cost AS total_cost
FROM shares
"""

DAILY_COST_ACCRUAL = f"""
WITH calendar AS (
    SELECT account, database_name, DATE '2024-01-01' + unnest(range(31))::INTEGER AS usage_date
    FROM ({sql.JANUARY_COSTS})),
stored AS (
    SELECT account, database_name, usage_date, sum({sql.TOTAL_BYTES}) / 1073741824 AS gib
    FROM storage_usage GROUP BY ALL),
metered AS (
    SELECT account, database_name, start_time::DATE AS usage_date, sum(credits_used) AS used
    FROM warehouse_metering JOIN ({sql.EXPECTED_WAREHOUSES}) USING (account, warehouse_name)
    GROUP BY ALL)
SELECT account, database_name, usage_date, coalesce(gib, 0) AS storage_gib,
       coalesce(used, 0) AS credits,
       credits::DOUBLE * 3.52::DOUBLE + storage_gib / 31 / 1000 * 23 AS day_cost,
       sum(day_cost) OVER (PARTITION BY account, database_name ORDER BY usage_date) AS running_cost
FROM calendar
LEFT JOIN stored USING (account, database_name, usage_date)
LEFT JOIN metered USING (account, database_name, usage_date)
"""

CUSTOMER_COMPRESSION_SUMMARY = f"""
SELECT customer, count(*) AS database_count,
       coalesce(sum(avg_storage_gib) FILTER (ratio IS NOT NULL), 0) AS covered_gib,
       coalesce(sum(avg_storage_gib) FILTER (ratio IS NULL), 0) AS uncovered_gib,
       coalesce(sum({sql.round_double("ratio * avg_storage_gib::DOUBLE")}), 0) AS uncompressed_gib,
       uncompressed_gib / nullif(covered_gib, 0)::DOUBLE AS effective_ratio
FROM ({DATABASE_MONTH_COST}) LEFT JOIN ratio_cache USING (account, database_name)
GROUP BY customer
"""

TABLE_STORAGE_COSTS = f"""
WITH databases AS (
    SELECT * FROM ({sql.JANUARY_COSTS}) ANTI JOIN access_errors USING (account, database_name)
    WHERE account NOT IN {sql.REFUSED}),
sized AS (
    SELECT table_id, account, database_name, coalesce(estimated_bytes, 0)
               / nullif(sum(estimated_bytes) OVER (PARTITION BY account, database_name), 0) AS part
    FROM ({TABLE_SIZE_ESTIMATES})),
shares AS (
    SELECT table_id, account, database_name, coalesce(part, 0) AS database_share FROM sized
    UNION ALL
    SELECT NULL, account, database_name, 1
    FROM databases ANTI JOIN (FROM sized WHERE part IS NOT NULL) USING (account, database_name))
SELECT shares.*, database_share * avg_storage_gib::DOUBLE AS storage_gib,
       storage_gib / 1000 * 23 AS storage_cost
FROM shares JOIN databases USING (account, database_name)
"""
