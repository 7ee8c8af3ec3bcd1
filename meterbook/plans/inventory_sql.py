"""DuckDB definitions of the queries in ``inventory``."""

from meterbook.plans.common_sql import (
    ACCOUNT_TYPE,
    CUSTOMER,
    account_key_part,
    warehouse_name_for,
)


def _parse_date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                     AND {column} NOT LIKE '0000%' THEN try_cast({column} AS DATE) END"""


REPORT_PERIODS = f"""
WITH bounds AS (
    SELECT request_id,
           CASE period_mode WHEN 'W' THEN date_trunc('week', run_date)::DATE - 7
                            WHEN 'M' THEN (date_trunc('month', run_date) - INTERVAL 1 MONTH)::DATE
                            ELSE {_parse_date("date_from")} END AS first_day,
           CASE period_mode WHEN 'W' THEN date_trunc('week', run_date)::DATE - 1
                            WHEN 'M' THEN date_trunc('month', run_date)::DATE - 1
                            ELSE {_parse_date("date_to")} END AS final_day
    FROM report_requests)
SELECT request_id, coalesce(first_day <= final_day, false) AS valid,
       CASE WHEN valid THEN first_day END AS period_start,
       CASE WHEN valid THEN final_day END AS period_end,
       CASE WHEN valid THEN final_day - first_day + 1 END::INTEGER AS days
FROM bounds
"""

DATABASE_SELECTION = """
SELECT true AS all_databases, account, database_name
FROM database_inventory JOIN account_config USING (account)
WHERE database_name <> 'SYSTEM_SHARE'
UNION
SELECT false, account, database_name
FROM (SELECT account, unnest(selected) AS database_name FROM account_config)
WHERE database_name IS NOT NULL
"""

SIZING_WORKLIST = f"""
SELECT table_id, t.account, database_name, table_schema, table_name
FROM table_inventory t
JOIN (SELECT * FROM ({DATABASE_SELECTION}) ANTI JOIN ratio_cache USING (account, database_name)) d
  ON d.all_databases AND d.account = t.account AND d.database_name = t.table_catalog
WHERE table_schema <> 'INFORMATION_SCHEMA'
"""

TENANT_DIRECTORY = f"""
SELECT DISTINCT account, database_name, {account_key_part(1)} AS env, {account_key_part(2)} AS region,
       {CUSTOMER} AS customer, {ACCOUNT_TYPE} AS account_type,
       {warehouse_name_for("database_name", "SPM")} AS spm_warehouse,
       {warehouse_name_for("database_name", "INT")} AS int_warehouse
FROM database_inventory LEFT JOIN account_config USING (account)
"""
