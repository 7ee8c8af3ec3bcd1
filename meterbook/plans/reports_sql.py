"""DuckDB definitions of the queries in ``reports``."""

from meterbook.plans import common_sql as sql
from meterbook.plans.ratios_sql import NO_RATIOS, build_ratio_refresh_sql


def _build_report_sql(
    run_date: str = "2024-02-01",
    period_start: str = "2024-01-01",
    period_end: str = "2024-01-31",
    saved: str = "ratio_cache",
    all_databases: bool = True,
) -> str:
    in_period = f"BETWEEN DATE '{period_start}' AND DATE '{period_end}'"
    num_days = f"DATE '{period_end}' - DATE '{period_start}' + 1"
    return f"""
WITH stored AS (
    SELECT account, database_name, sum({sql.TOTAL_BYTES}) FILTER (usage_date {in_period}) AS bytes
    FROM storage_usage GROUP BY account, database_name
    HAVING bool_or(usage_date {in_period}) AND bool_or(usage_date = DATE '{run_date}')),
metered AS (
    SELECT account, warehouse_name, round(sum(credits_used), 2)::DOUBLE AS credits
    FROM warehouse_metering WHERE start_time::DATE {in_period} GROUP BY ALL),
used AS (
    SELECT s.account, database_name, {sql.bytes_to_gib("bytes", num_days)}::DOUBLE AS avg_storage_gib,
           coalesce(a.credits, 0) AS spm_credits, coalesce(b.credits, 0) AS int_credits
    FROM stored s
    LEFT JOIN metered a
      ON a.account = s.account AND a.warehouse_name = {sql.warehouse_name_for("database_name", "SPM")}
    LEFT JOIN metered b
      ON b.account = s.account AND b.warehouse_name = {sql.warehouse_name_for("database_name", "INT")})
SELECT DATE '{run_date}' AS run_date, account, {sql.CUSTOMER} AS customer,
       {sql.ACCOUNT_TYPE} AS account_type, database_name,
       {sql.round_double("ratio * avg_storage_gib")} AS uncompressed_gib,
       avg_storage_gib, spm_credits, int_credits, {sql.round_double(sql.COST)} AS cost
FROM used
JOIN ({build_ratio_refresh_sql(run_date, saved, all_databases)}) USING (account, database_name)
JOIN account_config USING (account)
WHERE account NOT IN {sql.REFUSED} AND ({all_databases} OR len(selected) > 0)
"""


def _build_run_record_sql(
    dates: tuple[str, str, str], ratios: str, all_databases: bool = True
) -> str:
    """Build SQL for a run's records from ``dates`` (run, start, end) and its resulting ``ratios``."""
    run_date, period_start, period_end = (f"DATE '{day}'" for day in dates)
    return f"""
SELECT {run_date} AS run_date, account, {period_start} AS period_start, {period_end} AS period_end,
       {sql.account_key_part(1)} || {sql.account_key_part(2)} AS account_label,
       CASE WHEN account IN {sql.REFUSED} THEN 'refused'
            WHEN account IN (SELECT account FROM storage_usage WHERE usage_date = {run_date})
                THEN 'ok'
            ELSE 'no_snapshot' END AS status,
       coalesce(added, 0) AS new_ratios, coalesce(reported, 0) AS report_rows,
       coalesce(billed, 0) AS total_cost
FROM account_config
LEFT JOIN (SELECT account, count(*) AS added FROM {ratios} WHERE is_new GROUP BY 1) USING (account)
LEFT JOIN (SELECT account, count(*) AS reported, sum(cost::DECIMAL(38,2)) AS billed
           FROM ({_build_report_sql(*dates, ratios, all_databases)}) GROUP BY ALL) USING (account)
WHERE {all_databases} OR len(selected) > 0
"""


MONTHLY_COST_REPORT = _build_report_sql()

WEEKLY_COST_REPORT = _build_report_sql("2024-02-07", "2024-01-29", "2024-02-04")

DATE_RANGE_COST_REPORT = _build_report_sql("2024-02-05", "2023-12-15", "2024-01-20")

LISTED_DATABASES_COST_REPORT = _build_report_sql(all_databases=False)

SINGLE_ACCOUNT_COST_REPORT = (
    f"SELECT * FROM ({MONTHLY_COST_REPORT}) WHERE account = 'ACC102'"
)

FIRST_RUN_COST_REPORT = _build_report_sql(saved=NO_RATIOS)

ACCOUNT_REPORT_CSV_CONSOLIDATION = f"""
SELECT row_number() OVER (PARTITION BY account ORDER BY database_name) - 1 AS row_index, *
FROM ({MONTHLY_COST_REPORT})
"""

SCHEDULED_REPORT_RUNS = f"""
WITH weekly AS MATERIALIZED ({build_ratio_refresh_sql("2024-01-29", all_databases=False)}),
monthly AS MATERIALIZED ({build_ratio_refresh_sql("2024-02-01", "weekly")}),
ranged AS MATERIALIZED ({build_ratio_refresh_sql("2024-02-05", "monthly")})
{_build_run_record_sql(("2024-01-29", "2024-01-22", "2024-01-28"), "weekly", all_databases=False)}
UNION ALL {_build_run_record_sql(("2024-02-01", "2024-01-01", "2024-01-31"), "monthly")}
UNION ALL {_build_run_record_sql(("2024-02-05", "2023-12-15", "2024-01-20"), "ranged")}
"""
