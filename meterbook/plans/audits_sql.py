"""DuckDB reference SQL for the queries in ``audits``."""

from string import ascii_lowercase, ascii_uppercase

from meterbook.plans import common_sql as sql

_ON_TIME_FILTER = "WHERE loaded_at < TIMESTAMP '2024-02-01 06:00:00'"
_BILLED_COSTS = sql.build_january_costs_sql(
    f"(FROM storage_usage {_ON_TIME_FILTER})",
    f"(FROM warehouse_metering {_ON_TIME_FILTER})",
)

_DEDUPLICATED_STORAGE = "(SELECT DISTINCT * EXCLUDE (loaded_at) FROM storage_usage)"
_DEDUPLICATED_METERING = (
    "(SELECT DISTINCT * EXCLUDE (loaded_at) FROM warehouse_metering)"
)


def _normalize_name(name: str) -> str:
    return f"translate(trim({name}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"


LATE_USAGE_ADJUSTMENTS = f"""
SELECT account, database_name, billed.cost AS billed_cost, settled.cost AS final_cost,
       final_cost - coalesce(billed_cost, 0) AS adjustment
FROM ({sql.JANUARY_COSTS}) settled LEFT JOIN ({_BILLED_COSTS}) billed USING (account, database_name)
WHERE adjustment <> 0
"""

REPEATED_USAGE_OVERCHARGE = f"""
WITH storage_copies AS (
    SELECT account, database_name, count(*) AS copies
    FROM (SELECT * EXCLUDE (loaded_at) FROM storage_usage EXCEPT ALL {_DEDUPLICATED_STORAGE})
    WHERE usage_date {sql.IN_JANUARY} GROUP BY ALL),
metering_copies AS (
    SELECT account, database_name, count(*) AS copies
    FROM (SELECT * EXCLUDE (loaded_at) FROM warehouse_metering EXCEPT ALL {_DEDUPLICATED_METERING})
    JOIN ({sql.EXPECTED_WAREHOUSES}) USING (account, warehouse_name)
    WHERE start_time::DATE {sql.IN_JANUARY} GROUP BY ALL)
SELECT account, database_name, coalesce(s.copies, 0) AS extra_storage_rows,
       coalesce(m.copies, 0) AS extra_metering_rows, billed.cost, clean.cost AS clean_cost,
       billed.cost - clean.cost AS overcharge
FROM ({sql.JANUARY_COSTS}) billed
JOIN ({sql.build_january_costs_sql(_DEDUPLICATED_STORAGE, _DEDUPLICATED_METERING)}) clean USING (account, database_name)
LEFT JOIN storage_copies s USING (account, database_name)
LEFT JOIN metering_copies m USING (account, database_name)
WHERE s.copies > 0 OR m.copies > 0
"""


def _database_exists_in(table: str, condition: str = "true") -> str:
    return f"""EXISTS (FROM {table} t
                       WHERE t.account = d.account AND t.database_name = d.database_name
                         AND {condition})"""


REPORT_EXCLUSION_REASONS = f"""
SELECT account, database_name,
       CASE WHEN account NOT IN (SELECT account FROM account_config) THEN 'unconfigured'
            WHEN account IN {sql.REFUSED} THEN 'refused'
            WHEN NOT {_database_exists_in("storage_usage", sql.ON_RUN_DATE)} THEN 'no_snapshot'
            WHEN NOT {_database_exists_in("storage_usage", f"usage_date {sql.IN_JANUARY}")} THEN 'no_history'
            WHEN {_database_exists_in("ratio_cache")} THEN 'reported_cached'
            WHEN database_name = 'SYSTEM_SHARE' OR NOT {_database_exists_in("database_inventory")}
                THEN 'not_selected'
            WHEN {_database_exists_in("access_errors")} THEN 'sizing_failed'
            ELSE 'reported_new' END AS outcome
FROM (SELECT account, database_name FROM database_inventory
      UNION SELECT account, database_name FROM storage_usage
      UNION SELECT account, database_name FROM ratio_cache) d
"""

REPORT_COST_COVERAGE = f"""
SELECT account, outcome, {sql.BILL_TOTALS}
FROM ({sql.JANUARY_COSTS}) JOIN ({REPORT_EXCLUSION_REASONS}) USING (account, database_name)
GROUP BY account, outcome
"""

UNATTRIBUTED_WAREHOUSES = f"""
WITH expected AS ({sql.EXPECTED_WAREHOUSES})
SELECT *, (SELECT min(database_name) FROM expected e
           WHERE e.account = w.account
             AND {_normalize_name("e.warehouse_name")} = {_normalize_name("w.warehouse_name")}) AS likely_database
FROM (SELECT account, warehouse_name, coalesce(sum(credits_used), 0) AS credits
      FROM warehouse_metering ANTI JOIN expected USING (account, warehouse_name)
      WHERE start_time::DATE {sql.IN_JANUARY} GROUP BY ALL) w
"""

CREDIT_RECONCILIATION = f"""
WITH served AS (
    SELECT account, coalesce(credits_used, 0) AS credits,
           string_split(warehouse_name, '_') AS token,
           CASE WHEN token[-2] IN ('SPM', 'INT')
                THEN array_to_string(token[:-3] || [token[-1]], '_') END AS database_name
    FROM warehouse_metering WHERE start_time::DATE {sql.IN_JANUARY}),
judged AS (
    SELECT *, CASE WHEN database_name IS NULL THEN 'off_convention'
                   WHEN NOT {_database_exists_in("storage_usage", f"usage_date {sql.IN_JANUARY}")}
                       THEN 'no_database'
                   WHEN NOT {_database_exists_in("storage_usage", sql.ON_RUN_DATE)} THEN 'no_snapshot'
                   ELSE 'attributed' END AS fate
    FROM served d)
SELECT account, sum(credits) AS metered,
       coalesce(sum(credits) FILTER (fate = 'attributed'), 0) AS attributed,
       coalesce(sum(credits) FILTER (fate = 'no_snapshot'), 0) AS no_snapshot,
       coalesce(sum(credits) FILTER (fate = 'no_database'), 0) AS no_database,
       coalesce(sum(credits) FILTER (fate = 'off_convention'), 0) AS off_convention
FROM judged GROUP BY account
"""
