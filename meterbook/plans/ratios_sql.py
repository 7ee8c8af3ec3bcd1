"""DuckDB definitions of the queries in ``ratios``."""

from meterbook.plans.common_sql import (
    TOTAL_BYTES,
    ON_RUN_DATE,
    REFUSED,
    bytes_to_gib,
    account_key_part,
    round_double,
)
from meterbook.plans.inventory_sql import DATABASE_SELECTION
from meterbook.plans.sizing_sql import build_database_sizes_sql

NO_RATIOS = "(SELECT * FROM ratio_cache WHERE false)"


def snapshot(run_date: str = "2024-02-01") -> str:
    return f"""
SELECT account, database_name, {bytes_to_gib(f"sum({TOTAL_BYTES})")} AS snapshot_gib
FROM storage_usage WHERE usage_date = DATE '{run_date}' GROUP BY account, database_name
"""


def pending(run_date: str, saved: str, all_databases: bool) -> str:
    return f"""
SELECT account, database_name
FROM ({DATABASE_SELECTION}) ANTI JOIN {saved} USING (account, database_name)
WHERE all_databases = {all_databases} AND account NOT IN {REFUSED}
  AND account IN (SELECT account FROM storage_usage WHERE usage_date = DATE '{run_date}')
"""


def build_ratio_refresh_sql(
    run_date: str = "2024-02-01", saved: str = "ratio_cache", all_databases: bool = True
) -> str:
    """Build SQL that unions the ``saved`` ratios with those added by a refresh on ``run_date``."""
    return f"""
SELECT account, database_name, ratio, false AS is_new FROM {saved}
UNION ALL
SELECT account, database_name,
       CASE WHEN snapshot_gib <> 0 THEN {round_double("size_gib / snapshot_gib::DOUBLE")}
            ELSE size_gib END,
       true
FROM ({build_database_sizes_sql(pending(run_date, saved, all_databases))})
LEFT JOIN ({snapshot(run_date)}) USING (account, database_name)
"""


RATIO_CACHE_REFRESH = build_ratio_refresh_sql()

RATIO_CACHE_REBUILD = f"""
SELECT account, database_name, fresh.ratio, backup.ratio AS backup_ratio
FROM ({build_ratio_refresh_sql(saved=NO_RATIOS)}) fresh
FULL JOIN ratio_cache backup USING (account, database_name)
"""

RATIO_REFRESH_SKIPS = f"""
WITH measured AS (SELECT DISTINCT account FROM storage_usage WHERE {ON_RUN_DATE}),
accounts AS (
    SELECT account, NULL::VARCHAR AS database_name,
           CASE WHEN account NOT IN (SELECT account FROM account_config) THEN 'unconfigured'
                WHEN account IN {REFUSED} THEN 'refused'
                WHEN account NOT IN (FROM measured) THEN 'no_snapshot' END AS reason
    FROM (SELECT account FROM account_config UNION FROM measured))
SELECT * FROM accounts WHERE reason IS NOT NULL
UNION ALL
SELECT account, database_name,
       min(CASE WHEN table_id IS NULL THEN 'listing_failed' ELSE 'table_unreadable' END)
FROM ({pending("2024-02-01", "ratio_cache", True)})
JOIN access_errors USING (account, database_name)
GROUP BY account, database_name
"""

RATIO_DRIFT_AUDIT = f"""
SELECT account, database_name, cached.ratio AS cached_ratio, fresh.ratio AS fresh_ratio,
       fresh.ratio / nullif(cached.ratio, 0) - 1 AS drift
FROM ({build_ratio_refresh_sql(saved=NO_RATIOS)}) fresh
JOIN ratio_cache cached USING (account, database_name)
JOIN ({snapshot()}) USING (account, database_name)
WHERE snapshot_gib > 0 AND (abs(drift) > 0.25 OR (cached_ratio = 0 AND fresh_ratio <> 0))
"""

RATIO_JSON_IMPORT = """
WITH objects AS (
    SELECT file_id, account, CASE WHEN json_valid(body) THEN body END AS document FROM ratio_files),
members AS (
    SELECT file_id, account, m.key AS ratio_key, m.id AS place, m.value AS ratio,
           bool_and(m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OVER (PARTITION BY file_id) AS good
    FROM objects, json_each(document) m WHERE json_type(document) = 'OBJECT')
SELECT file_id, account, ratio_key,
       coalesce(array_to_string(string_split(ratio_key, '_')[3:], '_'), '') AS database_name,
       arg_max(ratio, place)::DOUBLE AS ratio
FROM members WHERE good GROUP BY file_id, account, ratio_key
"""

RATIO_JSON_MERGE = f"""
SELECT account, database_name, ratio, NULL::BIGINT AS file_id FROM ratio_cache
UNION ALL
SELECT account, database_name, ratio, file_id
FROM ({RATIO_JSON_IMPORT}) JOIN ratio_files USING (file_id, account)
ANTI JOIN ratio_cache USING (account, database_name)
QUALIFY row_number() OVER (PARTITION BY account, database_name
                           ORDER BY saved_at DESC, file_id DESC, ratio_key DESC) = 1
"""

RATIO_JSON_EXPORT = f"""
SELECT account, concat_ws('_', {account_key_part(1)}, {account_key_part(2)}, database_name) AS ratio_key, ratio
FROM ratio_cache JOIN account_config USING (account)
"""
