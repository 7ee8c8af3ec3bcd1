"""DuckDB reference SQL for the only query in ``forecasts`` that has an exact result."""

from meterbook.plans.storage_sql import MEASURED_DAYS

STORAGE_GROWTH_FORECAST = f"""
SELECT account, database_name, count(*)::INTEGER AS observed_days,
       regr_slope(size, day) AS growth_gib_per_day,
       greatest(regr_intercept(size, day), 0) AS forecast_gib
FROM (SELECT *, bytes / 1073741824 AS size, usage_date - DATE '2024-02-29' AS day
      FROM ({MEASURED_DAYS}) WHERE usage_date < DATE '2024-02-01')
GROUP BY account, database_name HAVING count(*) >= 7
"""
