"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that store state or write files use their own scratch directory, so they never modify their
inputs and are repeatable. To persist their output, call the underlying job directly.

Each module has a companion ``<module>_sql`` that defines the same results in DuckDB SQL. It is an
independent reference implementation for validating the Spark plans and is not executed here.
"""

from datetime import date

from meterbook.settings import Period, RunSettings

# Default billing run, used unless the caller specifies another.
RUN_DATE = date(2024, 2, 1)
BILLING_MONTH = Period.month_before(RUN_DATE)
MONTHLY_RUN_SETTINGS = RunSettings(run_date=RUN_DATE)
