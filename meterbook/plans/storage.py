"""Queries for database storage usage and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators import storage_trends, usage
from meterbook.plans import BILLING_MONTH, RUN_DATE
from meterbook.settings import Period
from meterbook.sources.inputs import Inputs


def storage_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each database's compressed storage on the run date, including fail-safe storage."""
    return usage.get_storage_snapshot(_load_storage(spark, data_dir), run_date)


def average_daily_storage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return each database's compressed storage averaged over all calendar days in the period."""
    return usage.compute_average_storage(_load_storage(spark, data_dir), period)


def storage_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each database's storage history."""
    return storage_trends.find_history_gaps(_load_storage(spark, data_dir))


def gap_filled_average_storage(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Return the billed average storage alongside an average with missing days forward-filled."""
    return storage_trends.compute_gap_filled_average(
        _load_storage(spark, data_dir), period
    )


def dropped_database_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage billed on days when the database did not exist according to the inventory."""
    inputs = Inputs.from_folder(spark, data_dir)
    return storage_trends.find_storage_outside_lifetime(
        inputs.storage_usage, inputs.database_inventory
    )


def idle_databases(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return databases that still use storage after more than 30 days without compute usage."""
    inputs = Inputs.from_folder(spark, data_dir)
    return storage_trends.find_idle_databases(
        inputs.storage_usage, inputs.warehouse_metering, run_date
    )


def weekly_storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's weekly average storage, week-over-week change and fail-safe share."""
    return storage_trends.compute_weekly_growth(_load_storage(spark, data_dir))


def _load_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.from_folder(spark, data_dir).storage_usage
