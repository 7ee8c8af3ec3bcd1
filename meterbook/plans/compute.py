"""Warehouse credit usage queries: listings, sessions, peaks, spikes and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators import compute_load, sketches
from meterbook.operators.usage import list_warehouse_credits
from meterbook.plans import BILLING_MONTH
from meterbook.settings import Period
from meterbook.sinks.scratch import create_scratch_folder
from meterbook.sinks.tables import ParquetTable
from meterbook.sources.inputs import Inputs


def warehouse_credit_listing(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """List credits per warehouse, ranked by name suffix so a customer's warehouses are adjacent."""
    return list_warehouse_credits(_load_metering(spark, data_dir), period)


def warehouse_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each warehouse's activity to help identify warehouses that never suspend."""
    return compute_load.sessionize_activity(_load_metering(spark, data_dir))


def account_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hour per account and day, with the top warehouse in that hour."""
    return compute_load.compute_peak_load(_load_metering(spark, data_dir))


def customer_cohort_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention and credit usage, with cohorts by first active week."""
    return compute_load.build_customer_cohorts(_load_metering(spark, data_dir))


def daily_credit_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a warehouse's credits exceeded five times its trailing four-week median."""
    return compute_load.detect_credit_spikes(_load_metering(spark, data_dir))


def clipped_credit_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's baseline daily credits for budgeting, excluding outlier days."""
    return compute_load.compute_clipped_baseline(_load_metering(spark, data_dir))


def approx_active_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active warehouse counts per account by day, week and month from stored sketches."""
    sketch_table = ParquetTable(
        create_scratch_folder(spark, "warehouse-sketches"),
        sketches.DAILY_SKETCHES_SCHEMA,
        "month_start",
    )
    sketch_table.append(
        sketches.build_daily_warehouse_sketches(_load_metering(spark, data_dir))
    )
    return sketches.estimate_active_warehouse_counts(sketch_table.read())


def approx_credit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of credits per interval."""
    return sketches.estimate_credit_quantiles(_load_metering(spark, data_dir))


def _load_metering(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.from_folder(spark, data_dir).warehouse_metering
