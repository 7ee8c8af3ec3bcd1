"""Audit queries for validating bills before or after they are issued."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators import audits
from meterbook.plans import BILLING_MONTH, MONTHLY_RUN_SETTINGS
from meterbook.plans.billing import database_month_cost
from meterbook.settings import LIST_PRICES, Period, Prices, RunSettings
from meterbook.sources.inputs import Inputs


def late_usage_adjustments(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    billed_at: datetime = datetime(2024, 2, 1, 6),
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute adjustments for bills that changed because of late-arriving usage."""
    inputs = Inputs.from_folder(spark, data_dir)
    return audits.compute_late_adjustments(
        inputs.storage_usage, inputs.warehouse_metering, period, billed_at, prices
    )


def repeated_usage_overcharge(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute the overcharge per database caused by duplicate usage rows."""
    inputs = Inputs.from_folder(spark, data_dir)
    return audits.compute_duplicate_overcharges(
        inputs.storage_usage, inputs.warehouse_metering, period, prices
    )


def report_exclusion_reasons(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Return the reason the all-databases report includes or excludes each known database."""
    inputs = Inputs.from_folder(spark, data_dir)
    return audits.get_exclusion_reasons(
        inputs.account_config,
        inputs.database_inventory,
        inputs.access_errors,
        inputs.storage_usage,
        inputs.ratio_cache,
        settings.run_date,
        settings.period(),
        settings.excluded_databases,
    )


def report_cost_coverage(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Break down each account's cost into reported amounts and amounts excluded, by reason."""
    costs = database_month_cost(spark, data_dir, settings.period(), settings.prices)
    return audits.aggregate_cost_by_outcome(
        costs, report_exclusion_reasons(spark, data_dir, settings)
    )


def unattributed_warehouses(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Find warehouses not billed to any database, with the likely database for misspelled names."""
    inputs = Inputs.from_folder(spark, data_dir)
    return audits.find_unattributed_warehouses(
        inputs.storage_usage, inputs.warehouse_metering, period
    )


def credit_reconciliation(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Split each account's metered credits into attributed and unattributed amounts."""
    inputs = Inputs.from_folder(spark, data_dir)
    return audits.reconcile_credits(
        inputs.storage_usage,
        inputs.warehouse_metering,
        settings.run_date,
        settings.period(),
    )
