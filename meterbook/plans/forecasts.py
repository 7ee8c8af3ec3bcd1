"""Forecasting, clustering and classification queries based on usage history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterbook.models.credit_forecast import forecast_credits
from meterbook.models.expansion_ratio import predict_ratios
from meterbook.models.load_clusters import cluster_warehouses
from meterbook.models.storage_forecast import forecast_storage
from meterbook.models.workload_class import classify_workloads
from meterbook.plans import BILLING_MONTH, RUN_DATE
from meterbook.settings import Period
from meterbook.sources.inputs import Inputs


def storage_growth_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit each database's storage trend and forecast its size at the next billing month's end."""
    storage = Inputs.from_folder(spark, data_dir).storage_usage
    return forecast_storage(storage, run_date, Period.month_of(run_date).end)


def warehouse_credit_forecast(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast each warehouse's credits for seven days from the run date, alongside actuals."""
    return forecast_credits(
        Inputs.from_folder(spark, data_dir).warehouse_metering, run_date
    )


def warehouse_load_clusters(
    spark: SparkSession, data_dir: str, groups: int = 6
) -> DataFrame:
    """Cluster warehouses by their hour-of-day credit usage profile."""
    return cluster_warehouses(
        Inputs.from_folder(spark, data_dir).warehouse_metering, groups
    )


def workload_class_model(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Predict each warehouse's workload class from usage, alongside the label from its name."""
    return classify_workloads(
        Inputs.from_folder(spark, data_dir).warehouse_metering, period
    )


def expansion_ratio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each inventoried database's expansion ratio from other databases' cached ratios."""
    inputs = Inputs.from_folder(spark, data_dir)
    return predict_ratios(
        inputs.database_inventory, inputs.ratio_cache, inputs.storage_usage
    )
