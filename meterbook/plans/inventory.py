"""Queries for the scope of a run: report period, databases, tenants and tables to sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.operators import selection
from meterbook.operators.frames import DATABASE_KEY, union_by_name
from meterbook.operators.requests import with_period
from meterbook.sources.inputs import Inputs


def report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report request's start date, end date and day count, flagging invalid dates."""
    requests_df = with_period(Inputs.from_folder(spark, data_dir).report_requests)
    return requests_df.select(
        "request_id", "valid", "period_start", "period_end", "days"
    )


def database_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the databases selected with ``all_databases`` enabled and with it disabled."""
    inputs = Inputs.from_folder(spark, data_dir)
    return union_by_name(
        selection.select_databases(inputs.account_config, inventory_df).select(
            F.lit(inventory_df is not None).alias("all_databases"), *DATABASE_KEY
        )
        for inventory_df in (inputs.database_inventory, None)
    )


def sizing_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables the next run must sample because their database has no cached ratio."""
    inputs = Inputs.from_folder(spark, data_dir)
    selected_df = selection.select_databases(
        inputs.account_config, inputs.database_inventory
    )
    uncached_df = selection.find_uncached_databases(selected_df, inputs.ratio_cache)
    tables_df = selection.get_tenant_tables(inputs.table_inventory, uncached_df)
    return tables_df.select("table_id", *DATABASE_KEY, "table_schema", "table_name")


def tenant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's environment, region, customer, account type and warehouse names."""
    inputs = Inputs.from_folder(spark, data_dir)
    return selection.build_tenant_directory(
        inputs.database_inventory, inputs.account_config
    )
