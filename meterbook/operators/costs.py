"""Attribute warehouse credits to databases and compute database costs from usage alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.amounts import sum_and_round_credits
from meterbook.functions.periods import (
    usage_date_in_period,
    days_in_month,
    metering_usage_date,
)
from meterbook.functions.pricing import build_bill_columns
from meterbook.operators.frames import DATABASE_KEY, WAREHOUSE_KEY
from meterbook.operators.usage import (
    aggregate_credits,
    filter_metering_by_period,
    aggregate_storage,
)
from meterbook.settings import LIST_PRICES, Period, Prices

BILL_COLUMNS = ["avg_storage_gib", "spm_credits", "int_credits", "cost"]


def with_workload_and_database(warehouses: DataFrame) -> DataFrame:
    """Add ``workload`` and ``database_name`` columns parsed from the warehouse name.

    A warehouse that does not follow the naming convention gets a null workload and uses its own
    name as the join key. A null key would skew all such warehouses into one task, and joins would
    push a null check down into the scan, where it would parse the name of every metering row.
    """
    database_name = F.coalesce(
        names.parse_warehouse_database("warehouse_name"), "warehouse_name", F.lit("")
    )
    return warehouses.withColumns(
        {"database_name": database_name, "workload": names.workload("warehouse_name")}
    )


def attributed(
    warehouses: DataFrame,
    measures: Sequence[str] = ("credits",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate warehouse totals by database and the ``by`` columns, pivoting on workload.

    Each measure becomes ``spm_<measure>`` and ``int_<measure>``, which are null if the database
    has no warehouse for that workload. Parsing the database from the warehouse name lets a single
    join cover both workloads.
    """
    agg_exprs = [expr for measure in measures for expr in sum_by_workload(measure)]
    return (
        with_workload_and_database(warehouses)
        .groupBy(*DATABASE_KEY, *by)
        .agg(*agg_exprs)
    )


def sum_by_workload(measure: str) -> list[Column]:
    """Return one sum of ``measure`` per workload, aliased as ``<workload>_<measure>``."""
    return [
        F.sum(F.when(F.col("workload") == workload, F.col(measure))).alias(
            f"{workload.lower()}_{measure}"
        )
        for workload in names.WORKLOADS
    ]


def aggregate_period_credits(metering: DataFrame, period: Period) -> DataFrame:
    """Compute exact ``spm_credits`` and ``int_credits`` per database for the period."""
    return attributed(aggregate_credits(filter_metering_by_period(metering, period)))


def with_bill_columns(
    totals: DataFrame, num_days: Column | int, prices: Prices
) -> DataFrame:
    """Add the bill columns from exact ``stored_bytes``, ``spm_credits`` and ``int_credits``."""
    return totals.withColumns(
        build_bill_columns(
            "stored_bytes", "spm_credits", "int_credits", num_days, prices
        )
    )


def bill_aggregates() -> list[Column]:
    """Return aggregate expressions for the bill count and exact sums of the rounded amounts."""
    return [
        F.count("*").alias("database_count"),
        F.sum("avg_storage_gib").alias("avg_storage_gib"),
        F.sum(F.col("spm_credits") + F.col("int_credits")).alias("credits"),
        F.sum("cost").alias("cost"),
    ]


def with_tenant_columns(databases: DataFrame) -> DataFrame:
    """Add ``customer`` and ``account_type`` columns parsed from the database name."""
    return databases.withColumns(
        {
            "customer": names.customer("database_name"),
            "account_type": names.account_type("database_name"),
        }
    )


def compute_database_costs(
    storage: DataFrame,
    metering: DataFrame,
    period: Period,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute the bill for every database that has a storage row in the period."""
    totals = aggregate_storage(storage.filter(usage_date_in_period(period))).join(
        aggregate_period_credits(metering, period), DATABASE_KEY, "left"
    )
    bills = with_tenant_columns(with_bill_columns(totals, period.days, prices))
    return bills.select(*DATABASE_KEY, "customer", "account_type", *BILL_COLUMNS)


def compute_monthly_costs(
    storage: DataFrame,
    metering: DataFrame,
    period: Period,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute each database's bill for every month in which it has storage rows.

    ``period`` must span whole calendar months.
    """
    storage = storage.filter(usage_date_in_period(period))
    metering = filter_metering_by_period(metering, period)
    monthly_storage = aggregate_storage(
        storage, F.trunc("usage_date", "month").alias("month_start")
    )
    month_start = F.trunc(metering_usage_date(), "month").alias("month_start")
    monthly_credits = metering.groupBy(*WAREHOUSE_KEY, month_start).agg(
        sum_and_round_credits(F.col("credits_used")).alias("credits")
    )
    totals = monthly_storage.join(
        attributed(monthly_credits, by=["month_start"]),
        [*DATABASE_KEY, "month_start"],
        "left",
    )
    bills = with_bill_columns(totals, days_in_month("month_start"), prices)
    return bills.select("month_start", *DATABASE_KEY, *BILL_COLUMNS)
