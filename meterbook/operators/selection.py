"""Select the accounts, databases and tables that a run processes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.periods import usage_date_in_period, starts_in_period
from meterbook.operators.costs import with_tenant_columns
from meterbook.operators.frames import DATABASE_KEY, union_by_name
from meterbook.settings import SYSTEM_DATABASES, SYSTEM_SCHEMAS, Period

# The status of an account that is included in a run.
STATUS_OK = "ok"


def has_database_list() -> Column:
    """Return whether an account's config explicitly lists at least one database."""
    return F.zeroifnull(F.array_size("selected")) > 0


def get_account_locations(account_config: DataFrame) -> DataFrame:
    """Return the ``env`` and ``region`` of each configured account."""
    return account_config.select(
        "account",
        names.parse_environment("account_key").alias("env"),
        names.region("account_key").alias("region"),
    )


def get_account_status(
    account_config: DataFrame,
    access_errors: DataFrame,
    usage_flags: DataFrame | None = None,
    all_databases: bool = True,
) -> DataFrame:
    """Return the run status of every account that is configured or has usage.

    ``status`` is the first match among ``unconfigured``, ``refused``, ``no_databases_listed``
    (only when ``all_databases`` is false), ``no_snapshot`` and ``ok``.

    ``usage_flags`` has an ``account`` column and boolean columns, including ``snapshot_rows``.
    Each flag is returned as a count of its true values. If omitted, the snapshot check is skipped.
    """
    status_inputs = [
        account_config.select("account", has_database_list().alias("has_list")),
        access_errors.select(
            "account", F.col("database_name").isNull().alias("refusal")
        ),
    ]
    flag_columns = (
        []
        if usage_flags is None
        else [c for c in usage_flags.columns if c != "account"]
    )
    status = (
        F.when(F.count("has_list") == 0, "unconfigured")
        .when(F.bool_or("refusal"), "refused")
        .when(~(F.bool_or("has_list") | F.lit(all_databases)), "no_databases_listed")
    )
    if usage_flags is not None:
        status_inputs.append(usage_flags)
        status = status.when(F.count_if("snapshot_rows") == 0, "no_snapshot")
    return (
        union_by_name(status_inputs)
        .groupBy("account")
        .agg(
            (F.count("refusal") < F.count("*")).alias("known"),
            status.otherwise(STATUS_OK).alias("status"),
            *(F.count_if(name).alias(name) for name in flag_columns),
        )
        .filter("known")
        .drop("known")
    )


def flag_usage_rows(
    storage: DataFrame, metering: DataFrame, run_date: date, period: Period
) -> DataFrame:
    """Flag whether each usage row is in the snapshot, or in the period's history or metering."""
    storage_flags = storage.select(
        "account",
        (F.col("usage_date") == run_date).alias("snapshot_rows"),
        usage_date_in_period(period).alias("history_rows"),
    )
    return union_by_name(
        [
            storage_flags,
            metering.select("account", starts_in_period(period).alias("metering_rows")),
        ]
    )


def select_databases(
    account_config: DataFrame,
    database_inventory: DataFrame | None,
    excluded: Sequence[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Return the distinct databases to process for the configured accounts.

    Uses the inventory, including dropped databases, minus the ``excluded`` names. Without an
    inventory, uses the configured database lists with no validation or exclusions.
    """
    if database_inventory is None:
        listed_databases = account_config.select(
            "account", F.explode("selected").alias("database_name")
        )
        return listed_databases.filter(F.col("database_name").isNotNull()).distinct()
    return (
        database_inventory.filter(~F.col("database_name").isin(list(excluded)))
        .join(account_config, "account", "left_semi")
        .select(*DATABASE_KEY)
        .distinct()
    )


def find_uncached_databases(databases: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return the databases with no cached ratio. A ratio of 0 counts as cached."""
    return databases.join(ratios, DATABASE_KEY, "left_anti")


def get_tenant_tables(
    table_inventory: DataFrame, databases: DataFrame | None = None
) -> DataFrame:
    """Return tables and views outside the system schemas, optionally limited to ``databases``."""
    tables = table_inventory.filter(~F.col("table_schema").isin(*SYSTEM_SCHEMAS))
    tables = tables.withColumnRenamed("table_catalog", "database_name")
    return (
        tables
        if databases is None
        else tables.join(databases, DATABASE_KEY, "left_semi")
    )


def build_tenant_directory(
    database_inventory: DataFrame, account_config: DataFrame
) -> DataFrame:
    """Derive each inventory database's location, tenant and warehouses from naming conventions."""
    databases = with_tenant_columns(database_inventory.select(*DATABASE_KEY).distinct())
    warehouse_columns = [
        names.build_warehouse_name("database_name", workload).alias(
            f"{workload.lower()}_warehouse"
        )
        for workload in names.WORKLOADS
    ]
    return databases.join(
        get_account_locations(account_config), "account", "left"
    ).select(
        *DATABASE_KEY, "env", "region", "customer", "account_type", *warehouse_columns
    )
