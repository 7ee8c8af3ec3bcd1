"""Billing queries by database, customer, region and time, calculated from usage data only."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterbook.jobs.cost_history import backfill_costs
from meterbook.operators import billing
from meterbook.operators.costs import compute_database_costs
from meterbook.operators.requests import compute_request_totals
from meterbook.operators.selection import get_tenant_tables
from meterbook.operators.sizing import filter_fully_readable, table_sizes
from meterbook.operators.usage import compute_average_storage
from meterbook.plans import BILLING_MONTH, RUN_DATE
from meterbook.settings import LIST_PRICES, Period, Prices
from meterbook.sinks.scratch import materialize, create_scratch_folder
from meterbook.sources.inputs import Inputs


def database_month_cost(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute the cost of each database with storage in the period, without sampling or state."""
    return compute_database_costs(*_load_usage(spark, data_dir), period, prices)


def customer_invoices(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Build one invoice per customer across all accounts and databases."""
    return billing.build_customer_invoices(
        database_month_cost(spark, data_dir, period, prices)
    )


def cost_rollup(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Roll up costs by environment, region and account type, with subtotals and a grand total."""
    costs = database_month_cost(spark, data_dir, period, prices)
    return billing.roll_up_costs(
        costs, Inputs.from_folder(spark, data_dir).account_config
    )


def top_cost_databases(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Return the ten most expensive databases in each account."""
    return billing.get_top_databases_by_cost(
        database_month_cost(spark, data_dir, period, prices)
    )


def customer_cost_concentration(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Rank all customers by cost and compute their cumulative share of the total."""
    return billing.compute_cost_concentration(
        database_month_cost(spark, data_dir, period, prices)
    )


def monthly_cost_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Backfill costs for all completed months into a history table partitioned by month."""
    scratch_dir = create_scratch_folder(spark, "cost-history")
    return backfill_costs(
        *_load_usage(spark, data_dir), scratch_dir, run_date, prices=prices
    )


def month_over_month_cost(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compare last month's costs with the prior month's, including new and removed databases."""
    return billing.compare_month_over_month(
        *_load_usage(spark, data_dir), Period.month_before(run_date), prices
    )


def requested_period_totals(
    spark: SparkSession, data_dir: str, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compute per-account totals for all valid report requests in a single run."""
    inputs = Inputs.from_folder(spark, data_dir)
    return compute_request_totals(
        inputs.report_requests,
        inputs.account_config,
        *_load_usage(spark, data_dir),
        prices,
    )


def shared_credit_allocation(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Add each database's share of its account's unattributed warehouse cost to its direct cost.

    The allocation is exact to the cent.
    """
    return billing.allocate_shared_credits(
        *_load_usage(spark, data_dir), period, prices
    )


def daily_cost_accrual(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute each database's daily and cumulative cost over the period."""
    return billing.compute_daily_accrual(*_load_usage(spark, data_dir), period, prices)


def customer_compression_summary(
    spark: SparkSession, data_dir: str, period: Period = BILLING_MONTH
) -> DataFrame:
    """Summarize stored size, uncompressed size and storage with no cached ratio per customer."""
    inputs = Inputs.from_folder(spark, data_dir)
    return billing.summarize_compression(
        inputs.storage_usage, inputs.ratio_cache, period
    )


def table_storage_costs(
    spark: SparkSession,
    data_dir: str,
    period: Period = BILLING_MONTH,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Allocate the storage cost of each fully readable database across its tables."""
    inputs = Inputs.from_folder(spark, data_dir)
    errors = inputs.access_errors
    tables = filter_fully_readable(get_tenant_tables(inputs.table_inventory), errors)
    sizes = materialize(table_sizes(tables, errors, inputs.content), "sizes")
    avg_storage = materialize(
        compute_average_storage(inputs.storage_usage, period), "averages"
    )
    return billing.allocate_table_storage_costs(
        sizes, filter_fully_readable(avg_storage, errors), prices
    )


def _load_usage(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs.from_folder(spark, data_dir)
    return inputs.storage_usage, inputs.warehouse_metering
