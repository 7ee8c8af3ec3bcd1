"""Billing reports for finance. ``costs`` is always the output of ``compute_database_costs``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.amounts import (
    GIB,
    AMOUNT_TYPE,
    INTEGER_DECIMAL_TYPE,
    add_credits,
    multiply_exact,
    round_decimal,
    share,
    total,
    integer_divide,
)
from meterbook.functions.periods import calendar_day, usage_date_in_period
from meterbook.functions.pricing import GIB_PER_STORAGE_PRICE, uncompressed_gib
from meterbook.operators import selection
from meterbook.operators.costs import (
    BILL_COLUMNS,
    attributed,
    bill_aggregates,
    compute_monthly_costs,
    with_bill_columns,
    with_workload_and_database,
)
from meterbook.operators.frames import DATABASE_KEY, union_by_name
from meterbook.operators.ranking import top_n_per_group, ranked
from meterbook.operators.usage import (
    compute_average_storage,
    aggregate_credits,
    daily_credits,
    filter_metering_by_period,
    aggregate_storage,
)
from meterbook.settings import LIST_PRICES, Period, Prices
from meterbook.sinks.scratch import materialize


def build_customer_invoices(costs: DataFrame) -> DataFrame:
    """Build each customer's invoice by summing the rounded database amounts across accounts."""
    return costs.groupBy("customer").agg(
        F.count_distinct("account").alias("account_count"),
        F.count("*").alias("database_count"),
        *(F.sum(name).alias(name) for name in BILL_COLUMNS),
    )


def roll_up_costs(costs: DataFrame, account_config: DataFrame) -> DataFrame:
    """Roll up configured accounts by env, region and account type, with the level in ``depth``."""
    levels = ["env", "region", "account_type"]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    costs_with_location = costs.join(
        selection.get_account_locations(account_config), "account"
    )
    totals = costs_with_location.rollup(*levels).agg(depth, *bill_aggregates())
    return totals.select("depth", *(name for name in totals.columns if name != "depth"))


def get_top_databases_by_cost(costs: DataFrame, n: int = 10) -> DataFrame:
    """Return each account's ``n`` most expensive databases and their share of its cost."""
    costs = materialize(costs.select(*DATABASE_KEY, "cost"), "costs")
    top_databases = top_n_per_group(
        costs, ["account"], [F.desc("cost"), "database_name"], n
    )
    account_totals = costs.groupBy("account").agg(F.sum("cost").alias("account_cost"))
    account_share = share(F.col("cost"), F.col("account_cost")).alias("account_share")
    return top_databases.join(account_totals, "account").select(
        "account", "position", "database_name", "cost", account_share
    )


def compute_cost_concentration(costs: DataFrame) -> DataFrame:
    """Rank customers by descending cost, with their cumulative share of the total."""
    customer_totals = costs.groupBy("customer").agg(F.sum("cost").alias("cost"))
    running_total = F.col("running_total")
    return ranked(
        customer_totals, [], [F.desc("cost"), "customer"], amount="cost"
    ).select(
        "customer",
        "position",
        "cost",
        running_total.alias("running_cost"),
        share(running_total, F.col("group_total")).alias("running_share"),
    )


def compare_month_over_month(
    storage: DataFrame, metering: DataFrame, month: Period, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compare each database's bill for a calendar month with that of the previous month."""
    comparison_period = Period(Period.month_before(month.start).start, month.end)
    bills = compute_monthly_costs(storage, metering, comparison_period, prices)
    is_current = F.col("month_start") == month.start

    def monthly_delta(amount: Column) -> Column:
        return F.sum(F.when(is_current, amount).otherwise(-amount))

    presence = (
        F.when(F.bool_and(is_current), "new")
        .when(F.bool_or(is_current), "both")
        .otherwise("gone")
    )
    return bills.groupBy(*DATABASE_KEY).agg(
        presence.alias("presence"),
        F.sum(F.when(~is_current, F.col("cost"))).alias("previous_cost"),
        F.sum(F.when(is_current, F.col("cost"))).alias("cost"),
        monthly_delta(F.col("cost")).alias("cost_change"),
        monthly_delta(F.col("avg_storage_gib")).alias("storage_change_gib"),
        monthly_delta(F.col("spm_credits") + F.col("int_credits")).alias(
            "credits_change"
        ),
    )


def allocate_shared_credits(
    storage: DataFrame,
    metering: DataFrame,
    period: Period,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Allocate each account's unattributed warehouse cost to its databases, pro rata by cost.

    Uses the largest remainder method: shares are rounded down and the leftover cents go to the
    largest remainders, so each account's shares sum exactly to its shared cost pool.
    """
    warehouses = materialize(
        aggregate_credits(filter_metering_by_period(metering, period)), "warehouses"
    )
    totals = aggregate_storage(storage.filter(usage_date_in_period(period))).join(
        attributed(warehouses), DATABASE_KEY, "left"
    )
    costs = materialize(
        with_bill_columns(totals, period.days, prices).select(*DATABASE_KEY, "cost"),
        "costs",
    )
    unattributed_warehouses = (
        with_workload_and_database(warehouses)
        .join(costs, DATABASE_KEY, "left")
        .filter(F.col("workload").isNull() | F.col("cost").isNull())
    )

    eligible_databases = costs.filter(F.col("cost") > 0)
    cost_pool = round_decimal(
        multiply_exact(F.greatest(total("credits"), F.lit(0)), prices.credit)
    )
    account_totals = (
        union_by_name(
            [unattributed_warehouses.select("account", "credits"), eligible_databases]
        )
        .groupBy("account")
        .agg(
            _to_cents(cost_pool).alias("pool"), _to_cents(F.sum("cost")).alias("basis")
        )
    )
    numerator = F.col("pool") * _to_cents(F.col("cost"))
    basis = F.col("basis")
    allocations = eligible_databases.join(account_totals, "account").select(
        *DATABASE_KEY,
        "cost",
        "basis",
        integer_divide(numerator, basis).alias("whole_cents"),
        (numerator % basis).alias("remainder"),
    )

    # An account's remainders sum to its basis times the number of leftover cents.
    ranked_allocations = ranked(
        allocations,
        ["account"],
        [F.desc("remainder"), "database_name"],
        amount="remainder",
    )
    extra_cent = (F.col("position") * basis <= F.col("group_total")).cast("int")
    shared_cost = ((F.col("whole_cents") + extra_cent) / 100).cast(AMOUNT_TYPE)
    return ranked_allocations.select(
        *DATABASE_KEY,
        F.col("cost").alias("direct_cost"),
        shared_cost.alias("shared_cost"),
        (F.col("cost") + shared_cost).alias("total_cost"),
    )


def compute_daily_accrual(
    storage: DataFrame,
    metering: DataFrame,
    period: Period,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute each billed database's unrounded daily cost and running total over the period."""
    daily_storage = aggregate_storage(
        storage.filter(usage_date_in_period(period)), "usage_date"
    )
    daily_metering = attributed(
        daily_credits(filter_metering_by_period(metering, period)), by=["usage_date"]
    )

    def collect_daily_map(df: DataFrame, amount: Column, output_col: str) -> DataFrame:
        """Collect a date-to-amount map per database, with at most one entry per day."""
        entries = F.collect_list(F.struct("usage_date", amount))
        return df.groupBy(*DATABASE_KEY).agg(
            F.map_from_entries(entries).alias(output_col)
        )

    day_credits = add_credits(F.zeroifnull("spm_credits"), F.zeroifnull("int_credits"))
    usage_maps = collect_daily_map(
        daily_storage, F.col("stored_bytes").cast("double") / GIB, "storage_gib"
    ).join(
        collect_daily_map(daily_metering, day_credits, "credits"), DATABASE_KEY, "left"
    )
    date_spine = F.explode(
        F.sequence(calendar_day(period.start), calendar_day(period.end))
    )
    daily_usage = usage_maps.withColumn("usage_date", date_spine).select(
        *DATABASE_KEY,
        "usage_date",
        *(
            F.zeroifnull(F.try_element_at(name, "usage_date")).alias(name)
            for name in ("storage_gib", "credits")
        ),
    )
    day_cost = (
        F.col("credits").cast("double") * prices.credit
        + F.col("storage_gib") / period.days / GIB_PER_STORAGE_PRICE * prices.storage
    )
    running_window = Window.partitionBy(*DATABASE_KEY).orderBy("usage_date")
    return daily_usage.withColumn("day_cost", day_cost).withColumn(
        "running_cost", F.sum("day_cost").over(running_window)
    )


def summarize_compression(
    storage: DataFrame, ratios: DataFrame, period: Period
) -> DataFrame:
    """Summarize each customer's storage with and without a cached compression ratio.

    The uncompressed (text) size only includes databases that have a ratio.
    """
    databases = compute_average_storage(storage, period).join(
        ratios, DATABASE_KEY, "left"
    )
    avg_gib = F.zeroifnull("avg_storage_gib")
    ratio = F.col("ratio")
    # Sum as decimals so that the total does not depend on row order.
    total_uncompressed = total(uncompressed_gib(ratio, avg_gib).cast(AMOUNT_TYPE))
    total_covered = total(F.when(ratio.isNotNull(), avg_gib))
    return databases.groupBy(names.customer("database_name").alias("customer")).agg(
        F.count("*").alias("database_count"),
        total_covered.alias("covered_gib"),
        total(F.when(ratio.isNull(), avg_gib)).alias("uncovered_gib"),
        total_uncompressed.cast("double").alias("uncompressed_gib"),
        share(total_uncompressed, total_covered).alias("effective_ratio"),
    )


def allocate_table_storage_costs(
    table_sizes: DataFrame, avg_storage: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Allocate each database's average storage and its cost to its tables, pro rata by text size.

    ``table_sizes`` must cover whole databases, and ``avg_storage`` holds their mean storage.
    The allocation assumes that all tables in a database compress equally well, so nothing is
    rounded. If no table has any text, all storage goes to one row with a null ``table_id``.
    """
    table_bytes = F.zeroifnull("estimated_bytes")
    totals = table_sizes.groupBy(*DATABASE_KEY).agg(
        F.sum(table_bytes).alias("database_bytes")
    )
    databases = avg_storage.join(totals, DATABASE_KEY, "left")
    table_share = F.zeroifnull(share(table_bytes, F.col("database_bytes")))
    allocations = [
        table_sizes.join(databases, DATABASE_KEY).withColumn("part", table_share),
        databases.filter(F.zeroifnull("database_bytes") == 0).withColumn(
            "part", F.lit(1.0)
        ),
    ]
    storage_gib = F.col("part") * F.zeroifnull("avg_storage_gib").cast("double")
    return union_by_name(allocations).select(
        "table_id",
        *DATABASE_KEY,
        F.col("part").alias("database_share"),
        storage_gib.alias("storage_gib"),
        (storage_gib / GIB_PER_STORAGE_PRICE * prices.storage).alias("storage_cost"),
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast(INTEGER_DECIMAL_TYPE)
