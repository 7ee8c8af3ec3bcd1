"""Time-series analysis of storage per database.

Rows are aggregated by day or week before any window function runs, so each window partition is
bounded by one database's date range rather than by its raw row count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterbook.functions.amounts import bytes_to_gib_per_day, share, stored_bytes
from meterbook.functions.periods import calendar_day, usage_date_in_period
from meterbook.operators.costs import with_workload_and_database
from meterbook.operators.frames import DATABASE_KEY, WAREHOUSE_KEY, union_by_name
from meterbook.operators.usage import (
    filter_active,
    measured,
    filter_metering_by_period,
    get_storage_snapshot,
    aggregate_storage,
)
from meterbook.settings import Period


def find_history_gaps(storage: DataFrame) -> DataFrame:
    """Find gaps between measured days in the storage history. Averages count these days as zero.

    Measured days are shuffled as bitmaps of 64 days per row. Only the first and last day of each
    island of consecutive days are unpacked, and a gap lies between one island and the next.
    """
    epoch_day = F.unix_date("usage_date")
    day_bitmaps = (
        measured(storage)
        .groupBy(*DATABASE_KEY, (epoch_day - F.pmod(epoch_day, 64)).alias("day_zero"))
        .agg(F.expr("bit_or(1L << pmod(unix_date(usage_date), 64))").alias("bits"))
        .repartition(*DATABASE_KEY)
    )
    island_boundaries = (
        day_bitmaps.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .withColumns(
            {
                "usage_date": F.date_from_unix_date(F.col("day_zero") + F.col("bit")),
                "is_first": F.expr("bit_get(bits & ~(bits << 1), bit) = 1"),
                "is_last": F.expr("bit_get(bits & ~(bits >>> 1), bit) = 1"),
            }
        )
        .filter("is_first or is_last")
    )
    next_island_start = F.when(
        F.col("is_last"), F.lead("usage_date").over(_database_window())
    )
    return island_boundaries.select(
        *DATABASE_KEY,
        F.date_add("usage_date", 1).alias("gap_start"),
        F.date_sub(next_island_start, 1).alias("gap_end"),
        (F.datediff(next_island_start, "usage_date") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def compute_gap_filled_average(storage: DataFrame, period: Period) -> DataFrame:
    """Compute the period's average storage with and without forward-filling gaps."""
    day_after_period = F.date_add(calendar_day(period.end), 1)
    # Clamp dates after the period to a single day, since it only matters whether any exist.
    daily_storage = aggregate_storage(
        measured(storage), F.least("usage_date", day_after_period).alias("usage_date")
    )
    fill_start = F.greatest(F.date_add("usage_date", 1), calendar_day(period.start))
    filled_days = F.datediff(F.lead("usage_date").over(_database_window()), fill_start)
    weighted_storage = daily_storage.withColumns(
        {
            "measured": usage_date_in_period(period).cast("int"),
            "filled": F.greatest(filled_days, F.lit(0)),
        }
    )
    daily_bytes = F.col("stored_bytes")
    weight = F.col("measured") + F.col("filled")
    return (
        weighted_storage.filter(weight > 0)
        .groupBy(*DATABASE_KEY)
        .agg(
            F.sum("measured").cast("int").alias("measured_days"),
            F.sum("filled").cast("int").alias("filled_days"),
            bytes_to_gib_per_day(
                F.sum(daily_bytes * F.col("measured")), period.days
            ).alias("avg_storage_gib"),
            bytes_to_gib_per_day(F.sum(daily_bytes * weight), period.days).alias(
                "filled_avg_gib"
            ),
        )
    )


def find_storage_outside_lifetime(
    storage: DataFrame, database_inventory: DataFrame
) -> DataFrame:
    """Find storage charged on days when the database did not exist according to the inventory.

    Creation events and storage days are unioned into one timeline. A day is covered if a lifetime
    starts on or before it and ends after it. A running maximum of the end dates checks this
    without a range join between days and lifetimes.
    """
    open_end_date = F.date_add(calendar_day(date.max), 1)
    lifetimes = database_inventory.select(
        *DATABASE_KEY,
        F.col("created_on").alias("usage_date"),
        F.coalesce("dropped_on", open_end_date).alias("lasts_until"),
    )
    charges = storage.select(
        *DATABASE_KEY, "usage_date", F.zeroifnull(stored_bytes()).alias("bytes")
    )
    timeline = (
        union_by_name([lifetimes, charges])
        .groupBy(*DATABASE_KEY, "usage_date")
        .agg(F.max("lasts_until").alias("lasts_until"), F.sum("bytes").alias("bytes"))
        .withColumn("covered_until", F.max("lasts_until").over(_database_window()))
    )
    usage_date = F.col("usage_date")
    outside_lifetime = F.col("bytes").isNotNull() & (
        usage_date >= F.coalesce("covered_until", usage_date)
    )
    return (
        timeline.groupBy(*DATABASE_KEY)
        .agg(
            (F.count("lasts_until") > 0).alias("in_inventory"),
            F.min(F.when(outside_lifetime, usage_date)).alias("first_day"),
            F.max(F.when(outside_lifetime, usage_date)).alias("last_day"),
            F.count_if(outside_lifetime).cast("int").alias("day_count"),
            bytes_to_gib_per_day(F.sum(F.when(outside_lifetime, F.col("bytes")))).alias(
                "gib_days"
            ),
        )
        .filter(F.col("day_count") > 0)
    )


def find_idle_databases(
    storage: DataFrame,
    metering: DataFrame,
    run_date: date,
    idle_threshold_days: int = 30,
) -> DataFrame:
    """Find databases with storage but no warehouse activity for more than ``idle_threshold_days``."""
    warehouse_activity = (
        filter_active(filter_metering_by_period(metering, Period(date.min, run_date)))
        .groupBy(*WAREHOUSE_KEY)
        .agg(F.max("start_time").cast("date").alias("last_day"))
    )
    last_active = F.max(F.when(F.col("workload").isNotNull(), F.col("last_day")))
    workload_activity = with_workload_and_database(warehouse_activity)
    database_activity = workload_activity.groupBy(*DATABASE_KEY).agg(
        last_active.alias("last_active")
    )
    return (
        get_storage_snapshot(storage, run_date)
        .filter(F.col("snapshot_gib") > 0)
        .join(database_activity, DATABASE_KEY, "left")
        .withColumn("idle_days", F.datediff(F.lit(run_date), "last_active"))
        .filter(
            F.col("idle_days").isNull() | (F.col("idle_days") > idle_threshold_days)
        )
    )


def compute_weekly_growth(storage: DataFrame) -> DataFrame:
    """Compute average storage, week-over-week change and fail-safe share per Monday-Sunday week."""
    week_start = F.trunc("usage_date", "week").alias("week_start")
    total_bytes = F.sum(stored_bytes())
    failsafe_bytes = F.sum(F.col("average_failsafe_bytes").cast("decimal(20,0)"))
    weekly_storage = (
        measured(storage)
        .groupBy(*DATABASE_KEY, week_start)
        .agg(
            bytes_to_gib_per_day(total_bytes, days=7).alias("avg_storage_gib"),
            share(failsafe_bytes, total_bytes).alias("failsafe_share"),
        )
    )
    week_window = _database_window("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    change_gib = F.col("avg_storage_gib") - F.lag("avg_storage_gib").over(week_window)
    return weekly_storage.select(
        *DATABASE_KEY,
        "week_start",
        "avg_storage_gib",
        F.when(is_consecutive_week, change_gib).alias("change_gib"),
        "failsafe_share",
    )


def _database_window(date_col: str = "usage_date") -> WindowSpec:
    return Window.partitionBy(*DATABASE_KEY).orderBy(date_col)
