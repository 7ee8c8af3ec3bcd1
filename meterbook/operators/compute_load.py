"""How warehouses are used over time.

Metering is summed per hour, day or week before any window runs, so a window holds one warehouse's
calendar and never its raw rows, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.amounts import add_credits, multiply_exact, total
from meterbook.functions.columns import evaluate_once
from meterbook.functions.periods import metering_usage_date
from meterbook.operators.bloom import apply_bloom_filter
from meterbook.operators.frames import WAREHOUSE_KEY
from meterbook.operators.usage import filter_active, aggregate_credits, daily_credits
from meterbook.sinks.scratch import materialize

# A day must pass the clipping limit by more than this, so that rounding noise removes none.
CLIP_TOLERANCE = 1e-6


def sessionize_activity(metering: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Each warehouse's runs of work in which no start is over ``gap_minutes`` after the last.

    No session can break within a time slot as long as the gap, so slots are totalled first and
    then chained.
    """
    slot = F.window("start_time", f"{gap_minutes} minutes")["start"].alias("slot")
    slots = (
        filter_active(metering)
        .select(*WAREHOUSE_KEY, "start_time", "credits_used", slot)
        .groupBy(*WAREHOUSE_KEY, "slot")
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("*").alias("intervals"),
            F.sum("credits_used").alias("credits"),
        )
    )
    timeline = Window.partitionBy(*WAREHOUSE_KEY).orderBy("slot")
    pause = F.col("first_start") - F.lag("last_start").over(timeline)
    breaks = slots.withColumn(
        "breaks", pause > F.make_dt_interval(mins=F.lit(gap_minutes))
    )
    so_far = timeline.rowsBetween(Window.unboundedPreceding, 0)
    return (
        breaks.withColumn("session", F.count_if("breaks").over(so_far))
        .groupBy(*WAREHOUSE_KEY, "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("intervals").alias("intervals"),
            F.sum("credits").alias("credits"),
        )
        .drop("session")
    )


def compute_peak_load(metering: DataFrame) -> DataFrame:
    """Each account's busiest hour of every day, and the warehouse that used most in it.

    A first scan finds the peak hours from account totals. The second filters for those hours
    before it totals warehouses, rather than totalling them for all twenty-four.
    """
    day = ["account", "usage_date"]
    hour = ["account", "usage_date", "peak_hour"]
    rows = filter_active(metering).select(
        *WAREHOUSE_KEY,
        metering_usage_date(),
        F.hour("start_time").alias("peak_hour"),
        "credits_used",
    )
    credits = F.sum("credits_used").alias("credits")
    peaks = materialize(
        rows.groupBy(*hour)
        .agg(credits)
        .groupBy(*day)
        .agg(
            F.sum("credits").alias("day_credits"),
            top_label_by_credits("peak_hour").alias("peak_hour"),
            F.max("credits").alias("peak_credits"),
        ),
        "peaks",
    )
    warehouses = (
        apply_bloom_filter(rows, peaks.select(F.xxhash64(*hour)), F.xxhash64(*hour))
        .groupBy(*hour, "warehouse_name")
        .agg(credits)
        .groupBy(*hour)
        .agg(
            F.count("*").alias("active_warehouses"),
            top_label_by_credits("warehouse_name").alias("top_warehouse"),
        )
    )
    return peaks.join(warehouses, hour).select(
        *peaks.columns, "active_warehouses", "top_warehouse"
    )


def top_label_by_credits(label: str) -> Column:
    """Aggregate: the ``label`` of the row with the most ``credits``, the least one on a tie."""
    return F.min(F.struct(-F.col("credits"), label))[label]


def build_customer_cohorts(metering: DataFrame) -> DataFrame:
    """Group customers by their first week of compute, and follow each group week by week."""
    warehouse_weeks = aggregate_credits(
        filter_active(metering), F.trunc(metering_usage_date(), "week").alias("week")
    )
    billable = F.when(names.workload("warehouse_name").isNotNull(), F.col("credits"))
    customer_weeks = (
        warehouse_weeks.groupBy(
            names.customer("warehouse_name").alias("customer"), "week"
        )
        .agg(F.sum(billable).alias("credits"))
        .filter(F.col("credits").isNotNull())
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer")))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = customer_weeks.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_customers"), F.sum("credits").alias("credits")
    )
    # Every member is active in its cohort's first week, so no later week has more.
    size = (
        F.max("active_customers")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size")
    )
    return cohorts.select(
        "cohort_week", "weeks_since", size, "active_customers", "credits"
    )


def detect_credit_spikes(
    metering: DataFrame, lookback_days: int = 28, least_days: int = 7, factor: float = 5
) -> DataFrame:
    """The days whose credits exceed ``factor`` times the median of the recent active days.

    A day is only judged if at least ``least_days`` of the ``lookback_days`` before it were active.
    """
    recent = (
        Window.partitionBy(*WAREHOUSE_KEY)
        .orderBy(F.unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    count = F.size("baseline")
    lower, upper = (F.get("baseline", F.shiftright(n, 1)) for n in (count - 1, count))
    days = (
        _get_active_days(metering)
        .withColumn("baseline", F.collect_list("credits").over(recent))
        .filter(count >= least_days)
        .withColumn("baseline", evaluate_once(F.sort_array("baseline")))
        .withColumns(
            {"baseline_days": count, "twice_median": add_credits(lower, upper)}
        )
    )
    twice_median = F.col("twice_median")
    spiked = multiply_exact(F.col("credits"), 2) > multiply_exact(twice_median, factor)
    return days.filter(spiked).select(
        *WAREHOUSE_KEY,
        "usage_date",
        "credits",
        "baseline_days",
        (twice_median.cast("double") / 2).alias("baseline_median"),
    )


def compute_clipped_baseline(metering: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Each warehouse's mean daily credits after clipping spike days until none is left.

    A round removes the days above the mean plus ``deviations`` standard deviations of those that
    remain. What remains is always the smallest days, so one running window gives the limit of
    every possible round, and one walk down from the largest day plays all rounds. No job is
    repeated, however many rounds there are.
    """
    smallest_first = Window.partitionBy(*WAREHOUSE_KEY).orderBy("credits")
    so_far = smallest_first.rowsBetween(Window.unboundedPreceding, 0)
    value = F.col("credits").cast("double")
    limit = (
        F.avg(value).over(so_far)
        + deviations * F.stddev_pop(value).over(so_far)
        + CLIP_TOLERANCE
    )
    days = _get_active_days(metering).select(
        *WAREHOUSE_KEY,
        "credits",
        F.row_number().over(so_far).alias("place"),
        limit.alias("limit"),
    )
    largest_first = F.sort_array(
        F.collect_list(F.struct("place", "credits", "limit")), asc=False
    )
    walks = days.groupBy(*WAREHOUSE_KEY).agg(largest_first.alias("days"))
    judged = walks.select(
        *WAREHOUSE_KEY, _clip_outliers("days").alias("clip"), "days"
    ).select(
        *WAREHOUSE_KEY, "clip.rounds", "clip.removed", F.posexplode("days.credits")
    )
    kept = F.col("pos") >= F.col("removed")
    credits = F.col("col")
    return judged.groupBy(*WAREHOUSE_KEY, "rounds").agg(
        F.count_if(kept).cast("int").alias("kept_days"),
        F.count_if(~kept).cast("int").alias("removed_days"),
        (F.sum(F.when(kept, credits)).cast("double") / F.count_if(kept)).alias(
            "baseline_credits"
        ),
        total(F.when(~kept, credits)).alias("removed_credits"),
    )


def _get_active_days(metering: DataFrame) -> DataFrame:
    return daily_credits(metering).filter(F.col("credits") > 0)


def _clip_outliers(days: str) -> Column:
    """Walk ``days`` from the largest down, counting the ``rounds`` and the days ``removed``."""

    def state(rounds: Column, removed: Column, limit: Column) -> Column:
        return F.struct(
            rounds.alias("rounds"), removed.alias("removed"), limit.alias("limit")
        )

    def step(walk: Column, day: Column) -> Column:
        value = day["credits"].cast("double")
        rounds = walk["rounds"]
        removed = walk["removed"]
        limit = walk["limit"]
        # A day that survives the current round is the largest of the next. If it survives that one
        # too, the clipping is over, which a null limit records.
        return (
            F.when(limit.isNull(), walk)
            .when(value > limit, state(rounds, removed + 1, limit))
            .when(value > day["limit"], state(rounds + 1, removed + 1, day["limit"]))
            .otherwise(state(rounds, removed, F.lit(None).cast("double")))
        )

    return F.aggregate(days, state(F.lit(0), F.lit(0), F.lit(float("inf"))), step)
