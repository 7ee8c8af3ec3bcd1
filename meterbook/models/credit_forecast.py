"""Forecast each warehouse's daily credits for the coming week from its own history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.amounts import total
from meterbook.functions.periods import usage_date_in_period
from meterbook.operators.frames import WAREHOUSE_KEY
from meterbook.operators.usage import daily_credits, filter_metering_by_period
from meterbook.settings import Period

FORECAST_DAY_OFFSETS = range(7)

# Exponential decay factor applied per week of history.
WEEKLY_DECAY = 0.85

# Daily credits are capped at this multiple of the warehouse's median over active days.
SPIKE_CAP = 4.0

# Prior weights, in days, for shrinking the day-type and day-of-week means towards a broader mean.
KIND_PRIOR_DAYS = 1.0
WEEKDAY_PRIOR_DAYS = 12.0


def forecast_credits(metering: DataFrame, run_date: date) -> DataFrame:
    """Return predicted and actual credits from ``run_date`` on, for last month's warehouses.

    Each prediction is the recency-weighted mean for that day of the week since the warehouse first
    ran, with idle days included and spikes capped. Because each day of the week has few
    observations, its mean is shrunk towards the mean for its day type (working day or weekend),
    which is in turn shrunk towards the overall mean. Rows on or after ``run_date`` are used only
    for ``actual_credits``.
    """
    period = Period.before(run_date + timedelta(days=len(FORECAST_DAY_OFFSETS)))
    totals = _weekday_totals(
        daily_credits(filter_metering_by_period(metering, period)), run_date
    )
    weekend_offsets = [
        offset
        for offset in FORECAST_DAY_OFFSETS
        if (run_date + timedelta(offset)).weekday() >= 5
    ]
    workday_offsets = [
        offset for offset in FORECAST_DAY_OFFSETS if offset not in weekend_offsets
    ]
    means = totals.withColumn(
        "any_day", _smoothed_mean(FORECAST_DAY_OFFSETS)
    ).withColumns(
        {
            "weekend_day": _smoothed_mean(
                weekend_offsets, F.col("any_day"), KIND_PRIOR_DAYS
            ),
            "working_day": _smoothed_mean(
                workday_offsets, F.col("any_day"), KIND_PRIOR_DAYS
            ),
        }
    )

    def forecast_day(offset: int) -> Column:
        day_type_mean = F.col(
            "weekend_day" if offset in weekend_offsets else "working_day"
        )
        return F.struct(
            F.lit(run_date + timedelta(offset)).alias("usage_date"),
            F.col(f"actual_{offset}").alias("actual_credits"),
            _smoothed_mean([offset], day_type_mean, WEEKDAY_PRIOR_DAYS).alias(
                "predicted_credits"
            ),
        )

    return means.select(
        *WAREHOUSE_KEY, F.inline(F.array(*map(forecast_day, FORECAST_DAY_OFFSETS)))
    )


def _weekday_totals(daily_usage: DataFrame, run_date: date) -> DataFrame:
    """Sum weighted credits (``used_*``) and days (``seen_*``) per warehouse and day of the week."""
    age = F.datediff(F.lit(run_date), "usage_date")
    history = daily_usage.withColumns(
        {
            "age": age,
            "ahead": F.pmod(-age, F.lit(len(FORECAST_DAY_OFFSETS))),
            "used": F.when(
                (age > 0) & (F.col("credits") > 0), F.col("credits").cast("double")
            ),
        }
    )
    age, credits_used = F.col("age"), F.col("used")
    cap = SPIKE_CAP * F.median(credits_used).over(Window.partitionBy(*WAREHOUSE_KEY))
    weight = F.pow(WEEKLY_DECAY, F.floor((age - 1) / len(FORECAST_DAY_OFFSETS)))
    totals = (
        history.withColumn("used", F.least(F.zeroifnull(credits_used), cap) * weight)
        .groupBy(*WAREHOUSE_KEY)
        .agg(
            F.bool_or(usage_date_in_period(Period.month_before(run_date))).alias(
                "recent"
            ),
            F.max(age).alias("span"),
            *(
                total(F.when(F.col("ahead") == n, credits_used)).alias(f"used_{n}")
                for n in FORECAST_DAY_OFFSETS
            ),
            *(
                total(F.when(age == -n, F.col("credits"))).alias(f"actual_{n}")
                for n in FORECAST_DAY_OFFSETS
            ),
        )
    )

    def weighted_day_count(offset: int) -> Column:
        num_weeks = F.floor((F.col("span") + offset) / len(FORECAST_DAY_OFFSETS))
        return (1 - F.pow(WEEKLY_DECAY, num_weeks)) / (1 - WEEKLY_DECAY)

    return totals.filter("recent").withColumns(
        {f"seen_{n}": weighted_day_count(n) for n in FORECAST_DAY_OFFSETS}
    )


def _smoothed_mean(
    day_offsets: Sequence[int],
    prior_mean: Column | float = 0.0,
    prior_days: float = 0.0,
) -> Column:
    weighted_credits = sum(
        (F.col(f"used_{n}") for n in day_offsets), F.lit(prior_mean) * prior_days
    )
    weighted_days = sum((F.col(f"seen_{n}") for n in day_offsets), F.lit(prior_days))
    return weighted_credits / weighted_days
