"""Forecast each database's storage size with a least-squares linear trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import GIB, INTEGER_DECIMAL_TYPE, share
from meterbook.operators.frames import DATABASE_KEY
from meterbook.operators.usage import aggregate_daily_storage


def forecast_storage(
    storage: DataFrame, run_date: date, target_date: date, min_days: int = 7
) -> DataFrame:
    """Fit each database's daily growth before ``run_date`` and forecast its ``target_date`` size.

    Missing days are skipped rather than treated as zero, and a database needs at least
    ``min_days`` observed days. The five regression sums are exact integers, which avoids
    floating-point cancellation and gives a constant size a slope of exactly 0.
    """
    daily_storage = aggregate_daily_storage(
        storage.filter(F.col("usage_date") < run_date)
    )
    # Use the target date as day 0, so that the intercept is the forecast.
    x = F.datediff("usage_date", F.lit(target_date)).cast(INTEGER_DECIMAL_TYPE)
    y = F.col("stored_bytes")
    n = F.count("*")
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    denominator = n * sum_xx - sum_x * sum_x
    slope = share(n * sum_xy - sum_x * sum_y, denominator) / GIB
    intercept = share(sum_y * sum_xx - sum_x * sum_xy, denominator) / GIB
    return (
        daily_storage.groupBy(*DATABASE_KEY)
        .agg(
            n.cast("int").alias("observed_days"),
            slope.alias("growth_gib_per_day"),
            F.greatest(intercept, F.lit(0.0)).alias("forecast_gib"),
        )
        .filter(F.col("observed_days") >= min_days)
    )
