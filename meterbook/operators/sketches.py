"""Approximate aggregations using fixed-size sketches that can be merged across tasks and days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.periods import metering_usage_date
from meterbook.operators.usage import filter_active

# 2^14 registers: at most 16 KiB per sketch, and a standard error of about 0.8%.
SKETCH_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

DAILY_SKETCHES_SCHEMA = {
    "account": "string",
    "usage_date": "date",
    "warehouses": "binary",
    "month_start": "date",
}


def build_daily_warehouse_sketches(metering: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active warehouses per account and day.

    Merging sketches is idempotent, so late-arriving or duplicate rows can be sketched separately
    and appended.
    """
    return (
        filter_active(metering)
        .groupBy("account", metering_usage_date())
        .agg(
            F.hll_sketch_agg(F.xxhash64("warehouse_name"), SKETCH_PRECISION).alias(
                "warehouses"
            )
        )
        .withColumn("month_start", F.trunc("usage_date", "month"))
    )


def estimate_active_warehouse_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active warehouses per account by day, week and month from daily sketches."""
    start_by_grain = {
        "day": F.col("usage_date"),
        "week": F.trunc("usage_date", "week"),
        "month": F.col("month_start"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        sketches.select("account", "warehouses", F.inline(F.array(*periods)))
        .groupBy("account", "grain", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("warehouses")).alias(
                "active_warehouses"
            )
        )
    )


def estimate_credit_quantiles(metering: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 credits per metering interval, by account and workload."""
    workload = F.coalesce(names.workload("warehouse_name"), F.lit("OTHER")).alias(
        "workload"
    )
    quantiles = F.percentile_approx(
        F.col("credits_used").cast("double"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        metering.filter(F.col("credits_used").isNotNull())
        .groupBy("account", workload)
        .agg(
            F.count("*").alias("intervals"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
