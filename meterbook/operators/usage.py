"""Base aggregations of storage and metering usage that all other operators build on.

Each is a single aggregation with map-side partial aggregation, so a heavily skewed database or
warehouse key contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import (
    bytes_to_gib_per_day,
    round_decimal,
    stored_bytes,
    total,
)
from meterbook.functions.periods import (
    usage_date_in_period,
    metering_usage_date,
    starts_in_period,
)
from meterbook.operators.frames import DATABASE_KEY, WAREHOUSE_KEY
from meterbook.operators.ranking import ranked
from meterbook.settings import Period

# Length of the warehouse name suffix used as the listing's sort key. Names end with the customer.
SUFFIX_LENGTH = 4


def measured(storage: DataFrame) -> DataFrame:
    """Return the storage rows where both byte counts are non-null."""
    return storage.filter(
        F.col("average_database_bytes").isNotNull()
        & F.col("average_failsafe_bytes").isNotNull()
    )


def filter_active(metering: DataFrame) -> DataFrame:
    """Return the metering rows with positive credit usage."""
    return metering.filter(F.col("credits_used") > 0)


def filter_metering_by_period(metering: DataFrame, period: Period) -> DataFrame:
    """Return the metering rows whose start time falls within the period.

    Parquet scans cannot push down predicates on ``TIMESTAMP_NTZ`` columns, so tables partitioned
    by ``usage_date`` are also filtered on that column to enable partition pruning.
    """
    filtered = metering.filter(starts_in_period(period))
    return (
        filtered.filter(usage_date_in_period(period))
        if "usage_date" in metering.columns
        else filtered
    )


def aggregate_storage(storage: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``stored_bytes`` by database and ``group_cols``; null if no row has both byte counts."""
    return storage.groupBy(*DATABASE_KEY, *group_cols).agg(
        F.sum(stored_bytes()).alias("stored_bytes")
    )


def aggregate_credits(metering: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count ``intervals`` and sum exact ``credits`` by warehouse and ``group_cols``.

    Null credits are treated as 0.
    """
    return metering.groupBy(*WAREHOUSE_KEY, *group_cols).agg(
        F.count("*").alias("intervals"), total("credits_used").alias("credits")
    )


def aggregate_daily_storage(storage: DataFrame) -> DataFrame:
    """Sum ``stored_bytes`` by database and day, excluding rows with a null byte count."""
    return aggregate_storage(measured(storage), "usage_date")


def daily_credits(metering: DataFrame) -> DataFrame:
    """Aggregate ``intervals`` and ``credits`` by warehouse and ``usage_date``."""
    return aggregate_credits(metering, metering_usage_date())


def get_storage_snapshot(storage: DataFrame, snapshot_date: date) -> DataFrame:
    """Return ``snapshot_gib``, including fail-safe, per database with a row on ``snapshot_date``."""
    totals = aggregate_storage(storage.filter(F.col("usage_date") == snapshot_date))
    return totals.select(
        *DATABASE_KEY, bytes_to_gib_per_day(F.col("stored_bytes")).alias("snapshot_gib")
    )


def compute_average_storage(storage: DataFrame, period: Period) -> DataFrame:
    """Compute ``avg_storage_gib`` over the period's calendar days, treating missing days as 0."""
    totals = aggregate_storage(storage.filter(usage_date_in_period(period)))
    avg_gib = bytes_to_gib_per_day(F.col("stored_bytes"), period.days)
    return totals.select(*DATABASE_KEY, avg_gib.alias("avg_storage_gib"))


def list_warehouse_credits(metering: DataFrame, period: Period) -> DataFrame:
    """Return rounded credits per warehouse, ranked by name suffix within each account."""
    credits = (
        filter_metering_by_period(metering, period)
        .groupBy(*WAREHOUSE_KEY)
        .agg(round_decimal(F.sum("credits_used")).alias("credits"))
        .withColumn("suffix", F.right("warehouse_name", F.lit(SUFFIX_LENGTH)))
    )
    return ranked(credits, ["account"], ["suffix", "warehouse_name"])
