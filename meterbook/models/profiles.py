"""Warehouse load profiles: credit usage per time slot, normalised by total usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.operators.compute_load import top_label_by_credits
from meterbook.operators.frames import WAREHOUSE_KEY
from meterbook.operators.usage import filter_active, aggregate_credits


def build_load_profiles(metering: DataFrame, slot: Column, num_slots: int) -> DataFrame:
    """Return each active warehouse's ``peak_slot`` and ``profile`` (share of credits per slot).

    ``slot`` must map each metering row to an index in ``[0, num_slots)``.
    """
    slot_credits = F.col("credits").cast("double")
    warehouses = (
        aggregate_credits(filter_active(metering), slot.alias("slot"))
        .groupBy(*WAREHOUSE_KEY)
        .agg(
            top_label_by_credits("slot").alias("peak_slot"),
            F.sum("credits").cast("double").alias("all_slots"),
            F.map_from_entries(F.collect_list(F.struct("slot", slot_credits))).alias(
                "by_slot"
            ),
        )
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(num_slots - 1)),
        lambda slot_index: F.zeroifnull(F.try_element_at("by_slot", slot_index))
        / F.col("all_slots"),
    )
    return warehouses.select(*WAREHOUSE_KEY, "peak_slot", profile.alias("profile"))
