"""Shared grouping and join keys, and helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names are only unique within an account, so every key includes the account.
DATABASE_KEY = ["account", "database_name"]
WAREHOUSE_KEY = ["account", "warehouse_name"]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two DataFrames with the same columns."""
    signed_rows = union_by_name(
        [old_df.withColumn("side", F.lit(-1)), new_df.withColumn("side", F.lit(1))]
    )
    return (
        signed_rows.groupBy(*old_df.columns)
        .agg(F.sum("side").alias("net"))
        .filter("net != 0")
    )
