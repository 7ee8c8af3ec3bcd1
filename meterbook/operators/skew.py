"""Salted joins and group aggregations that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.columns import set_bit_positions, single_bit_mask

# Number of salt buckets per key. A 64-bit bitmask tracks which buckets are in use.
_NUM_SALTS = 64


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-``key`` aggregates to each row without shuffling a key's rows to one partition.

    The aggregates are combined map-side and joined back on the key and a salt derived from
    ``salt_by``. Rows with a null key and groups that fail ``having`` are dropped.
    """
    salted = _with_salt(df, salt_by)
    group_totals = salted.groupBy(key).agg(_salt_bitmask(), *aggregates)
    if having is not None:
        group_totals = group_totals.filter(having)
    return salted.join(_explode_salts(group_totals), [key, "salt"]).drop("salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table unique on ``key``, using a salt derived from ``salt_by``.

    Each lookup row is replicated only for the salts its key uses, so rare keys add no overhead.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    salted = _with_salt(df, salt_by)
    lookup_with_salts = (
        salted.groupBy(*join_keys).agg(_salt_bitmask()).join(lookup, join_keys)
    )
    return salted.join(
        _explode_salts(lookup_with_salts), [*join_keys, "salt"], how
    ).drop("salt")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALTS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(single_bit_mask(F.col("salt"))).alias("salts")


def _explode_salts(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", F.explode(set_bit_positions(F.col("salts")))).drop(
        "salts"
    )
