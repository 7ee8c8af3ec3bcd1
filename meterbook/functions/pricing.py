"""Expressions for the pricing formula and its rounded usage inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.functions.amounts import (
    AMOUNT_TYPE,
    bytes_to_gib_per_day,
    round_decimal,
    round_double,
)
from meterbook.settings import Prices

# Number of GiB in one storage pricing unit.
GIB_PER_STORAGE_PRICE = 1000


def round_billed_credits(credits: Column | str) -> Column:
    """Round an exact credit total to two decimal places for billing, treating null as 0."""
    return round_decimal(F.zeroifnull(credits))


def cost(
    avg_gib: Column, spm_credits: Column, int_credits: Column, prices: Prices
) -> Column:
    """Return the compute plus storage cost of pre-rounded usage as an unrounded double.

    The order of the floating-point operations matters: reordering can change the result by a cent.
    """
    compute_cost = (
        spm_credits.cast("double") + int_credits.cast("double")
    ) * prices.credit
    return (
        compute_cost + (avg_gib.cast("double") / GIB_PER_STORAGE_PRICE) * prices.storage
    )


def build_bill_columns(
    total_bytes_col: str,
    spm_total_col: str,
    int_total_col: str,
    days: Column | int,
    prices: Prices,
) -> dict[str, Column]:
    """Build a database's four billing columns from its exact period totals, keyed by name."""
    avg_gib = bytes_to_gib_per_day(F.zeroifnull(total_bytes_col), days)
    spm_credits = round_billed_credits(spm_total_col)
    int_credits = round_billed_credits(int_total_col)
    return {
        "avg_storage_gib": avg_gib,
        "spm_credits": spm_credits,
        "int_credits": int_credits,
        "cost": round_double(
            cost(avg_gib, spm_credits, int_credits, prices), AMOUNT_TYPE
        ),
    }


def uncompressed_gib(ratio: Column, avg_gib: Column) -> Column:
    """Estimate the uncompressed text size of stored data from its expansion ratio."""
    return round_double(ratio * avg_gib.cast("double"))
