"""Exact arithmetic on bytes, credits and monetary amounts.

Billing uses two rounding modes. Usage totals are exact decimals and round half-up. Derived metrics
(ratio, uncompressed size, cost) are doubles and round based on their exact binary value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 2**30

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
AMOUNT_TYPE = "decimal(38,2)"
CREDITS_TYPE = "decimal(38,9)"


def stored_bytes() -> Column:
    """Return a storage row's database bytes plus fail-safe bytes, or null if either is null.

    The result is a decimal to prevent overflow when it is summed.
    """
    return F.col("average_database_bytes").cast("decimal(20,0)") + F.col(
        "average_failsafe_bytes"
    )


def total(amount: Column | str) -> Column:
    """Sum ``amount`` over a group, returning 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(amount))


def bytes_to_gib_per_day(total_bytes: Column, days: Column | int = 1) -> Column:
    """Convert ``total_bytes`` to GiB per day, rounding half-up once to two decimal places.

    Integer division truncates after the third decimal place, which is all half-up rounding needs.
    Decimal division would round instead, and this double rounding could turn a near-tie into a tie.
    """
    thousandths = F.call_function(
        "div", total_bytes * 1000, F.lit(days).cast("bigint") * GIB
    )
    return round_decimal(thousandths * F.lit(Decimal("0.001")))


def round_decimal(amount: Column) -> Column:
    """Round a decimal amount half-up to two decimal places."""
    return F.round(amount, 2).cast(AMOUNT_TYPE)


def sum_and_round_credits(credits: Column) -> Column:
    """Sum ``credits`` and round half-up to two decimal places, even beyond the input type's range.

    The integer parts of very large values are summed separately, so an outlier cannot fail a
    billing run with an overflow.
    """
    is_large = F.abs(credits) >= 10**18
    integer_sum = F.zeroifnull(F.sum(F.when(is_large, F.floor(credits))))
    remainder_sum = total(
        F.when(is_large, F.pmod(credits, F.lit(1))).otherwise(credits)
    )
    return (integer_sum.cast("decimal(35,0)") + F.round(remainder_sum, 2)).cast(
        AMOUNT_TYPE
    )


def round_double(value: Column, as_type: str = "double") -> Column:
    """Round a double half-even to two decimal places, based on its exact binary value.

    ``round`` and ``bround`` use the shortest decimal representation, so they treat 2.675 (stored
    as 2.67499...) as a tie. ``format_number`` does not.
    """
    return F.call_function("format_number", value, F.lit("0.00")).try_cast(as_type)


def add_credits(left: Column, right: Column) -> Column:
    """Add two credit amounts exactly. At precision 38, Spark would lose the ninth decimal place."""
    return left.cast("decimal(37,9)") + right.cast("decimal(37,9)")


def multiply_exact(credits: Column, factor: float) -> Column:
    """Multiply credits by a decimal constant without precision loss.

    Spark reduces the scale of a product whose precision would exceed 38, so the credits are first
    cast to a lower precision that leaves room for the factor's digits.
    """
    decimal_factor = Decimal(str(factor))
    factor_digits = len(f"{decimal_factor:f}")
    return credits.cast(f"decimal({37 - factor_digits},9)") * F.lit(decimal_factor)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers that may exceed the bigint range, truncating; null if ``divisor`` is 0."""
    return F.try_divide(dividend - F.try_mod(dividend, divisor), divisor).cast(
        INTEGER_DECIMAL_TYPE
    )


def extrapolate_sample_size(
    sample_chars: Column, sample_rows: Column, total_rows: Column
) -> Column:
    """Extrapolate a sample's text size to the whole table, exactly; null for an empty sample."""
    return integer_divide(
        sample_chars.cast(INTEGER_DECIMAL_TYPE) * total_rows, sample_rows
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
