"""Column helpers for identifier quoting, single evaluation and bit manipulation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it. A
    generator acts as an optimization barrier, even if it yields exactly one row.
    """
    return F.explode(F.array(expr))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (modulo 64) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def set_bit_positions(bitmask: Column) -> Column:
    """Return the positions of the set bits in a 64-bit mask, in ascending order."""
    return F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit(bitmask, bit) == 1
    )
