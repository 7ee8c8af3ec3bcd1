"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# DDL type for an array of zero-based, half-open [start, end) intervals.
SPANS = "array<struct<start: bigint, end: bigint>>"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of the text. Works even if the id is null."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def row_key_sort_order(key: Column) -> Column:
    """Build a sort key that orders by id, nulls last. Its ``key`` field holds the row key."""
    return F.struct(key["doc_id"].isNull().alias("unnamed"), key.alias("key"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind_once(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])
