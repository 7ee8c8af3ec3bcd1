"""Resolve periods and compute totals for a batch of report requests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import stored_bytes, total
from meterbook.functions.periods import metering_usage_date, period_bounds
from meterbook.operators.costs import (
    bill_aggregates,
    sum_by_workload,
    with_bill_columns,
    with_workload_and_database,
)
from meterbook.operators.frames import DATABASE_KEY, union_by_name
from meterbook.operators.selection import has_database_list
from meterbook.operators.usage import aggregate_credits
from meterbook.settings import LIST_PRICES, Prices

# The date columns that determine a request's bills.
_DATE_COLUMNS = ["run_date", "period_start", "period_end"]

# Maximum number of gaps between requested dates to prune from scans, longest first.
# Pruning does not affect results.
_MAX_SKIPPED_GAPS = 32


def with_period(requests: DataFrame) -> DataFrame:
    """Add a ``valid`` flag, plus the period bounds and ``days`` (null for invalid requests)."""
    start, end = period_bounds(
        F.col("period_mode"), F.col("run_date"), F.col("date_from"), F.col("date_to")
    )
    requests_with_bounds = requests.withColumns(
        {"period_start": start, "period_end": end}
    )
    start = F.col("period_start")
    end = F.col("period_end")
    is_valid = F.coalesce(start <= end, F.lit(False))
    return requests_with_bounds.withColumns(
        {
            "valid": is_valid,
            "period_start": F.when(is_valid, start),
            "period_end": F.when(is_valid, end),
            "days": F.when(is_valid, F.datediff(end, start) + 1),
        }
    )


def compute_request_totals(
    requests: DataFrame,
    account_config: DataFrame,
    storage: DataFrame,
    metering: DataFrame,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute totals per valid request and account in one pass over the requested dates' usage.

    A database is included in a request if it has storage rows in the period and on the run date.
    The request dates split the calendar into segments (the ``stretch`` column) whose days all
    match the same periods and run dates. Usage is pre-aggregated per segment, so only the
    aggregates are replicated for each request.
    """
    valid_requests = (
        with_period(requests)
        .filter("valid")
        .select("request_id", "all_databases", *_DATE_COLUMNS)
    )
    boundaries, coverage_counts = _build_date_segments(valid_requests)
    segment_storage = (
        _assign_segments(storage, F.col("usage_date"), boundaries, coverage_counts)
        .groupBy(*DATABASE_KEY, "stretch")
        .agg(total(stored_bytes()).alias("stored_bytes"))
    )
    usage_date = (
        F.col("usage_date")
        if "usage_date" in metering.columns
        else metering_usage_date()
    )
    warehouse_credits = aggregate_credits(
        _assign_segments(metering, usage_date, boundaries, coverage_counts), "stretch"
    )
    segment_credits = with_workload_and_database(warehouse_credits)
    totals = _aggregate_per_request(
        union_by_name([segment_storage, segment_credits]),
        valid_requests.select(*_DATE_COLUMNS).distinct(),
    )

    accounts = account_config.select("account", has_database_list().alias("has_list"))
    return (
        with_bill_columns(totals, F.datediff("period_end", "period_start") + 1, prices)
        .groupBy("account", *_DATE_COLUMNS)
        .agg(*bill_aggregates())
        .join(valid_requests, _DATE_COLUMNS)
        .join(accounts, "account")
        .filter(F.col("all_databases") | F.col("has_list"))
        .select(
            "request_id",
            "account",
            "database_count",
            "avg_storage_gib",
            "credits",
            "cost",
        )
    )


def _build_date_segments(requests: DataFrame) -> tuple[list[int], list[int]]:
    """Return each segment's start as an epoch day and the number of requested ranges covering it.

    Both lists are bounded by the number of distinct dates, regardless of the number of requests.
    """
    run_day, start_day, end_day = map(F.unix_date, _DATE_COLUMNS)
    boundary_events = (
        F.struct(day.alias("day"), F.lit(delta).alias("change"))
        for day, delta in (
            (run_day, 1),
            (run_day + 1, -1),
            (start_day, 1),
            (end_day + 1, -1),
        )
    )
    daily_deltas = (
        requests.select(F.inline(F.array(*boundary_events)))
        .groupBy("day")
        .sum("change")
    )
    boundaries, net_deltas = zip(*sorted(daily_deltas.collect()) or [(0, 0)])
    return list(boundaries), list(accumulate(net_deltas))


def _assign_segments(
    usage: DataFrame,
    usage_date: Column,
    boundaries: Sequence[int],
    coverage_counts: Sequence[int],
) -> DataFrame:
    """Prune usage to the requested date ranges and add each row's segment start as ``stretch``.

    The segment is found by binary search over a constant array, which avoids a join.
    """
    gaps = [
        (start, end)
        for start, end, coverage in zip(boundaries, boundaries[1:], coverage_counts)
        if not coverage
    ]
    skipped_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_SKIPPED_GAPS]
    scan_bounds = sorted(
        [
            boundaries[0],
            boundaries[-1],
            *(bound for gap in skipped_gaps for bound in gap),
        ]
    )
    range_filters = (
        usage_date.between(
            F.date_from_unix_date(F.lit(start)),
            F.date_from_unix_date(F.lit(end_exclusive - 1)),
        )
        for start, end_exclusive in zip(scan_bounds[::2], scan_bounds[1::2])
    )
    segment_starts = F.from_json(F.lit(str(list(boundaries))), "array<int>")
    index = F.col("stretch")
    segmented = usage.filter(reduce(or_, range_filters)).withColumn("stretch", F.lit(0))
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        can_advance = F.get(segment_starts, index + step) <= F.unix_date(usage_date)
        segmented = segmented.withColumn(
            "stretch", F.when(can_advance, index + step).otherwise(index)
        )
    # Keep the column non-nullable, or the joins would push the whole search into a scan filter.
    return segmented.withColumn(
        "stretch", F.date_from_unix_date(F.zeroifnull(F.get(segment_starts, index)))
    )


def _aggregate_per_request(usage: DataFrame, request_dates: DataFrame) -> DataFrame:
    """Sum each database's segments (at most three rows each) for every row of ``request_dates``."""
    months = F.array_union(
        _months_in_range("period_start", "period_end"),
        F.array(F.trunc("run_date", "month")),
    )
    segment_start = F.col("stretch")
    is_storage = F.col("stored_bytes").isNotNull()
    in_period = segment_start.between(F.col("period_start"), F.col("period_end"))
    on_run_date = segment_start == F.col("run_date")
    # Spark treats ``trunc`` as nullable and would push a null check on this join key down to the
    # scans, inlining the binary search expression, which triples in size with each step.
    month = F.coalesce(F.trunc(segment_start, "month"), segment_start)
    return (
        usage.repartition(*DATABASE_KEY)
        .withColumn("month", month)
        .join(request_dates.withColumn("month", F.explode(months)), "month")
        .filter(in_period | (on_run_date & is_storage))
        .groupBy(*DATABASE_KEY, *_DATE_COLUMNS)
        .agg(
            F.bool_or(on_run_date & is_storage).alias("has_snapshot"),
            F.sum(F.when(in_period, F.col("stored_bytes"))).alias("stored_bytes"),
            *sum_by_workload("credits"),
        )
        .filter(F.col("has_snapshot") & F.col("stored_bytes").isNotNull())
    )


def _months_in_range(start_col: str, end_col: str) -> Column:
    """Return the months a date range overlaps, used to turn a range join into an equi-join."""
    return F.sequence(F.trunc(start_col, "month"), end_col, F.expr("interval 1 month"))
