"""Date expressions. Usage timestamps are timezone-naive, and the session time zone is never used."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterbook.functions.parsing import parse_strict_date
from meterbook.settings import MONTHLY, DATE_INPUT_PATTERN, WEEKLY, Period


def calendar_day(day: date) -> Column:
    """Build a date literal. ``lit`` uses the Julian calendar and shifts or rejects early dates."""
    return F.expr(f"DATE '{day.isoformat()}'")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a timezone-naive timestamp literal, interpreting a date as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def metering_usage_date() -> Column:
    """Derive ``usage_date`` from a metering row's ``start_time``."""
    return F.col("start_time").cast("date").alias("usage_date")


def usage_date_in_period(period: Period) -> Column:
    """Check whether a row's ``usage_date`` falls within the period."""
    return F.col("usage_date").between(
        calendar_day(period.start), calendar_day(period.end)
    )


def starts_in_period(period: Period) -> Column:
    """Check whether a metering row starts within the period, including the entire last day."""
    end_exclusive = F.date_add(calendar_day(period.end), 1).cast("timestamp_ntz")
    return (F.col("start_time") >= timestamp_ntz_literal(period.start)) & (
        F.col("start_time") < end_exclusive
    )


def days_in_month(day: Column | str) -> Column:
    return F.dayofmonth(F.last_day(day))


def period_bounds(
    mode: Column, run_date: Column, date_from: Column, date_to: Column
) -> tuple[Column, Column]:
    """Return a requested period's start and end dates, each null if its input cannot be parsed.

    This is the column-expression equivalent of ``RunSettings.period``, for a table of requests.
    """
    week_start = F.trunc(run_date, "week")
    month_start = F.trunc(run_date, "month")
    start = (
        F.when(mode == WEEKLY, F.date_sub(week_start, 7))
        .when(mode == MONTHLY, F.add_months(month_start, -1))
        .otherwise(parse_strict_date(date_from, DATE_INPUT_PATTERN))
    )
    end = (
        F.when(mode == WEEKLY, F.date_sub(week_start, 1))
        .when(mode == MONTHLY, F.date_sub(month_start, 1))
        .otherwise(parse_strict_date(date_to, DATE_INPUT_PATTERN))
    )
    return start, end
