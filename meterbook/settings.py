"""Run settings: report period, database selection and prices."""

from __future__ import annotations

import re
from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

# Rows sampled from each table to estimate its mean row width.
SAMPLE_ROWS = 1000

# Databases and schemas owned by the service rather than by a tenant.
SYSTEM_DATABASES = ("SYSTEM_SHARE",)
SYSTEM_SCHEMAS = ("INFORMATION_SCHEMA",)

# Period modes. Any other value requires an explicit date range.
WEEKLY = "W"
MONTHLY = "M"

# Format of user-supplied dates: year-month-day, with optional leading zeros in month and day.
DATE_INPUT_PATTERN = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


@dataclass(frozen=True)
class Prices:
    """The price of one compute credit and of 1000 GiB of compressed storage per report period."""

    credit: float = 3.52
    storage: float = 23.0


LIST_PRICES = Prices()


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @classmethod
    def week_before(cls, day: date) -> Period:
        """Return the week (Monday to Sunday) before the one containing ``day``."""
        sunday = day - timedelta(days=day.isoweekday())
        return cls(sunday - timedelta(days=6), sunday)

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def month_before(cls, day: date) -> Period:
        """Return the calendar month before the one containing ``day``."""
        return cls.month_of(day - timedelta(days=day.day))

    @classmethod
    def before(cls, day: date) -> Period:
        """Return the period covering all dates up to, but not including, ``day``."""
        return cls(date.min, day - timedelta(days=1))

    @classmethod
    def between(cls, date_from: str | None, date_to: str | None) -> Period:
        """Parse two date strings into a period; raise ``ValueError`` if invalid or reversed."""
        return cls(parse_date(date_from), parse_date(date_to))


def parse_date(text: str | None) -> date:
    """Parse a date string such as ``2024-1-20``; raise ``ValueError`` if it is invalid."""
    match = re.fullmatch(DATE_INPUT_PATTERN, text or "")
    if match is None:
        raise ValueError(f"{text!r} is not written as year-month-day")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date: {error}") from None


def utc_today() -> date:
    """Return the current date in UTC, the time zone in which usage is recorded."""
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class RunSettings:
    """Settings that determine the result of a ratio refresh or a cost report.

    Attributes:
        run_date: The storage snapshot date, and the reference date for modes ``W`` and ``M``.
        period_mode: ``W`` for last week, ``M`` for last month, else ``date_from`` to ``date_to``.
        all_databases: Size the whole inventory if true, else only each account's configured list.
        account: Restrict the run to this account.
        prices: Unit prices for credits and storage.
        sample_rows: Maximum number of rows sampled per table.
        excluded_databases: Databases filtered out of the inventory. An account's configured list
            can still include them.
        rebuild_ratios: Recompute all ratios. The old ratios are retained as the previous version.
        require_snapshot: Do not cache a ratio for a database whose snapshot is zero or missing. By
            default its text size in GiB is cached in place of the ratio.
        selected_only: Report only selected databases. By default the selection only controls
            sizing, so a database is reported for as long as it has a cached ratio.
    """

    run_date: date = field(default_factory=utc_today)
    period_mode: str | None = MONTHLY
    date_from: str | None = None
    date_to: str | None = None
    all_databases: bool = True
    account: str | None = None
    prices: Prices = LIST_PRICES
    sample_rows: int = SAMPLE_ROWS
    excluded_databases: Sequence[str] = SYSTEM_DATABASES
    rebuild_ratios: bool = False
    require_snapshot: bool = False
    selected_only: bool = False

    def __post_init__(self) -> None:
        if self.sample_rows < 1:
            raise ValueError("sample_rows must be at least 1")

    def period(self) -> Period:
        """Return the report period; raise ``ValueError`` for invalid or reversed dates."""
        if self.period_mode == WEEKLY:
            return Period.week_before(self.run_date)
        if self.period_mode == MONTHLY:
            return Period.month_before(self.run_date)
        return Period.between(self.date_from, self.date_to)
