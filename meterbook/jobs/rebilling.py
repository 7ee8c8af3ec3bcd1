"""Recompute stored monthly bills from usage exports, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.periods import metering_usage_date
from meterbook.jobs import ingest
from meterbook.jobs.cost_history import cost_history
from meterbook.operators.costs import compute_monthly_costs
from meterbook.operators.frames import symmetric_difference
from meterbook.session import run_concurrently
from meterbook.settings import LIST_PRICES, Period, Prices
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import materialize
from meterbook.sinks.tables import get_partition_values

_ALL_MONTHS = Period(date.min, Period.month_before(date.max).end)


class BilledUsage:
    """Usage tables partitioned by day and their bills partitioned by month, in one folder."""

    def __init__(self, folder: HadoopPath, prices: Prices = LIST_PRICES) -> None:
        quarantine = folder / "quarantine"
        self.storage = ingest.storage_history(folder / "storage_usage.parquet")
        self.storage_lines = ingest.storage_feed(
            folder / "storage_lines", quarantine / "storage"
        )
        self.metering = ingest.metering_feed(
            folder / "warehouse_metering.parquet", quarantine / "metering"
        )
        self.bills = cost_history(folder / "bills")
        self._spark, self._prices = folder.spark, prices

    def start_from(self, storage: DataFrame, metering: DataFrame) -> None:
        """Backfill the usage tables and bills from historical usage. No-op if bills already exist."""
        if self.bills.folder.children():
            return
        metering = metering.withColumns(
            {"line_id": F.lit(None), "usage_date": metering_usage_date()}
        )
        run_concurrently(
            self._spark,
            [
                lambda: self.storage.replace_partitions(storage),
                lambda: self.metering.table.replace_partitions(metering),
            ],
        )
        self.bills.replace_partitions(
            compute_monthly_costs(storage, metering, _ALL_MONTHS, self._prices)
        )

    def load(self, export_lines: DataFrame) -> list[date]:
        """Merge a batch of export lines into the usage and return the months whose bills changed.

        Each day's storage is restated from all lines ever loaded for it, so a late-arriving export
        never overwrites a newer one. The partitions to process depend only on the batch, so the
        load is idempotent: a retry completes an interrupted run and otherwise changes nothing.
        """
        actions = [
            partial(feed.load, export_lines)
            for feed in (self.storage_lines, self.metering)
        ]
        storage_dates, metering_dates = run_concurrently(self._spark, actions)
        ingest.restate_from_loaded(
            self.storage, self.storage_lines.table.read(storage_dates)
        )
        return self._reprice(
            sorted({day.replace(day=1) for day in storage_dates + metering_dates})
        )

    def _reprice(self, months: Sequence[date]) -> list[date]:
        usage_dates = [
            month + timedelta(n)
            for month in months
            for n in range(Period.month_of(month).days)
        ]
        usage = self.storage.read(usage_dates), self.metering.table.read(usage_dates)
        bills = materialize(
            compute_monthly_costs(*usage, _ALL_MONTHS, self._prices), "bills"
        )
        changed_months = get_partition_values(
            symmetric_difference(self.bills.read(months), bills), "month_start"
        )
        if changed_months:
            self.bills.replace_partitions(bills, changed_months)
        return changed_months
