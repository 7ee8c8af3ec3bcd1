"""Maintain a history of monthly bills in which individual months can be recomputed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from meterbook.functions.amounts import AMOUNT_TYPE
from meterbook.operators.costs import BILL_COLUMNS, compute_monthly_costs
from meterbook.settings import LIST_PRICES, Period, Prices
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import materialize
from meterbook.sinks.tables import ParquetTable, get_partition_values

MONTHLY_COSTS_SCHEMA = {
    "month_start": "date",
    "account": "string",
    "database_name": "string",
    **dict.fromkeys(BILL_COLUMNS, AMOUNT_TYPE),
}


def cost_history(table_dir: HadoopPath) -> ParquetTable:
    """Return the table of monthly bills, partitioned by month."""
    return ParquetTable(table_dir, MONTHLY_COSTS_SCHEMA, "month_start")


def backfill_costs(
    storage: DataFrame,
    metering: DataFrame,
    table_dir: HadoopPath,
    run_date: date,
    first_month: date | None = None,
    prices: Prices = LIST_PRICES,
    last_month: date | None = None,
) -> DataFrame:
    """Backfill months that ended before ``run_date`` in one pass, and return the full history.

    ``first_month`` and ``last_month`` can be any date in the first and last month to backfill.
    Only partitions in that range are overwritten, and those that no longer have bills are removed.
    """
    previous_month_end = Period.month_before(run_date).end
    period = Period(
        (first_month or date.min).replace(day=1),
        min(previous_month_end, Period.month_of(last_month or previous_month_end).end),
    )
    history = cost_history(table_dir)
    bills_df = materialize(
        compute_monthly_costs(storage, metering, period, prices), "bills"
    )
    existing_months = {
        month for month in history.partitions() if period.start <= month <= period.end
    }
    history.replace_partitions(bills_df)
    for month in existing_months.difference(
        get_partition_values(bills_df, "month_start")
    ):
        history.withdraw(month)
    return history.read()
