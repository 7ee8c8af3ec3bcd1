"""Streaming jobs that compute costs and budget alerts from usage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterbook.functions import names
from meterbook.functions.amounts import (
    CREDITS_TYPE,
    INTEGER_DECIMAL_TYPE,
    multiply_exact,
    stored_bytes,
)
from meterbook.functions.periods import days_in_month, metering_usage_date
from meterbook.functions.pricing import build_bill_columns
from meterbook.jobs.cost_history import MONTHLY_COSTS_SCHEMA
from meterbook.operators.costs import with_workload_and_database
from meterbook.operators.frames import DATABASE_KEY, union_by_name
from meterbook.operators.usage import filter_active
from meterbook.settings import LIST_PRICES, Prices
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.versioned import VersionedTable
from meterbook.streaming.job import (
    STATE_BUCKETS,
    StreamingJob,
    add_up,
    database_bucket_expr,
    merge_batch_idempotently,
)

# Monthly compute spend thresholds that trigger a customer alert.
BUDGET_THRESHOLDS = (250, 1000, 5000)


class MonthToDateCost(StreamingJob):
    """Incrementally update each database's monthly bill as data arrives on either feed.

    Exact totals are stored alongside the rounded bill, so rounding errors never accumulate. Credits
    that arrive before any storage usage are stored with null bytes and excluded from the result
    until it arrives. A batch rewrites only the affected ``buckets`` in the affected months.
    """

    feeds = ("storage_usage", "warehouse_metering")
    KEY = [*DATABASE_KEY, "month_start"]
    EXACT = {
        "stored_bytes": INTEGER_DECIMAL_TYPE,
        "spm_exact": CREDITS_TYPE,
        "int_exact": CREDITS_TYPE,
    }

    def __init__(
        self,
        folder: HadoopPath,
        prices: Prices = LIST_PRICES,
        buckets: int = STATE_BUCKETS,
    ) -> None:
        super().__init__(folder)
        partition_expr = f"concat(month_start, '_', {database_bucket_expr(buckets)})"
        self.costs = VersionedTable(
            folder / "costs", {**MONTHLY_COSTS_SCHEMA, **self.EXACT}, partition_expr
        )
        self._prices = prices

    def writers(
        self, storage_df: DataFrame, metering_df: DataFrame
    ) -> dict[str, DataStreamWriter]:
        bytes_col = F.zeroifnull(stored_bytes()).alias("stored_bytes")
        credit_cols = (
            F.when(F.col("workload") == workload, F.col("credits_used")).alias(
                f"{workload.lower()}_exact"
            )
            for workload in names.WORKLOADS
        )
        bytes_df = storage_df.select(*DATABASE_KEY, "usage_date", bytes_col)
        credits_df = with_workload_and_database(metering_df).select(
            *DATABASE_KEY, metering_usage_date(), *credit_cols
        )
        usage_df = union_by_name([bytes_df, credits_df]).withColumn(
            "month_start", F.trunc("usage_date", "month")
        )
        return {"costs": usage_df.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(self.costs, batch_df, batch_id, self._priced)

    def result(self) -> DataFrame:
        return (
            self.costs.read()
            .filter(F.col("stored_bytes").isNotNull())
            .select(*MONTHLY_COSTS_SCHEMA)
        )

    def _priced(self, usage_df: DataFrame) -> DataFrame:
        num_days = days_in_month("month_start")
        return add_up(self.KEY, usage_df.select(*self.KEY, *self.EXACT)).withColumns(
            build_bill_columns(*self.EXACT, num_days, self._prices)
        )


class BudgetAlerts(StreamingJob):
    """Maintain one alert per budget threshold that a customer's monthly compute spend reaches.

    After each batch, alerts for the affected months are recomputed from the daily totals.
    A late-arriving row can therefore move an alert to an earlier day, but never duplicate it.
    """

    def __init__(
        self,
        folder: HadoopPath,
        budgets: Sequence[int] = BUDGET_THRESHOLDS,
        prices: Prices = LIST_PRICES,
    ) -> None:
        super().__init__(folder)
        key_schema = {"customer": "string", "month_start": "date"}
        daily_schema = {**key_schema, "usage_date": "date", "credits": CREDITS_TYPE}
        alerts_schema = {**key_schema, "budget": "int", "reached_on": "date"}
        self.daily = VersionedTable(folder / "daily", daily_schema, "month_start")
        self.alerts = VersionedTable(folder / "alerts", alerts_schema, "month_start")
        self._budgets, self._prices = budgets, prices

    def writers(self, metering_df: DataFrame) -> dict[str, DataStreamWriter]:
        billable_df = filter_active(metering_df).filter(
            names.workload("warehouse_name").isNotNull()
        )
        credits_df = billable_df.select(
            names.customer("warehouse_name").alias("customer"),
            F.trunc(metering_usage_date(), "month").alias("month_start"),
            metering_usage_date(),
            F.col("credits_used").alias("credits"),
        )
        return {"alerts": credits_df.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["customer", "month_start", "usage_date"]
        merge_batch_idempotently(
            self.daily, batch_df, batch_id, partial(add_up, key_cols)
        )
        self.alerts.save(self._reached(self.daily.read_last_saved()))

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _reached(self, daily_df: DataFrame) -> DataFrame:
        month_to_date_window = Window.partitionBy("customer", "month_start").orderBy(
            "usage_date"
        )
        cumulative_spend = multiply_exact(
            F.sum("credits").over(month_to_date_window), self._prices.credit
        )
        return (
            daily_df.withColumn("spend", cumulative_spend)
            .withColumn("budget", F.explode(F.lit(list(self._budgets))))
            .filter(F.col("spend") >= F.col("budget"))
            .groupBy("customer", "month_start", "budget")
            .agg(F.min("usage_date").alias("reached_on"))
        )
