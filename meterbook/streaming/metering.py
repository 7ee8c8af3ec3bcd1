"""Streaming jobs over warehouse metering."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterbook.functions import names
from meterbook.functions.amounts import CREDITS_TYPE, total
from meterbook.functions.periods import metering_usage_date
from meterbook.jobs.daily_credits import (
    WEEK_PARTITION_EXPR,
    DAILY_CREDITS_SCHEMA,
    as_daily_credits,
)
from meterbook.operators.costs import sum_by_workload
from meterbook.operators.frames import WAREHOUSE_KEY, union_by_name
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.tables import ParquetTable
from meterbook.sinks.versioned import VersionedTable
from meterbook.sources.schemas import (
    PARTITIONED_METERING_SCHEMA,
    WAREHOUSE_METERING_SCHEMA,
)
from meterbook.streaming.job import (
    StreamingJob,
    add_up,
    append_to_table,
    merge_batch_idempotently,
)


class MeteringLanding(StreamingJob):
    """Ingest metering exactly once into daily partitions; quarantine null or negative credits."""

    def __init__(self, folder: HadoopPath) -> None:
        super().__init__(folder)
        self.landed = ParquetTable(
            folder / "landed", PARTITIONED_METERING_SCHEMA, "usage_date"
        )
        self.quarantine = ParquetTable(
            folder / "quarantine", PARTITIONED_METERING_SCHEMA
        )

    def writers(self, metering_df: DataFrame) -> dict[str, DataStreamWriter]:
        df = metering_df.withColumn("usage_date", metering_usage_date())
        credits = F.col("credits_used")
        return {
            "landed": append_to_table(self.landed, df.filter(credits >= 0)),
            "quarantine": append_to_table(
                self.quarantine, df.filter(credits.isNull() | (credits < 0))
            ),
        }

    def result(self) -> DataFrame:
        """Return landed and quarantined row counts, and landed credits, per account and day."""
        df = union_by_name(
            [
                self.landed.read().withColumn("landed", F.lit(True)),
                self.quarantine.read(),
            ]
        )
        return df.groupBy("account", "usage_date").agg(
            F.count("landed").alias("landed_rows"),
            F.count_if(F.col("landed").isNull()).alias("quarantined_rows"),
            total(F.when(F.col("landed"), F.col("credits_used"))).alias("credits"),
        )


class DailyWarehouseCredits(StreamingJob):
    """Sum credits per warehouse and day, routing late-arriving rows to a separate table.

    Lateness is computed from each row's ``start_time`` and ``loaded_at``, so it does not depend
    on batch boundaries.
    """

    def __init__(self, folder: HadoopPath, late_after_hours: int = 72) -> None:
        super().__init__(folder)
        self.totals = VersionedTable(
            folder / "totals", DAILY_CREDITS_SCHEMA, WEEK_PARTITION_EXPR
        )
        self.too_late = ParquetTable(folder / "too_late", WAREHOUSE_METERING_SCHEMA)
        self._late_after_hours = late_after_hours

    def writers(self, metering_df: DataFrame) -> dict[str, DataStreamWriter]:
        allowed_lateness = F.make_dt_interval(hours=F.lit(self._late_after_hours))
        is_late = F.col("loaded_at") - F.col("start_time") > allowed_lateness
        on_time_df = as_daily_credits(metering_df.filter(~is_late))
        return {
            "totals": on_time_df.writeStream.foreachBatch(self.add_batch),
            "too_late": append_to_table(self.too_late, metering_df.filter(is_late)),
        }

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(
            self.totals,
            batch_df,
            batch_id,
            partial(add_up, [*WAREHOUSE_KEY, "usage_date"]),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class MeteringDedup(StreamingJob):
    """Deduplicate metering rows that differ only in their arrival time.

    Each batch is deduplicated against the affected date partitions of the output table. Duplicates
    are therefore detected however late they arrive, and no state accumulates on the executors.
    """

    KEY = [*WAREHOUSE_KEY, "start_time", "credits_used"]

    def __init__(self, folder: HadoopPath) -> None:
        super().__init__(folder)
        schema = {
            name: PARTITIONED_METERING_SCHEMA[name]
            for name in (*self.KEY, "usage_date")
        }
        self.intervals = ParquetTable(folder / "intervals", schema, "usage_date")

    def writers(self, metering_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "intervals": metering_df.select(*self.KEY).writeStream.foreachBatch(
                self.add_batch
            )
        }

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.intervals.append_distinct(
            batch_df.withColumn("usage_date", metering_usage_date())
        )

    def result(self) -> DataFrame:
        return self.intervals.read().select(*self.KEY)


class RollingAccountCredits(StreamingJob):
    """Sum each account's credits over sliding windows of ``steps * step_hours`` hours.

    The stream pre-aggregates rows into tumbling windows (steps) instead of adding each row to
    every overlapping window. Each sliding window is then the sum of its steps.
    """

    STEP = ["account", "step_start", "workload"]

    def __init__(self, folder: HadoopPath, step_hours: int = 6, steps: int = 4) -> None:
        super().__init__(folder)
        schema = {
            "account": "string",
            "step_start": "timestamp_ntz",
            "workload": "string",
            "intervals": "bigint",
            "credits": CREDITS_TYPE,
        }
        self.totals = VersionedTable(
            folder / "steps", schema, "trunc(date(step_start), 'month')"
        )
        self._step_hours, self._steps = step_hours, steps

    def writers(self, metering_df: DataFrame) -> dict[str, DataStreamWriter]:
        steps_df = metering_df.select(
            "account",
            F.window("start_time", f"{self._step_hours} hours")["start"].alias(
                "step_start"
            ),
            names.workload("warehouse_name").alias("workload"),
            F.lit(1).alias("intervals"),
            F.zeroifnull("credits_used").alias("credits"),
        )
        return {"steps": steps_df.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(
            self.totals, batch_df, batch_id, partial(add_up, self.STEP)
        )

    def result(self) -> DataFrame:
        window_starts = (
            F.col("step_start")
            - F.make_dt_interval(hours=F.lit(offset * self._step_hours))
            for offset in range(self._steps)
        )
        return (
            self.totals.read()
            .withColumn("window_start", F.explode(F.array(*window_starts)))
            .groupBy("account", "window_start")
            .agg(
                F.sum("intervals").alias("intervals"),
                F.sum("credits").alias("credits"),
                *sum_by_workload("credits"),
            )
            .fillna(0)
        )
