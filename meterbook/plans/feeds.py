"""Usage feed ingestion, incremental table updates and data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.periods import timestamp_ntz_literal
from meterbook.jobs import ingest
from meterbook.jobs.daily_credits import DailyCreditsTable
from meterbook.jobs.rebilling import BilledUsage
from meterbook.operators.audits import compute_feed_quality
from meterbook.operators.frames import DATABASE_KEY
from meterbook.sinks.scratch import materialize, create_scratch_folder
from meterbook.sources.inputs import Inputs

_INGEST_STATUS_COLUMNS = ["line_id", "account", "accepted"]


def storage_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV storage lines and return them all; ``accepted`` is false if quarantined."""
    scratch_dir = create_scratch_folder(spark, "storage-ingest")
    lines = Inputs.from_folder(spark, data_dir).export_lines
    return ingest.ingest_storage(
        lines, scratch_dir / "loaded", scratch_dir / "quarantine"
    ).select(
        *_INGEST_STATUS_COLUMNS,
        "usage_date",
        "database_name",
        "average_database_bytes",
        "average_failsafe_bytes",
    )


def metering_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON metering lines and return them all; ``accepted`` is false if quarantined."""
    scratch_dir = create_scratch_folder(spark, "metering-ingest")
    lines = Inputs.from_folder(spark, data_dir).export_lines
    return ingest.ingest_metering(
        lines, scratch_dir / "loaded", scratch_dir / "quarantine"
    ).select(*_INGEST_STATUS_COLUMNS, "start_time", "warehouse_name", "credits_used")


def storage_restatement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated days from the exports into a copy of the storage history."""
    inputs = Inputs.from_folder(spark, data_dir)
    history = ingest.storage_history(create_scratch_folder(spark, "storage-history"))
    history.append(inputs.storage_usage)
    ingest.restate_storage(history, inputs.export_lines)
    return history.read()


def daily_credits_incremental_merge(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 1, 20)
) -> DataFrame:
    """Load daily credits as of ``first_run_at``, then merge in the rest in a second run."""
    metering = Inputs.from_folder(spark, data_dir).warehouse_metering
    scratch_dir = create_scratch_folder(spark, "daily-credits")
    DailyCreditsTable(scratch_dir).merge(metering, loaded_before=first_run_at)
    table = DailyCreditsTable(scratch_dir)
    table.merge(metering)
    return table.read(since_run=2)


def export_rebilling(
    spark: SparkSession, data_dir: str, late_before: datetime = datetime(2024, 2, 13)
) -> DataFrame:
    """Recompute monthly bills from out-of-order exports: newer ones first, then late older ones."""
    inputs = Inputs.from_folder(spark, data_dir)
    usage = BilledUsage(create_scratch_folder(spark, "rebilling"))
    join_keys = ["month_start", *DATABASE_KEY]
    usage.start_from(inputs.storage_usage, inputs.warehouse_metering)
    is_late = F.col("exported_at") < timestamp_ntz_literal(late_before)
    snapshots = []
    for cost_col, batch_filter in (
        ("original_cost", ~is_late),
        ("interim_cost", is_late),
    ):
        costs = usage.bills.read().select(*join_keys, F.col("cost").alias(cost_col))
        snapshots.append(materialize(costs, "earlier-bills"))
        usage.load(inputs.export_lines.filter(batch_filter))
    return (
        usage.bills.read()
        .join(snapshots[0], join_keys, "left")
        .join(snapshots[1], join_keys, "left")
    )


def usage_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, negative, duplicate and late rows in both usage feeds, per account and day."""
    inputs = Inputs.from_folder(spark, data_dir)
    return compute_feed_quality(inputs.storage_usage, inputs.warehouse_metering)
