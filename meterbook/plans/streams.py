"""Queries that replay historical data through each streaming job, restarting between batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import create_scratch_folder
from meterbook.sources.inputs import Inputs
from meterbook.sources.schemas import USAGE_TABLES
from meterbook.streaming import metering, spend, storage
from meterbook.streaming.job import StreamingJob
from meterbook.streaming.replay import replay


def stream_metering_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed and quarantined metering rows per account and day."""
    return _replay_job(spark, data_dir, metering.MeteringLanding)


def stream_daily_warehouse_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credits per warehouse, excluding rows that arrived over three days late."""
    return _replay_job(spark, data_dir, metering.DailyWarehouseCredits)


def stream_metering_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate metering intervals that were delivered more than once."""
    return _replay_job(spark, data_dir, metering.MeteringDedup)


def stream_rolling_account_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's credits over 24-hour sliding windows with a 6-hour slide."""
    return _replay_job(spark, data_dir, metering.RollingAccountCredits)


def stream_latest_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's storage on its latest measurement date."""
    return _replay_job(spark, data_dir, storage.LatestStorage)


def stream_uncached_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the databases queued for sizing because they have storage usage but no cached ratio."""
    inputs = Inputs.from_folder(spark, data_dir)
    job_factory = partial(
        storage.SizingQueue,
        account_config=inputs.account_config,
        ratios=inputs.ratio_cache,
    )
    return _replay_job(spark, data_dir, job_factory)


def stream_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's running cost per month from the storage and metering streams."""
    return _replay_job(spark, data_dir, spend.MonthToDateCost)


def stream_credit_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each customer's monthly compute spend reached each budget threshold."""
    return _replay_job(spark, data_dir, spend.BudgetAlerts)


def _replay_job(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[HadoopPath], StreamingJob],
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "stream")
    table_paths = {
        name: HadoopPath(spark, data_dir) / f"{name}.parquet" for name in USAGE_TABLES
    }
    return replay(table_paths, partial(job_factory, scratch_dir))
