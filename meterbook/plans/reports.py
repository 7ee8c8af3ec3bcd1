"""Cost report queries for each supported run mode."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterbook.jobs import consolidation
from meterbook.jobs.cost_report import REPORT_FILE, build_report, run_cost_report
from meterbook.jobs.run_records import ReportHistory
from meterbook.plans import MONTHLY_RUN_SETTINGS
from meterbook.settings import WEEKLY, RunSettings
from meterbook.sinks.ratio_store import RatioStore
from meterbook.sinks.scratch import create_scratch_folder
from meterbook.sources.inputs import Inputs

# A weekly run over the configured database lists, the monthly run, and a custom date range run.
REPORT_SCHEDULE = (
    RunSettings(date(2024, 1, 29), WEEKLY, all_databases=False),
    MONTHLY_RUN_SETTINGS,
    RunSettings(date(2024, 2, 5), "N", "2023-12-15", "2024-01-20"),
)


def monthly_cost_report(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Return last month's storage, uncompressed size, credits and cost per database."""
    return _run_report(spark, data_dir, settings)


def weekly_cost_report(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 2, 7)
) -> DataFrame:
    """Run the report for the last full week (Monday to Sunday) before the run date."""
    return _run_report(spark, data_dir, RunSettings(run_date, WEEKLY))


def date_range_cost_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 2, 5),
    date_from: str = "2023-12-15",
    date_to: str = "2024-1-20",
) -> DataFrame:
    """Run the report for a user-supplied date range."""
    return _run_report(spark, data_dir, RunSettings(run_date, "N", date_from, date_to))


def listed_databases_cost_report(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Run the report for accounts with a configured database list, sizing only those databases."""
    return _run_report(spark, data_dir, replace(settings, all_databases=False))


def single_account_cost_report(
    spark: SparkSession,
    data_dir: str,
    account: str = "ACC102",
    settings: RunSettings = MONTHLY_RUN_SETTINGS,
) -> DataFrame:
    """Run the report for one account, sampling tables and adding ratios for that account only."""
    return _run_report(spark, data_dir, replace(settings, account=account))


def first_run_cost_report(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Run the report with an empty ratio cache, sizing every database as on a new installation."""
    return _run_report(spark, data_dir, settings, inherit_ratios=False)


def account_report_csv_consolidation(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Write one report per account, combine them into the indexed CSV, and read that back."""
    inputs = Inputs.from_folder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "consolidation")
    store = RatioStore(spark, (scratch_dir / "ratios").path, inputs.ratio_cache)
    reports_dir = scratch_dir / "accounts"
    combined_path = scratch_dir / REPORT_FILE
    report_df = build_report(inputs, settings, store, scratch_dir.path)
    consolidation.write_account_reports(report_df, inputs.account_config, reports_dir)
    return consolidation.consolidate_reports([reports_dir], combined_path)


def scheduled_report_runs(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[RunSettings] = REPORT_SCHEDULE,
) -> DataFrame:
    """Run the scheduled reports in order on a shared ratio store and return the run history."""
    inputs = Inputs.from_folder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "schedule")
    history = ReportHistory(scratch_dir / "history")
    for settings in schedule:
        store = RatioStore(spark, (scratch_dir / "ratios").path, inputs.ratio_cache)
        run_cost_report(inputs, settings, store, scratch_dir.path, history=history)
    records_df = history.records.read().drop("executed_at")
    key_columns = ["run_date", "account"]
    return records_df.select(
        *key_columns, *(name for name in records_df.columns if name not in key_columns)
    )


def _run_report(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings,
    inherit_ratios: bool = True,
) -> DataFrame:
    inputs = Inputs.from_folder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "report")
    initial_ratios_df = inputs.ratio_cache if inherit_ratios else None
    store = RatioStore(spark, (scratch_dir / "ratios").path, initial_ratios_df)
    return run_cost_report(inputs, settings, store, scratch_dir.path)
