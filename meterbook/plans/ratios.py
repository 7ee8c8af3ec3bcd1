"""Queries that refresh, rebuild, audit, import and export the cached expansion ratios."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.jobs import ratio_exchange
from meterbook.jobs.ratio_refresh import RatioRefresh
from meterbook.operators.audits import detect_ratio_drift
from meterbook.operators.frames import DATABASE_KEY
from meterbook.plans import MONTHLY_RUN_SETTINGS
from meterbook.settings import RunSettings
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.ratio_store import RatioStore
from meterbook.sinks.scratch import materialize, create_scratch_folder
from meterbook.sources.inputs import Inputs


def ratio_cache_refresh(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Size the uncached databases and return all cached ratios; ``is_new`` flags the added ones."""
    inputs, store, scratch_dir = _open(spark, data_dir)
    return RatioRefresh(inputs, settings).run(store, scratch_dir.path)


def ratio_cache_rebuild(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Recompute all ratios and full outer join them with the previous version."""
    inputs, store, scratch_dir = _open(spark, data_dir)
    RatioRefresh(inputs, replace(settings, rebuild_ratios=True)).run(
        store, scratch_dir.path
    )
    backup_df = store.read(store.version - 1).select(
        *DATABASE_KEY, F.col("ratio").alias("backup_ratio")
    )
    return (
        store.read()
        .select(*DATABASE_KEY, "ratio")
        .join(backup_df, DATABASE_KEY, "full")
    )


def ratio_refresh_skips(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Return the accounts and databases that a refresh would skip, with the reason for each."""
    inputs, store, _ = _open(spark, data_dir)
    refresh = RatioRefresh(inputs, settings)
    return refresh.skipped(refresh.pending(store))


def ratio_drift_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = MONTHLY_RUN_SETTINGS
) -> DataFrame:
    """Return the cached ratios that would change by more than 25% if recomputed."""
    inputs = Inputs.from_folder(spark, data_dir)
    refresh = RatioRefresh(inputs, replace(settings, require_snapshot=True))
    cached_df = refresh.candidates.join(inputs.ratio_cache, DATABASE_KEY, "left_semi")
    return detect_ratio_drift(
        inputs.ratio_cache, refresh.measure(materialize(cached_df, "cached"))
    )


def ratio_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all valid JSON ratio files, with the database parsed from each key."""
    scratch_dir = create_scratch_folder(spark, "ratio-import")
    files_df = Inputs.from_folder(spark, data_dir).ratio_files
    return ratio_exchange.import_ratio_files(
        files_df, scratch_dir / "imported", scratch_dir / "quarantine"
    )


def ratio_json_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing ratios from the JSON ratio files and return the updated cache."""
    inputs, store, scratch_dir = _open(spark, data_dir)
    ratio_exchange.migrate_ratio_files(
        inputs.ratio_files, store, scratch_dir / "quarantine"
    )
    return store.read().select(*DATABASE_KEY, "ratio", "file_id")


def ratio_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON ratio file per configured account, and read the entries back."""
    inputs = Inputs.from_folder(spark, data_dir)
    export_dir = create_scratch_folder(spark, "ratio-export")
    ratio_exchange.export_ratio_files(
        inputs.ratio_cache, inputs.account_config, export_dir
    )
    return ratio_exchange.read_exported_ratios(export_dir)


def _open(spark: SparkSession, data_dir: str) -> tuple[Inputs, RatioStore, HadoopPath]:
    inputs = Inputs.from_folder(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "ratios")
    return (
        inputs,
        RatioStore(spark, (scratch_dir / "store").path, inputs.ratio_cache),
        scratch_dir,
    )
