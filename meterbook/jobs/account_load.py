"""Load usage data from per-account directories and record each account's load status."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from meterbook.operators.selection import get_account_status, flag_usage_rows
from meterbook.settings import RunSettings
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.versioned import VersionedTable
from meterbook.sources.account_folders import read_account_folders
from meterbook.sources.inputs import Inputs
from meterbook.sources.schemas import SCHEMAS, USAGE_TABLES

LOAD_STATUS_SCHEMA = {
    "account": "string",
    "status": "string",
    "snapshot_rows": "bigint",
    "history_rows": "bigint",
    "metering_rows": "bigint",
}


def with_account_folders(
    inputs: Inputs, root: HadoopPath, tables: tuple[str, ...] = USAGE_TABLES
) -> Inputs:
    """Return ``inputs`` with ``tables`` read from ``root/<table>/account=<name>/`` instead.

    A table inventory loaded this way may list tables whose data is not available.
    """
    if "table_inventory" in tables:
        inputs = replace(inputs, content_complete=False)
    return inputs.replacing(
        **{name: read_account_folders(root / name, SCHEMAS[name]) for name in tables}
    )


def record_load_status(
    inputs: Inputs, settings: RunSettings, output_dir: HadoopPath
) -> DataFrame:
    """Save and return each account's row counts and status (whether a report skips it, and why)."""
    inputs = inputs.of_account(settings.account)
    usage_df = flag_usage_rows(
        inputs.storage_usage,
        inputs.warehouse_metering,
        settings.run_date,
        settings.period(),
    )
    status_table = VersionedTable(output_dir, LOAD_STATUS_SCHEMA, keep_history=True)
    status_table.save(
        get_account_status(
            inputs.account_config,
            inputs.access_errors,
            usage_df,
            settings.all_databases,
        )
    )
    return status_table.read()
