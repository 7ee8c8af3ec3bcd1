"""Main job: build a cost report CSV from raw usage, inventories and table content."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.jobs.ratio_refresh import RatioRefresh
from meterbook.jobs.run_records import (
    ReportHistory,
    build_account_outcomes,
    write_run_record,
)
from meterbook.operators.frames import DATABASE_KEY
from meterbook.operators.report import (
    cost_report,
    aggregate_report_usage,
    with_row_index,
)
from meterbook.session import run_concurrently
from meterbook.settings import RunSettings
from meterbook.sinks.csv_file import write_csv_file
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.ratio_store import RatioStore
from meterbook.sinks.scratch import materialize
from meterbook.sources.inputs import Inputs

REPORT_FILE = "cost_report.csv"
RUN_FILE = "run.json"


def run_cost_report(
    inputs: Inputs,
    settings: RunSettings,
    store: RatioStore,
    output_folder: str,
    indexed: bool = False,
    headings: Mapping[str, str] | None = None,
    history: ReportHistory | None = None,
    csv: bool = True,
) -> DataFrame:
    """Refresh the ratios, write the cost report and return it.

    Writes ``cost_report.csv``, ``skipped.csv`` and the run record ``run.json`` to
    ``output_folder``, overwriting the previous run's files. Invalid dates raise ``ValueError``
    before anything is written. ``indexed`` and ``headings`` are passed to ``write_report``.

    If ``history`` is given, the report and run record are also appended to its tables, which
    executors write in parallel. For a report too large for one file, pass ``history`` and set
    ``csv=False``.
    """
    output_path = HadoopPath(inputs.spark, output_folder)
    now = datetime.now(timezone.utc)
    report, outcomes = _build_report_and_outcomes(
        inputs, settings, store, output_folder
    )
    executed_at = now.replace(tzinfo=None)
    actions = [outcomes.collect]
    if csv:
        actions.append(
            partial(write_report, report, output_path / REPORT_FILE, indexed, headings)
        )
    if history is not None:
        actions.append(partial(history.add, report, settings, executed_at, outcomes))
    outcome_rows, *_ = run_concurrently(inputs.spark, actions)
    write_run_record(output_path / RUN_FILE, settings, executed_at, outcome_rows)
    return report


def build_report(
    inputs: Inputs, settings: RunSettings, store: RatioStore, output_folder: str
) -> DataFrame:
    """Like ``run_cost_report``, but without writing the report file or the run record.

    The result joins materialized tables with one row per database, including the saved ratios,
    so reusing it never rescans the usage data or the table content.
    """
    return _build_report_and_outcomes(inputs, settings, store, output_folder)[0]


def _build_report_and_outcomes(
    inputs: Inputs, settings: RunSettings, store: RatioStore, output_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the report and the per-account outcomes from ``build_account_outcomes``."""
    period = settings.period()
    refresh = RatioRefresh(inputs, settings)
    scoped_inputs = inputs.of_account(settings.account)

    def aggregate_usage() -> DataFrame:
        usage = aggregate_report_usage(
            scoped_inputs.storage_usage,
            scoped_inputs.warehouse_metering,
            settings.run_date,
            period,
        )
        if settings.selected_only:
            usage = usage.join(refresh.candidates, DATABASE_KEY, "left_semi")
        return materialize(
            usage.join(refresh.taking_part, "account", "left_semi"), "usage"
        )

    ratios, usage = run_concurrently(
        inputs.spark, [lambda: refresh.run(store, output_folder), aggregate_usage]
    )
    report = cost_report(usage, ratios, settings.run_date, settings.prices)
    accounts = scoped_inputs.account_config.join(refresh.accounts, "account")
    return report, build_account_outcomes(
        accounts, ratios, report, settings.all_databases
    )


def write_report(
    report: DataFrame,
    target: HadoopPath,
    indexed: bool = False,
    headings: Mapping[str, str] | None = None,
) -> None:
    """Write the report as a single CSV file, sorted by account and database.

    Both options support consumers that expect a fixed layout: ``indexed`` prepends an unnamed
    column with a zero-based row index per account, and ``headings`` renames column headers.
    """
    df = with_row_index(report) if indexed else report
    # Format doubles explicitly to avoid scientific notation (Spark writes ten million as 1.0E7).
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    df = df.withColumns(
        {name: F.expr(f"format_number({name}, '0.0#')") for name in double_cols}
    )
    write_csv_file(df, target, DATABASE_KEY, {"row_index": "", **(headings or {})})
