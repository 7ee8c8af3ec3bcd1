"""Audit records for report runs, and history tables that store each run's report and record."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.amounts import AMOUNT_TYPE
from meterbook.functions.periods import calendar_day, timestamp_ntz_literal
from meterbook.operators.frames import union_by_name
from meterbook.operators.report import REPORT_SCHEMA
from meterbook.operators.selection import has_database_list
from meterbook.settings import RunSettings
from meterbook.sinks.files import HadoopPath, write_text_atomically
from meterbook.sinks.tables import ParquetTable
from meterbook.sources.schemas import conform_to_schema

_ACCOUNT_OUTCOME_SCHEMA = {
    "account": "string",
    "account_label": "string",
    "status": "string",
    "new_ratios": "bigint",
    "report_rows": "bigint",
    "total_cost": AMOUNT_TYPE,
}
_EXECUTION_SCHEMA = {"executed_at": "timestamp_ntz"}
_RUN_DATES_SCHEMA = dict.fromkeys(("run_date", "period_start", "period_end"), "date")
RUN_RECORD_SCHEMA = {
    **_EXECUTION_SCHEMA,
    **_RUN_DATES_SCHEMA,
    **_ACCOUNT_OUTCOME_SCHEMA,
}


def build_account_outcomes(
    accounts: DataFrame, ratios: DataFrame, report: DataFrame, all_databases: bool
) -> DataFrame:
    """Summarize the status, new ratios, report rows and total cost of each account in scope.

    ``accounts`` is the account configuration with a ``status`` column; ``ratios`` needs ``is_new``.
    """
    label = F.concat(
        names.parse_environment("account_key"), names.region("account_key")
    )
    accounts_in_scope = accounts.filter(has_database_list() | F.lit(all_databases))
    combined = union_by_name(
        [
            ratios.select("account", "is_new"),
            report.select("account", "run_date", "cost"),
        ]
    )
    totals = combined.groupBy("account").agg(
        F.count_if("is_new").alias("new_ratios"),
        F.count("run_date").alias("report_rows"),
        F.sum(F.col("cost").cast(AMOUNT_TYPE)).alias("total_cost"),
    )
    outcomes = accounts_in_scope.withColumn("account_label", label).join(
        totals, "account", "left"
    )
    return conform_to_schema(outcomes.fillna(0), _ACCOUNT_OUTCOME_SCHEMA)


def write_run_record(
    target: HadoopPath,
    settings: RunSettings,
    executed_at: datetime,
    outcomes: Sequence[Row],
) -> None:
    """Overwrite ``target`` with a JSON record of the run's period, settings and account outcomes."""
    period = settings.period()
    record = {
        "executed_at": executed_at,
        "period_start": period.start,
        "period_end": period.end,
        "settings": asdict(settings),
        "accounts": [row.asDict() for row in sorted(outcomes)],
    }
    write_text_atomically(
        target, json.dumps(record, indent=2, default=str, ensure_ascii=False) + "\n"
    )


class ReportHistory:
    """Append-only tables of reports and run records, partitioned by ``run_date``.

    ``executed_at`` distinguishes runs on the same date. The record is appended after the report,
    so report rows without a matching record belong to an incomplete run.
    """

    def __init__(self, folder: HadoopPath) -> None:
        self.reports = ParquetTable(
            folder / "reports", {**REPORT_SCHEMA, **_EXECUTION_SCHEMA}, "run_date"
        )
        self.records = ParquetTable(folder / "runs", RUN_RECORD_SCHEMA, "run_date")

    def add(
        self,
        report: DataFrame,
        settings: RunSettings,
        executed_at: datetime,
        outcomes: DataFrame,
    ) -> None:
        period = settings.period()
        audit_cols = {"executed_at": timestamp_ntz_literal(executed_at)}
        dates = map(calendar_day, (settings.run_date, period.start, period.end))
        self.reports.append(report.withColumns(audit_cols))
        self.records.append(
            outcomes.withColumns({**audit_cols, **dict(zip(_RUN_DATES_SCHEMA, dates))})
        )
