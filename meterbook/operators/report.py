"""The cost report: storage, uncompressed size, credits and cost of each database."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import bytes_to_gib_per_day, round_double, stored_bytes
from meterbook.functions.periods import usage_date_in_period
from meterbook.functions.pricing import round_billed_credits, cost, uncompressed_gib
from meterbook.operators.costs import aggregate_period_credits, with_tenant_columns
from meterbook.operators.frames import DATABASE_KEY
from meterbook.operators.ranking import ranked
from meterbook.settings import LIST_PRICES, Period, Prices
from meterbook.sources.schemas import conform_to_schema

REPORT_SCHEMA = {
    "run_date": "date",
    "account": "string",
    "customer": "string",
    "account_type": "string",
    "database_name": "string",
    "uncompressed_gib": "double",
    "avg_storage_gib": "double",
    "spm_credits": "double",
    "int_credits": "double",
    "cost": "double",
}
INDEXED_REPORT_SCHEMA = {"row_index": "bigint", **REPORT_SCHEMA}


def aggregate_report_usage(
    storage: DataFrame, metering: DataFrame, run_date: date, period: Period
) -> DataFrame:
    """Aggregate rounded average storage and credits per database.

    Only databases with storage rows both in the period and on the run date are included. If
    storage was never measured in the period, the average is null, not 0.
    """
    on_run_date = F.col("usage_date") == run_date
    in_period = usage_date_in_period(period)
    storage_averages = (
        storage.filter(on_run_date | in_period)
        .groupBy(*DATABASE_KEY)
        .agg(
            (F.bool_or(on_run_date) & F.bool_or(in_period)).alias("reportable"),
            bytes_to_gib_per_day(
                F.sum(F.when(in_period, stored_bytes())), period.days
            ).alias("avg_storage_gib"),
        )
        .filter("reportable")
    )
    credit_columns = [
        round_billed_credits(name).alias(name)
        for name in ("spm_credits", "int_credits")
    ]
    usage = storage_averages.join(
        aggregate_period_credits(metering, period), DATABASE_KEY, "left"
    )
    return usage.select(*DATABASE_KEY, "avg_storage_gib", *credit_columns)


def cost_report(
    usage: DataFrame, ratios: DataFrame, run_date: date, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Build the cost report from ``aggregate_report_usage`` output for databases with a ratio."""
    usage_with_ratios = usage.join(ratios, DATABASE_KEY)
    avg_storage_gib = F.col("avg_storage_gib")
    derived_columns = {
        "run_date": F.lit(run_date),
        "uncompressed_gib": uncompressed_gib(F.col("ratio"), avg_storage_gib),
        "cost": round_double(
            cost(avg_storage_gib, F.col("spm_credits"), F.col("int_credits"), prices)
        ),
    }
    return conform_to_schema(
        with_tenant_columns(usage_with_ratios).withColumns(derived_columns),
        REPORT_SCHEMA,
    )


def with_row_index(report: DataFrame) -> DataFrame:
    """Prepend a zero-based ``row_index``, partitioned by account and ordered by database name."""
    ranked_report = ranked(report, ["account"], ["database_name"])
    return ranked_report.select(
        (F.col("position") - 1).alias("row_index"), *report.columns
    )
