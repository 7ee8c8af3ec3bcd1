"""Billing audits for excluded usage, duplicate charges and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from meterbook.functions import names
from meterbook.functions.amounts import stored_bytes, total
from meterbook.functions.columns import single_bit_mask
from meterbook.functions.periods import (
    usage_date_in_period,
    metering_usage_date,
    timestamp_ntz_literal,
)
from meterbook.functions.pricing import build_bill_columns
from meterbook.operators.bloom import apply_bloom_filter
from meterbook.operators.costs import (
    attributed,
    bill_aggregates,
    with_workload_and_database,
)
from meterbook.operators.frames import DATABASE_KEY, WAREHOUSE_KEY, union_by_name
from meterbook.operators.selection import STATUS_OK, get_account_status
from meterbook.operators.usage import aggregate_credits, filter_metering_by_period
from meterbook.settings import LIST_PRICES, SYSTEM_DATABASES, Period, Prices
from meterbook.sinks.scratch import materialize

# A row is late if it is loaded at least this many calendar days after its usage date.
LATE_THRESHOLD_DAYS = 2


def compute_late_adjustments(
    storage: DataFrame,
    metering: DataFrame,
    period: Period,
    billed_at: datetime,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Return the cost adjustments caused by rows loaded at or after ``billed_at``.

    The billed and final costs are computed in a single pass.
    """
    is_on_time = F.col("loaded_at") < timestamp_ntz_literal(billed_at)

    def sum_final_and_billed(amount: Column) -> list[Column]:
        return [
            F.sum(amount).alias("final"),
            F.sum(F.when(is_on_time, amount)).alias("billed"),
        ]

    grouped_storage = storage.filter(usage_date_in_period(period)).groupBy(
        *DATABASE_KEY
    )
    grouped_metering = filter_metering_by_period(metering, period).groupBy(
        *WAREHOUSE_KEY
    )
    totals = grouped_storage.agg(
        F.bool_or(is_on_time).alias("was_billed"), *sum_final_and_billed(stored_bytes())
    ).join(
        attributed(
            grouped_metering.agg(*sum_final_and_billed(F.col("credits_used"))),
            ["final", "billed"],
        ),
        DATABASE_KEY,
        "left",
    )
    return (
        totals.select(
            *DATABASE_KEY,
            F.when(F.col("was_billed"), _cost_expr("billed", period, prices)).alias(
                "billed_cost"
            ),
            _cost_expr("final", period, prices).alias("final_cost"),
        )
        .withColumn("adjustment", F.col("final_cost") - F.zeroifnull("billed_cost"))
        .filter(F.col("adjustment") != 0)
    )


def compute_duplicate_overcharges(
    storage: DataFrame,
    metering: DataFrame,
    period: Period,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Compute each database's overcharge from duplicate rows, ignoring ``loaded_at``."""

    def sum_raw_and_deduplicated(
        df: DataFrame, key_cols: list[str], amount: Column
    ) -> DataFrame:
        return (
            _group_duplicates(df)
            .agg(F.count("*").alias("copies"), F.sum(amount).alias("delivered"))
            .groupBy(*key_cols)
            .agg(
                F.sum("delivered").alias("delivered"),
                F.sum(amount).alias("clean"),
                F.sum(F.col("copies") - 1).alias("extra"),
            )
        )

    storage_totals = sum_raw_and_deduplicated(
        storage.filter(usage_date_in_period(period)), DATABASE_KEY, stored_bytes()
    )
    metering_totals = sum_raw_and_deduplicated(
        filter_metering_by_period(metering, period),
        WAREHOUSE_KEY,
        F.col("credits_used"),
    )
    return (
        storage_totals.join(
            attributed(metering_totals, ["delivered", "clean", "extra"]),
            DATABASE_KEY,
            "left",
        )
        .select(
            *DATABASE_KEY,
            F.col("extra").alias("extra_storage_rows"),
            (F.zeroifnull("spm_extra") + F.zeroifnull("int_extra")).alias(
                "extra_metering_rows"
            ),
            _cost_expr("delivered", period, prices).alias("cost"),
            _cost_expr("clean", period, prices).alias("clean_cost"),
        )
        .filter(F.col("extra_storage_rows") + F.col("extra_metering_rows") > 0)
        .withColumn("overcharge", F.col("cost") - F.col("clean_cost"))
    )


def get_exclusion_reasons(
    account_config: DataFrame,
    database_inventory: DataFrame,
    access_errors: DataFrame,
    storage: DataFrame,
    ratios: DataFrame,
    run_date: date,
    period: Period,
    excluded_databases: Sequence[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Return why each known database is reported or excluded, using the first matching rule."""
    true_lit = F.lit(True)
    source_flags = union_by_name(
        [
            database_inventory.select(
                *DATABASE_KEY, true_lit.alias("known"), true_lit.alias("inventoried")
            ),
            ratios.select(
                *DATABASE_KEY, true_lit.alias("known"), true_lit.alias("cached")
            ),
            storage.select(
                *DATABASE_KEY,
                true_lit.alias("known"),
                (F.col("usage_date") == run_date).alias("snapshot"),
                usage_date_in_period(period).alias("history"),
            ),
            access_errors.select(*DATABASE_KEY, true_lit.alias("failed")),
        ]
    )
    database_flags = source_flags.groupBy(*DATABASE_KEY).agg(
        *(
            (F.count_if(name) > 0).alias(name)
            for name in source_flags.columns
            if name not in DATABASE_KEY
        )
    )
    is_selected = F.col("inventoried") & ~F.col("database_name").isin(
        list(excluded_databases)
    )
    outcome = (
        F.when(F.col("status").isNull(), "unconfigured")
        .when(F.col("status") != STATUS_OK, F.col("status"))
        .when(~F.col("snapshot"), "no_snapshot")
        .when(~F.col("history"), "no_history")
        .when(F.col("cached"), "reported_cached")
        .when(~is_selected, "not_selected")
        .when(F.col("failed"), "sizing_failed")
        .otherwise("reported_new")
    )
    return (
        database_flags.filter("known")
        .join(get_account_status(account_config, access_errors), "account", "left")
        .select(*DATABASE_KEY, outcome.alias("outcome"))
    )


def aggregate_cost_by_outcome(costs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate ``compute_database_costs`` by account and ``get_exclusion_reasons`` outcome."""
    return (
        costs.join(outcomes, DATABASE_KEY)
        .groupBy("account", "outcome")
        .agg(*bill_aggregates())
    )


def find_unattributed_warehouses(
    storage: DataFrame, metering: DataFrame, period: Period
) -> DataFrame:
    """Return the warehouses whose credits are not attributed to any billed database.

    ``likely_database`` is set when the warehouse name differs from a database's expected
    warehouse name only in case or in leading and trailing spaces.
    """
    expected_names = F.array(
        *(names.build_warehouse_name("database_name", w) for w in names.WORKLOADS)
    )
    databases = (
        storage.filter(usage_date_in_period(period)).select(*DATABASE_KEY).distinct()
    )
    expected_warehouses = databases.withColumn(
        "warehouse_name", F.explode(expected_names)
    )
    normalized_name = F.translate(
        F.trim("warehouse_name"), ascii_lowercase, ascii_uppercase
    )
    database_lookup = expected_warehouses.groupBy(
        "account", normalized_name.alias("loose_name")
    ).agg(F.min("database_name").alias("likely_database"))
    return (
        aggregate_credits(filter_metering_by_period(metering, period))
        .join(expected_warehouses, WAREHOUSE_KEY, "left_anti")
        .withColumn("loose_name", normalized_name)
        .join(database_lookup, ["account", "loose_name"], "left")
        .select(*WAREHOUSE_KEY, "credits", "likely_database")
    )


def reconcile_credits(
    storage: DataFrame, metering: DataFrame, run_date: date, period: Period
) -> DataFrame:
    """Break down each account's metered credits by attribution status."""
    is_run_date = F.col("usage_date") == run_date
    databases = (
        storage.filter(usage_date_in_period(period) | is_run_date)
        .groupBy(*DATABASE_KEY)
        .agg(
            F.bool_or(usage_date_in_period(period)).alias("history"),
            F.bool_or(is_run_date).alias("snapshot"),
        )
    )
    attribution_status = (
        F.when(F.col("workload").isNull(), "off_convention")
        .when(F.col("history") & F.col("snapshot"), "attributed")
        .when(F.col("history"), "no_snapshot")
        .otherwise("no_database")
    )
    status_totals = [
        total(F.when(F.col("fate") == status, F.col("credits"))).alias(status)
        for status in ("attributed", "no_snapshot", "no_database", "off_convention")
    ]
    return (
        with_workload_and_database(
            aggregate_credits(filter_metering_by_period(metering, period))
        )
        .join(databases, DATABASE_KEY, "left")
        .withColumn("fate", attribution_status)
        .groupBy("account")
        .agg(F.sum("credits").alias("metered"), *status_totals)
    )


def detect_ratio_drift(
    cached_ratios: DataFrame, fresh_ratios: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Return the databases whose relative drift from the cached ratio exceeds ``tolerance``."""
    ratio_pairs = cached_ratios.select(
        *DATABASE_KEY, F.col("ratio").alias("cached_ratio")
    ).join(
        fresh_ratios.select(*DATABASE_KEY, F.col("ratio").alias("fresh_ratio")),
        DATABASE_KEY,
    )
    changed_from_zero = (F.col("cached_ratio") == 0) & (F.col("fresh_ratio") != 0)
    return ratio_pairs.withColumn(
        "drift", F.try_divide("fresh_ratio", "cached_ratio") - 1
    ).filter((F.abs("drift") > tolerance) | changed_from_zero)


def compute_feed_quality(storage: DataFrame, metering: DataFrame) -> DataFrame:
    """Count null, negative, duplicate and late rows per feed, account and day."""
    byte_cols = ["average_database_bytes", "average_failsafe_bytes"]
    dated_metering = metering.withColumn("usage_date", metering_usage_date())
    midnight = F.lit(0)
    start_hour = F.hour("start_time")
    return union_by_name(
        [
            _compute_quality_metrics(
                storage, "storage", "database_name", midnight, byte_cols
            ),
            _compute_quality_metrics(
                dated_metering,
                "metering",
                "warehouse_name",
                start_hour,
                ["credits_used"],
            ),
        ]
    )


def _compute_quality_metrics(
    df: DataFrame, feed: str, name_col: str, hour: Column, amount_cols: Sequence[str]
) -> DataFrame:
    """Compute one feed's quality metrics, using a second scan to check candidate duplicates.

    Duplicates share the same ``hour``, so a name can only have them on a day with more rows than
    distinct hours. A Bloom filter keeps almost all other rows out of the shuffle, and the
    duplicate check itself is exact.
    """
    day_key = ["account", "usage_date"]
    name_day_hash = F.xxhash64(*day_key, name_col)
    quality_checks = {
        "null_rows": reduce(
            or_, (F.col(amount_col).isNull() for amount_col in amount_cols)
        ),
        "negative_rows": reduce(
            or_, (F.col(amount_col) < 0 for amount_col in amount_cols)
        ),
        "late_rows": F.datediff(F.col("loaded_at").cast("date"), "usage_date")
        >= LATE_THRESHOLD_DAYS,
    }
    counts_by_name = df.groupBy(*day_key, name_col).agg(
        F.count("*").alias("row_total"),
        F.zeroifnull(F.bit_count(F.bit_or(single_bit_mask(hour)))).alias(
            "hours_in_use"
        ),
        *(
            F.count_if(condition).alias(metric)
            for metric, condition in quality_checks.items()
        ),
    )
    # Aggregate across names before materializing; only duplicate candidates keep their own row.
    candidate_hash = F.when(
        F.col("row_total") > F.col("hours_in_use"), name_day_hash
    ).alias("crowded")
    counts = materialize(
        counts_by_name.groupBy(*day_key, candidate_hash).agg(
            F.count(name_col).alias("name_count"),
            *_sum_columns("row_total", *quality_checks),
        ),
        "feed-counts",
    )
    candidate_duplicates = apply_bloom_filter(
        df, counts.select("crowded").dropna(), name_day_hash
    )
    duplicate_counts = _group_duplicates(candidate_duplicates).agg(
        (F.count("*") - 1).alias("repeated_rows")
    )
    totals = _sum_columns(
        "row_total",
        "name_count",
        "null_rows",
        "negative_rows",
        "repeated_rows",
        "late_rows",
    )
    return (
        union_by_name([counts, duplicate_counts])
        .groupBy(F.lit(feed).alias("feed"), *day_key)
        .agg(*totals)
    )


def _sum_columns(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in col_names]


def _group_duplicates(df: DataFrame) -> GroupedData:
    """Group duplicate rows, comparing every column except ``loaded_at``."""
    return df.groupBy(*(name for name in df.columns if name != "loaded_at"))


def _cost_expr(measure: str, period: Period, prices: Prices) -> Column:
    """Build the cost expression for the byte total ``measure`` and its attributed credit totals."""
    return build_bill_columns(
        measure, f"spm_{measure}", f"int_{measure}", period.days, prices
    )["cost"]
