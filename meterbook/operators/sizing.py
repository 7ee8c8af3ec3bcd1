"""Estimate the uncompressed text size of tables and databases, and their expansion ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import (
    GIB,
    round_double,
    extrapolate_sample_size,
    share,
)
from meterbook.operators.frames import DATABASE_KEY
from meterbook.operators.sampling import ContentByLayout, compute_sample_totals
from meterbook.operators.selection import get_tenant_tables
from meterbook.settings import SAMPLE_ROWS
from meterbook.sinks.scratch import materialize


def table_sizes(
    tables: DataFrame,
    access_errors: DataFrame,
    content: ContentByLayout,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Compute sample totals, ``total_rows`` and ``estimated_bytes`` for each table.

    ``tables`` is the output of ``get_tenant_tables``. The estimate is the sample's mean row width
    times the row count, using the inventory's ``row_count`` when available. Tables with an access
    error are marked as not ``readable``, are not sampled, and have null metrics.
    """
    unreadable_tables = access_errors.select(
        "table_id", F.lit(False).alias("readable")
    ).distinct()
    tables = tables.select("table_id", *DATABASE_KEY, "row_count")
    flagged_tables = tables.join(unreadable_tables, "table_id", "left").fillna(
        {"readable": True}
    )
    materialized_tables = materialize(flagged_tables, "tables")
    sample_totals = compute_sample_totals(
        content, materialized_tables.filter("readable"), sample_rows
    )

    is_readable = F.col("readable")
    total_rows = F.when(is_readable, F.coalesce("row_count", "content_rows", F.lit(0)))
    return materialized_tables.join(sample_totals, "table_id", "left").select(
        "table_id",
        *DATABASE_KEY,
        "readable",
        F.when(is_readable, F.zeroifnull("sample_rows")).alias("sample_rows"),
        "sample_chars",
        total_rows.alias("total_rows"),
        extrapolate_sample_size(
            F.col("sample_chars"), F.col("sample_rows"), total_rows
        ).alias("estimated_bytes"),
    )


def get_failed_databases(access_errors: DataFrame) -> DataFrame:
    """Return the databases that are not fully readable, with the failure ``reason``."""
    reason = F.when(F.bool_or(F.col("table_id").isNull()), "listing_failed")
    return (
        access_errors.filter(F.col("database_name").isNotNull())
        .groupBy(*DATABASE_KEY)
        .agg(reason.otherwise("table_unreadable").alias("reason"))
    )


def exclude_failed_databases(
    databases: DataFrame, access_errors: DataFrame
) -> DataFrame:
    """Filter out the databases returned by ``get_failed_databases``."""
    return databases.join(
        get_failed_databases(access_errors), DATABASE_KEY, "left_anti"
    )


def filter_fully_readable(databases: DataFrame, access_errors: DataFrame) -> DataFrame:
    """Keep the ``databases`` with no access errors at the table, database or account level."""
    account_errors = access_errors.filter(F.col("database_name").isNull())
    return exclude_failed_databases(databases, access_errors).join(
        account_errors, "account", "left_anti"
    )


def find_databases_missing_content(tables: DataFrame, sizes: DataFrame) -> DataFrame:
    """Find databases whose content is missing from the input, based on ``tables`` and ``sizes``.

    Content is missing if a table has a positive ``row_count`` but no sampled rows, or if the
    database has no sampled rows at all and at least one table has a null ``row_count``.
    """
    has_content = F.col("sample_rows") > 0
    row_count = F.col("row_count")
    is_missing_content = F.bool_or(~has_content & (row_count > 0)) | (
        ~F.bool_or(has_content) & F.bool_or(row_count.isNull())
    )
    return (
        tables.join(sizes.select("table_id", "sample_rows"), "table_id")
        .groupBy(*DATABASE_KEY)
        .agg(is_missing_content.alias("unseen"))
        .filter("unseen")
        .select(*DATABASE_KEY)
    )


def estimate_database_sizes(
    databases: DataFrame,
    table_inventory: DataFrame,
    access_errors: DataFrame,
    content: ContentByLayout,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add summed table estimates, in bytes and as ``size_gib``, to the distinct ``databases``.

    Databases that are not fully readable are excluded, because a partial size would permanently
    cache an incorrect ratio. A database with no tables has size 0.
    """
    readable_databases = exclude_failed_databases(databases, access_errors)
    tables = get_tenant_tables(table_inventory, readable_databases)
    return sum_table_sizes(
        readable_databases, table_sizes(tables, access_errors, content, sample_rows)
    )


def sum_table_sizes(databases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Aggregate table ``sizes`` per database and join the totals to ``databases``."""
    totals = sizes.groupBy(*DATABASE_KEY).agg(
        F.count("*").alias("table_count"),
        F.count("estimated_bytes").alias("sized_tables"),
        F.sum("estimated_bytes").alias("estimated_bytes"),
    )
    return (
        databases.join(totals, DATABASE_KEY, "left")
        .fillna(0, ["table_count", "sized_tables", "estimated_bytes"])
        .withColumn(
            "size_gib", round_double(F.col("estimated_bytes").cast("double") / GIB)
        )
    )


def compute_expansion_ratios(sizes: DataFrame) -> DataFrame:
    """Compute each database's ``ratio`` of rounded ``size_gib`` to rounded ``snapshot_gib``.

    Falls back to ``size_gib`` when the snapshot is zero or missing.
    """
    ratio = round_double(share(F.col("size_gib"), F.col("snapshot_gib")))
    return sizes.select(*DATABASE_KEY, F.coalesce(ratio, "size_gib").alias("ratio"))
