"""Discover databases and tables in the Spark catalog so that they can be sized in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterbook.functions.columns import quote_identifier
from meterbook.settings import SYSTEM_DATABASES, SYSTEM_SCHEMAS


def list_databases(
    spark: SparkSession, excluded: Sequence[str] = (*SYSTEM_DATABASES, *SYSTEM_SCHEMAS)
) -> list[str]:
    """List the current catalog's databases. ``excluded`` is case-insensitive, as catalogs are."""
    excluded_lower = {name.lower() for name in excluded}
    names = (row.namespace for row in spark.sql("SHOW NAMESPACES").collect())
    return [name for name in names if name.lower() not in excluded_lower]


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List a database's tables and views as qualified names that ``spark.table`` accepts."""
    tables = spark.sql(
        "SHOW TABLES IN IDENTIFIER(:database)", {"database": database}
    ).collect()
    return [
        f"{database}.{quote_identifier(row.tableName)}"
        for row in tables
        if not row.isTemporary
    ]
