"""Queries for the serialized text size of tenant data per row, column, table and database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterbook.jobs.table_sizing import size_stored_tables
from meterbook.operators import sample_quality, sampling, sizing
from meterbook.operators.frames import DATABASE_KEY
from meterbook.operators.selection import get_tenant_tables
from meterbook.sources.inputs import Inputs

# Default tables for ``any_schema_table_sizing``. Their schemas are unrelated.
STORED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def row_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the width of each content row when serialized as a line of text."""
    widths_df = sampling.compute_row_widths(Inputs.from_folder(spark, data_dir).content)
    return widths_df.select("source", "row_id", "table_id", "width")


def table_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in each table's sizing sample, with the table's exact row count."""
    return sampling.get_first_rows_sample(Inputs.from_folder(spark, data_dir).content)


def table_size_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the text size of each table in the inventory from its sample and row count."""
    inputs = Inputs.from_folder(spark, data_dir)
    tables_df = get_tenant_tables(inputs.table_inventory)
    return sizing.table_sizes(tables_df, inputs.access_errors, inputs.content)


def database_text_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the text size of each fully readable database in the inventory."""
    inputs = Inputs.from_folder(spark, data_dir)
    databases_df = inputs.database_inventory.select(*DATABASE_KEY).distinct()
    return sizing.estimate_database_sizes(
        databases_df, inputs.table_inventory, inputs.access_errors, inputs.content
    )


def any_schema_table_sizing(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = STORED_TABLES
) -> DataFrame:
    """Return the text size of Parquet tables of any schema; unreadable tables get null metrics."""
    sizes_df = size_stored_tables(
        spark,
        table_names,
        lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"),
    )
    return sizes_df.drop("error")


def sample_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's estimated size with the exact size from a full scan."""
    return sample_quality.compute_estimation_errors(
        Inputs.from_folder(spark, data_dir).content
    )


def random_sample_size_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate each table's size from a uniform random sample, with a standard error."""
    return sample_quality.estimate_sizes_from_random_sample(
        Inputs.from_folder(spark, data_dir).content, seed=seed
    )


def adaptive_sample_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's size, doubling the sample until the mean row width converges."""
    return sample_quality.estimate_sizes_adaptively(
        Inputs.from_folder(spark, data_dir).content
    )


def column_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each table's text size by column."""
    return sample_quality.profile_columns(Inputs.from_folder(spark, data_dir).content)
