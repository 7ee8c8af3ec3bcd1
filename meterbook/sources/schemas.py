"""The declared schema of every input table, as a mapping of column name to Spark SQL type."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Schema = Mapping[str, str]

# The accounts to report on. `selected` lists manually selected databases.
ACCOUNT_CONFIG_SCHEMA = {
    "account": "string",
    "account_key": "string",
    "selected": "array<string>",
}

# Report run parameters. The date range is stored as unparsed user input.
REPORT_REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "run_date": "date",
    "period_mode": "string",
    "date_from": "string",
    "date_to": "string",
    "all_databases": "boolean",
}

# One row per database lifetime, so a dropped and re-created database has multiple rows.
DATABASE_INVENTORY = {
    "account": "string",
    "database_name": "string",
    "created_on": "date",
    "dropped_on": "date",
}

# One row per table or view. `row_count` is set when only part of the content is available.
TABLE_INVENTORY_SCHEMA = {
    "table_id": "bigint",
    "account": "string",
    "table_catalog": "string",
    "table_schema": "string",
    "table_name": "string",
    "table_type": "string",
    "row_count": "bigint",
}

# Access errors for a table, a database (null table_id) or an account (null database_name).
ACCESS_ERRORS_SCHEMA = {
    "account": "string",
    "database_name": "string",
    "table_id": "bigint",
    "message": "string",
}

# Daily storage usage; a database may have any number of rows per day.
STORAGE_USAGE_SCHEMA = {
    "account": "string",
    "usage_date": "date",
    "database_name": "string",
    "average_database_bytes": "bigint",
    "average_failsafe_bytes": "bigint",
    "loaded_at": "timestamp_ntz",
}

# Credits per warehouse and metering interval.
WAREHOUSE_METERING_SCHEMA = {
    "account": "string",
    "start_time": "timestamp_ntz",
    "warehouse_name": "string",
    "credits_used": "decimal(38,9)",
    "loaded_at": "timestamp_ntz",
}
USAGE_TABLES = ("storage_usage", "warehouse_metering")

# Metering with its partition column: `usage_date` is the date of `start_time`.
PARTITIONED_METERING_SCHEMA = {**WAREHOUSE_METERING_SCHEMA, "usage_date": "date"}

# Compression ratio (text size divided by compressed size), one row per database.
RATIO_CACHE_SCHEMA = {"account": "string", "database_name": "string", "ratio": "double"}

# JSON ratio files from legacy installations, one row per file.
RATIO_FILES_SCHEMA = {
    "file_id": "bigint",
    "account": "string",
    "saved_at": "timestamp_ntz",
    "body": "string",
}

# Raw lines of usage exports; `feed` is `storage` (CSV) or `metering` (JSON).
EXPORT_LINES_SCHEMA = {
    "line_id": "bigint",
    "account": "string",
    "feed": "string",
    "exported_at": "timestamp_ntz",
    "raw_line": "string",
}

# Table content. Each of these inputs is the union of all tenant tables that share a schema.
TICKET_ROWS_SCHEMA = {
    "row_id": "bigint",
    "table_id": "bigint",
    "opened_on": "date",
    "subject": "string",
    "body": "string",
    "priority": "int",
    "resolved": "boolean",
    "tags": "array<string>",
}
DEVICE_ROWS_SCHEMA = {
    "row_id": "bigint",
    "table_id": "bigint",
    "device": "string",
    "read_on": "date",
    "counter": "bigint",
    "healthy": "boolean",
    "levels": "array<int>",
    "site": "struct<place:string,storey:int>",
}
CONTENT_LAYOUTS = ("ticket_rows", "device_rows")

SCHEMAS: Mapping[str, Schema] = {
    "account_config": ACCOUNT_CONFIG_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
    "database_inventory": DATABASE_INVENTORY,
    "table_inventory": TABLE_INVENTORY_SCHEMA,
    "access_errors": ACCESS_ERRORS_SCHEMA,
    "storage_usage": STORAGE_USAGE_SCHEMA,
    "warehouse_metering": WAREHOUSE_METERING_SCHEMA,
    "ratio_cache": RATIO_CACHE_SCHEMA,
    "ratio_files": RATIO_FILES_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "ticket_rows": TICKET_ROWS_SCHEMA,
    "device_rows": DEVICE_ROWS_SCHEMA,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"cast({name} as {data_type}) as {name}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = (
        f"cast(null as {data_type}) as {name}" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_columns).filter("false")


def create_local_df(
    spark: SparkSession, schema: Schema, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of job metadata, such as one status per account.

    Missing values become null. Unlike ``createDataFrame``, this starts no Python workers on the
    executors.
    """
    parsed = F.from_json(F.lit(json.dumps(records)), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
