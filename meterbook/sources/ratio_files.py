"""Read legacy ratio files: JSON objects that map ``<Env>_<Region>_<database>`` to a ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions import names, parsing
from meterbook.functions.columns import evaluate_once
from meterbook.operators.frames import DATABASE_KEY
from meterbook.sinks.files import HadoopPath
from meterbook.sources.schemas import (
    RATIO_FILES_SCHEMA,
    conform_to_schema,
    create_empty_df,
)


def read_ratio_files(folder: HadoopPath) -> DataFrame:
    """Read the files under ``folder/account=<name>/`` as a ``ratio_files`` table."""
    if not folder.children():
        return create_empty_df(folder.spark, RATIO_FILES_SCHEMA)
    reader = folder.spark.read.schema("value string, account string")
    raw_df = reader.text(folder.path, wholetext=True)
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    files_df = raw_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.coalesce("account", F.lit("")).alias("account"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("saved_at"),
        F.col("value").alias("body"),
    )
    return conform_to_schema(files_df, RATIO_FILES_SCHEMA)


def parse_ratio_files(ratio_files: DataFrame) -> DataFrame:
    """Add parsed ``members`` for valid files and a rejection ``reason`` for invalid ones.

    A valid file is a single well-formed JSON object with numeric values. Invalid files are rejected
    in full, because a truncated file may end in the middle of a number.
    """
    parsed_df = ratio_files.select(
        *RATIO_FILES_SCHEMA,
        evaluate_once(parsing.parse_json_object(F.col("body"))).alias("parsed"),
    )
    reason = (
        F.when(F.zeroifnull(F.length("body")) == 0, "empty_file")
        .when(F.col("parsed").isNull(), "not_a_json_object")
        .when(
            ~F.forall(F.map_values("parsed"), parsing.is_json_number),
            "value_not_a_number",
        )
    )
    members = F.map_entries("parsed").cast(
        "array<struct<ratio_key: string, ratio: double>>"
    )
    return parsed_df.withColumn("reason", reason).select(
        *RATIO_FILES_SCHEMA,
        "reason",
        F.when(F.col("reason").isNull(), members).alias("members"),
    )


def explode_ratios(parsed_files: DataFrame) -> DataFrame:
    """Return one row per valid file and key, keeping the last value of any duplicate key."""
    file_cols = ["file_id", "account", "saved_at"]
    members_df = parsed_files.select(
        *file_cols, F.posexplode("members").alias("place", "member")
    )
    return (
        members_df.groupBy(*file_cols, F.col("member.ratio_key").alias("ratio_key"))
        .agg(F.max_by("member.ratio", "place").alias("ratio"))
        .withColumn("database_name", names.parse_ratio_key_database("ratio_key"))
    )


def get_latest_ratios(ratios: DataFrame) -> DataFrame:
    """Return each database's latest ``ratio`` and its ``file_id`` from ``explode_ratios`` output."""
    latest = F.max(F.struct("saved_at", "file_id", "ratio_key", "ratio")).alias(
        "newest"
    )
    return (
        ratios.groupBy(*DATABASE_KEY)
        .agg(latest)
        .select(*DATABASE_KEY, "newest.ratio", "newest.file_id")
    )
