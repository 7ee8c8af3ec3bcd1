"""Load raw usage exports into tables and restate the storage history from them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.periods import metering_usage_date
from meterbook.operators.frames import DATABASE_KEY, symmetric_difference, union_by_name
from meterbook.session import run_concurrently
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import materialize
from meterbook.sinks.tables import ParquetTable, get_partition_values
from meterbook.sources.exports import parse_metering_lines, parse_storage_lines
from meterbook.sources.schemas import PARTITIONED_METERING_SCHEMA, STORAGE_USAGE_SCHEMA

# These schemas extend the usage table schemas, so any job can read loaded lines as a usage table.
LOADED_STORAGE_SCHEMA = {"line_id": "bigint", **STORAGE_USAGE_SCHEMA}
LOADED_METERING_SCHEMA = {"line_id": "bigint", **PARTITIONED_METERING_SCHEMA}
REJECTED_LINES_SCHEMA = {
    "line_id": "bigint",
    "account": "string",
    "exported_at": "timestamp_ntz",
    "raw_line": "string",
    "reason": "string",
}

_DATABASE_DAY_KEY = [*DATABASE_KEY, "usage_date"]


@dataclass(frozen=True)
class Feed:
    """The parser for one type of export line, with the tables for its valid and rejected lines."""

    parse: Callable[[DataFrame], DataFrame]
    table: ParquetTable
    rejects: ParquetTable

    def load(self, export_lines: DataFrame) -> list[date]:
        """Append lines not already loaded and return the usage dates of all valid input lines."""
        is_accepted = F.col("accepted")
        # Parse once for both tables, keeping the raw text only for rejected lines.
        rejected_text = F.when(~is_accepted, F.col("raw_line"))
        parsed = materialize(
            self.parse(export_lines).withColumn("raw_line", rejected_text), "lines"
        )
        valid_lines = parsed.filter(is_accepted).withColumnRenamed(
            "exported_at", "loaded_at"
        )
        *_, usage_dates = run_concurrently(
            parsed.sparkSession,
            [
                lambda: self.table.append_missing(valid_lines, ["line_id"]),
                lambda: self.rejects.append_missing(
                    parsed.filter(~is_accepted), ["line_id"]
                ),
                lambda: get_partition_values(valid_lines, "usage_date"),
            ],
        )
        return usage_dates

    def read(self) -> DataFrame:
        """Return the union of valid and rejected lines, with an ``accepted`` flag."""
        lines = union_by_name([self.table.read(), self.rejects.read()])
        return lines.withColumn("accepted", F.col("reason").isNull())


def storage_feed(target: HadoopPath, quarantine: HadoopPath) -> Feed:
    table = ParquetTable(target, LOADED_STORAGE_SCHEMA, "usage_date")
    return Feed(
        parse_storage_lines, table, ParquetTable(quarantine, REJECTED_LINES_SCHEMA)
    )


def metering_feed(target: HadoopPath, quarantine: HadoopPath) -> Feed:
    def parse(lines: DataFrame) -> DataFrame:
        return parse_metering_lines(lines).withColumn(
            "usage_date", metering_usage_date()
        )

    table = ParquetTable(target, LOADED_METERING_SCHEMA, "usage_date")
    return Feed(parse, table, ParquetTable(quarantine, REJECTED_LINES_SCHEMA))


def ingest_storage(
    export_lines: DataFrame, target: HadoopPath, quarantine: HadoopPath
) -> DataFrame:
    """Load valid storage lines into ``target`` and rejected lines into ``quarantine``.

    Lines already loaded are skipped. Returns the union of both tables, with an ``accepted`` flag.
    """
    feed = storage_feed(target, quarantine)
    feed.load(export_lines)
    return feed.read()


def ingest_metering(
    export_lines: DataFrame, target: HadoopPath, quarantine: HadoopPath
) -> DataFrame:
    """Like ``ingest_storage``, but for metering lines."""
    feed = metering_feed(target, quarantine)
    feed.load(export_lines)
    return feed.read()


def storage_history(folder: HadoopPath) -> ParquetTable:
    """Return the ``storage_usage`` table, partitioned by ``usage_date``."""
    return ParquetTable(folder, STORAGE_USAGE_SCHEMA, "usage_date")


def restate_storage(history: ParquetTable, export_lines: DataFrame) -> None:
    """Upsert the latest valid line per database and date, replacing all history rows for that key.

    Only the date partitions present in the input are read, and only those that change are
    rewritten, so rerunning with the same lines modifies no files.
    """
    valid_lines = parse_storage_lines(export_lines).filter("accepted")
    restate_from_loaded(
        history, valid_lines.withColumnRenamed("exported_at", "loaded_at")
    )


def restate_from_loaded(history: ParquetTable, loaded_lines: DataFrame) -> None:
    """Like ``restate_storage``, but for lines already loaded into a table."""
    updates = materialize(_get_latest_lines(loaded_lines), "restated")
    existing = history.read(get_partition_values(updates, "usage_date"))
    matched = existing.join(updates, _DATABASE_DAY_KEY, "left_semi")
    changed_dates = get_partition_values(
        symmetric_difference(matched, updates), "usage_date"
    )
    if changed_dates:
        unmatched = history.read(changed_dates).join(
            updates, _DATABASE_DAY_KEY, "left_anti"
        )
        history.replace_partitions(unmatched.unionByName(updates), changed_dates)


def _get_latest_lines(loaded_lines: DataFrame) -> DataFrame:
    version = F.struct(
        "loaded_at", "line_id", "average_database_bytes", "average_failsafe_bytes"
    )
    return (
        loaded_lines.groupBy(*_DATABASE_DAY_KEY)
        .agg(F.max(version).alias("newest"))
        .select(*_DATABASE_DAY_KEY, "newest.*")
        .select(*STORAGE_USAGE_SCHEMA)
    )
