"""Incrementally update a table of daily warehouse credits from new metering data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.amounts import CREDITS_TYPE
from meterbook.functions.periods import metering_usage_date, timestamp_ntz_literal
from meterbook.operators.frames import WAREHOUSE_KEY
from meterbook.operators.usage import aggregate_credits
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import staged
from meterbook.sinks.versioned import VersionedTable

DAILY_CREDITS_SCHEMA = {
    "account": "string",
    "warehouse_name": "string",
    "usage_date": "date",
    "intervals": "bigint",
    "credits": CREDITS_TYPE,
}

# Data arrives days late rather than months, so a run rewrites only the last few weekly partitions.
WEEK_PARTITION_EXPR = "trunc(usage_date, 'week')"

# Filters on file metadata are applied during file listing, so pruned files are never opened.
_FILE_FINGERPRINT_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size)"

# Sentinel for "no load-time cutoff". Sorts after every ISO 8601 timestamp.
_FULLY_MERGED = "full"


def as_daily_credits(metering: DataFrame) -> DataFrame:
    """Map metering rows to the daily credits schema, so one aggregation adds them to stored totals."""
    credits = F.zeroifnull("credits_used").alias("credits")
    return metering.select(
        *WAREHOUSE_KEY, metering_usage_date(), F.lit(1).alias("intervals"), credits
    )


class DailyCreditsTable:
    """Daily credit totals, committed together with a checkpoint of the merged metering files.

    Progress is tracked per file rather than by exporter timestamp, so files may arrive out of order.
    The source must be append-only: rows rewritten under a new file name are double-counted.
    """

    def __init__(self, folder: HadoopPath) -> None:
        schema = {**DAILY_CREDITS_SCHEMA, "first_run": "bigint", "last_run": "bigint"}
        self._table = VersionedTable(folder, schema, WEEK_PARTITION_EXPR)

    @property
    def runs(self) -> int:
        """The latest run number, or 0 before the first run."""
        return self._table.head.version

    def merge(self, metering: DataFrame, loaded_before: datetime | None = None) -> int:
        """Merge unprocessed rows into the totals and return the number of files read.

        ``metering`` must be a file-based source. Fully merged files are skipped, and the rest are
        scanned once. Rows loaded at or after ``loaded_before`` are deferred to a later run.
        Raises ``ValueError`` if the size of a previously merged file has changed.
        """
        checkpoint = {
            path: entry
            for commit in self._table.history()
            for path, entry in commit.progress["files"].items()
        }
        cutoff = loaded_before.isoformat() if loaded_before else _FULLY_MERGED
        with staged(
            _aggregate_pending_files(metering, checkpoint.values(), cutoff), "arrived"
        ) as totals:
            files = {}
            for path, fingerprint in (
                totals.select("path", "stamp").distinct().collect()
            ):
                prev_fingerprint, prev_cutoff = checkpoint.get(
                    path, (fingerprint, cutoff)
                )
                if fingerprint != prev_fingerprint:
                    raise ValueError(f"{path} has changed since it was merged")
                files[path] = fingerprint, max(cutoff, prev_cutoff)
            run_number = F.lit(self.runs + 1)
            changes = totals.filter("due").withColumns(
                {"first_run": run_number, "last_run": run_number}
            )
            existing = self._table.read_overlapping(changes)
            self._table.save(_merge_daily_totals(existing, changes), {"files": files})
        return len(files)

    def read(self, since_run: int | None = None) -> DataFrame:
        """Return the totals, with each row's change from ``since_run`` onward as ``merge_action``.

        Defaults to the latest run only. If that run found no new data, every row is ``kept``.
        """
        start_run = self.runs if since_run is None else since_run
        action = (
            F.when(F.col("first_run") >= start_run, "inserted")
            .when(F.col("last_run") >= start_run, "updated")
            .otherwise("kept")
        )
        return self._table.read().select(
            *DAILY_CREDITS_SCHEMA, action.alias("merge_action")
        )


def _aggregate_pending_files(
    metering: DataFrame, merged_files: Iterable[tuple], cutoff: str
) -> DataFrame:
    """Aggregate daily totals for each file not yet fully merged; ``due`` flags those to merge now.

    ``merged_files`` holds each known file's fingerprint and the load-time cutoff it is merged up to.
    """
    fingerprints_by_cutoff: dict[str, list[str]] = {}
    for fingerprint, file_cutoff in merged_files:
        fingerprints_by_cutoff.setdefault(file_cutoff, []).append(f"{fingerprint}L")

    def is_loaded_before(timestamp: str) -> Column:
        if timestamp == _FULLY_MERGED:
            return F.lit(True)
        return (
            F.col("loaded_at")
            < timestamp_ntz_literal(datetime.fromisoformat(timestamp))
        ).eqNullSafe(True)

    should_merge = is_loaded_before(cutoff)
    for file_cutoff, fingerprints in fingerprints_by_cutoff.items():
        matches_file = F.expr(
            f"{_FILE_FINGERPRINT_EXPR} IN ({', '.join(fingerprints)})"
        )
        if file_cutoff == _FULLY_MERGED:
            metering = metering.filter(~matches_file)
        else:
            should_merge &= ~(matches_file & is_loaded_before(file_cutoff))
    file_cols = [
        F.col("_metadata.file_path").alias("path"),
        F.expr(_FILE_FINGERPRINT_EXPR).alias("stamp"),
    ]
    flagged = metering.select("*", *file_cols, should_merge.alias("due"))
    return aggregate_credits(flagged, metering_usage_date(), "path", "stamp", "due")


def _merge_daily_totals(existing: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        existing.unionByName(changes.select(*existing.columns))
        .groupBy(*WAREHOUSE_KEY, "usage_date")
        .agg(
            F.sum("intervals").alias("intervals"),
            F.sum("credits").alias("credits"),
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
        )
    )
