"""Streaming jobs over daily storage usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterbook.functions.amounts import (
    INTEGER_DECIMAL_TYPE,
    bytes_to_gib_per_day,
    stored_bytes,
)
from meterbook.operators import selection
from meterbook.operators.frames import DATABASE_KEY
from meterbook.operators.usage import measured
from meterbook.settings import SYSTEM_DATABASES
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.tables import ParquetTable
from meterbook.sinks.versioned import VersionedTable
from meterbook.streaming.job import (
    STATE_BUCKETS,
    StreamingJob,
    add_up,
    database_bucket_expr,
    merge_batch_idempotently,
)

_DATABASE_KEY_SCHEMA = dict.fromkeys(DATABASE_KEY, "string")


class LatestStorage(StreamingJob):
    """Maintain a storage snapshot of each database's latest measured day.

    Only that day's exact total is stored, since an earlier day can never become the latest again.
    A batch rewrites only the ``buckets`` that contain its databases.
    """

    feeds = ("storage_usage",)

    def __init__(self, folder: HadoopPath, buckets: int = STATE_BUCKETS) -> None:
        super().__init__(folder)
        schema = {
            **_DATABASE_KEY_SCHEMA,
            "usage_date": "date",
            "row_total": "bigint",
            "stored_bytes": INTEGER_DECIMAL_TYPE,
        }
        self.snapshots = VersionedTable(
            folder / "snapshots", schema, database_bucket_expr(buckets)
        )

    def writers(self, storage_df: DataFrame) -> dict[str, DataStreamWriter]:
        bytes_col = stored_bytes().alias("stored_bytes")
        measured_df = measured(storage_df).select(
            *DATABASE_KEY, "usage_date", F.lit(1).alias("row_total"), bytes_col
        )
        return {"snapshots": measured_df.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_daily_totals(df: DataFrame) -> DataFrame:
            daily_df = add_up([*DATABASE_KEY, "usage_date"], df)
            return daily_df.groupBy(*DATABASE_KEY).agg(
                F.max("usage_date").alias("usage_date"),
                F.max_by("row_total", "usage_date").alias("row_total"),
                F.max_by("stored_bytes", "usage_date").alias("stored_bytes"),
            )

        merge_batch_idempotently(
            self.snapshots, batch_df, batch_id, get_latest_daily_totals
        )

    def result(self) -> DataFrame:
        snapshot_gib = bytes_to_gib_per_day(F.col("stored_bytes")).alias("snapshot_gib")
        return self.snapshots.read().select(
            *DATABASE_KEY, "usage_date", "row_total", snapshot_gib
        )


class SizingQueue(StreamingJob):
    """Queue a configured account's database for sizing when it first appears without a ratio.

    The queue table is also the deduplication state. Each batch is reduced to its distinct
    databases, and only those are looked up in the ratio cache and the queue. Ratios saved later
    take effect after the next restart.
    """

    feeds = ("storage_usage",)

    def __init__(
        self,
        folder: HadoopPath,
        account_config: DataFrame,
        ratios: DataFrame,
        excluded: Sequence[str] = SYSTEM_DATABASES,
    ) -> None:
        super().__init__(folder)
        self.queue = ParquetTable(folder / "queue", _DATABASE_KEY_SCHEMA)
        self._account_config = account_config
        self._ratios = ratios
        self._excluded = excluded

    def writers(self, storage_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "queue": storage_df.select(*DATABASE_KEY).writeStream.foreachBatch(
                self.add_batch
            )
        }

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        selected_df = selection.select_databases(
            self._account_config, batch_df, self._excluded
        )
        self.queue.append_missing(
            selection.find_uncached_databases(selected_df, self._ratios), DATABASE_KEY
        )

    def result(self) -> DataFrame:
        return self.queue.read()
