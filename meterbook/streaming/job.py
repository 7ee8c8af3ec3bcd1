"""Base class and helpers for streaming jobs: startup, catch-up and idempotent batch merges."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import staged
from meterbook.sinks.tables import ParquetTable
from meterbook.sinks.versioned import VersionedTable
from meterbook.sources.schemas import SCHEMAS, conform_to_schema, to_ddl

# Maximum micro-batch input per core, so a backlog is processed in restartable increments.
BATCH_BYTES_PER_CORE = 512 * 2**20

# Default number of hash buckets for state that is keyed by database.
STATE_BUCKETS = 8


def read_feed_stream(folder: HadoopPath, feed: str, **options: str) -> DataFrame:
    """Stream the Parquet files in ``folder`` or its partitions, using the feed's schema.

    File names must not contain glob characters such as ``{`` or ``*``: if one does, Spark reads
    the other files in the batch twice.
    """
    spark = folder.spark
    reader = spark.readStream.schema(to_ddl(SCHEMAS[feed])).options(
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        # By default, Spark ignores files that are over a week older than the latest file.
        maxFileAge="36500d",
    )
    return reader.options(**options).parquet(folder.path).selectExpr(*SCHEMAS[feed])


class StreamingJob(ABC):
    """Base class for a job that stores its tables and checkpoints under one folder.

    A new instance on the same folder resumes from the last checkpoint.
    """

    # Names of the input tables that the job streams from, in argument order.
    feeds: tuple[str, ...] = ("warehouse_metering",)

    def __init__(self, folder: HadoopPath) -> None:
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name, without starting them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        return [
            writer.option(
                "checkpointLocation", (self.folder / "checkpoints" / name).path
            )
            .trigger(**(trigger or {"processingTime": "0 seconds"}))
            .start()
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def append_to_table(table: ParquetTable, stream: DataFrame) -> DataStreamWriter:
    """Build an append writer using Spark's file sink, whose metadata log hides uncommitted files."""
    writer = conform_to_schema(stream, table.schema).writeStream.format("parquet")
    writer = writer.option("path", table.folder.path)
    return writer.partitionBy(table.partition) if table.partition else writer


def database_bucket_expr(buckets: int) -> str:
    """Return a SQL partition expression that hashes databases evenly into buckets."""
    return f"pmod(xxhash64(account, database_name), {buckets})"


def merge_batch_idempotently(
    table: VersionedTable,
    batch_df: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Reduce a micro-batch with ``aggregate`` and merge the result into the affected partitions.

    The batch is read once. Its ID is committed with the data, so a batch that is replayed after
    a restart is skipped.
    """
    progress = {"batch_id": batch_id}
    if batch_id <= table.head.progress.get("batch_id", -1):
        return
    if not table.head.folders:
        table.save(aggregate(batch_df), progress)
        return
    with staged(aggregate(batch_df), "batch") as updates_df:
        table.save(
            aggregate(table.read_overlapping(updates_df).unionByName(updates_df)),
            progress,
        )


def add_up(key: Sequence[str], rows: DataFrame) -> DataFrame:
    """Group by ``key`` and sum all other columns."""
    return rows.groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in rows.columns if c not in key)
    )
