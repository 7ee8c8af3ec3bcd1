"""Plain Parquet tables that external tools can read directly."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, Window
from pyspark.sql import functions as F

from meterbook.operators.bloom import apply_bloom_filter
from meterbook.sinks.files import HadoopPath
from meterbook.sinks.scratch import staged
from meterbook.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df

ROWS_PER_FILE = 250_000

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def small_file_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that caps rows per file to balance downstream sorts and aggregations.

    One task reads a whole Parquet row group, which would otherwise hold millions of narrow rows.
    """
    return rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)


def get_partition_values(rows: DataFrame, partition: Column | str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as date or bucket."""
    return sorted(row[0] for row in rows.select(partition).distinct().collect())


class ParquetTable:
    """A folder of Parquet files with a declared schema, optionally partitioned by date."""

    def __init__(
        self, folder: HadoopPath, schema: Schema, partition_col: str | None = None
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition = partition_col

    def read(self, partitions: Sequence[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing files in the others."""
        if partitions is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            partition_names = {f"{self.partition}={value}" for value in partitions}
            paths = [
                child.path
                for child in self.folder.children()
                if child.name in partition_names
            ]
        spark = self.folder.spark
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).selectExpr(*self.schema)

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).mode("append").parquet(self.folder.path)

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key is not already in the table.

        The call is idempotent, and a retry completes an interrupted write. The key must determine
        the partition, because only the partitions present in ``rows`` are checked.
        """
        if self.folder.exists():
            rows = rows.join(self._overlapping(rows), list(key), "left_anti")
        self.append(rows)

    def append_distinct(self, rows: DataFrame) -> None:
        """Deduplicate ``rows`` and append those not already stored, using null-safe equality.

        ``rows`` is read once. A Bloom filter narrows the existing rows in its partitions to likely
        duplicates, so the shuffle scales with ``rows`` rather than with the table. A single range
        shuffle, sized to about one file per range, both co-locates duplicates and clusters the
        rows by partition for the write.
        """
        sort_cols = sorted(self.schema, key=lambda name: name != self.partition)
        dedup_window = Window.partitionBy(*sort_cols).orderBy("_is_new")
        observation = Observation()
        observed_df = conform_to_schema(rows, self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        with staged(observed_df, "distinct") as incoming_df, self._possible_copies(
            incoming_df
        ) as existing_df:
            new_df = (
                incoming_df.withColumn("_is_new", F.lit(True))
                .unionByName(existing_df.withColumn("_is_new", F.lit(False)))
                .repartitionByRange(
                    observation.get["rows"] // ROWS_PER_FILE + 1, *sort_cols
                )
                .withColumn("_copy", F.row_number().over(dedup_window))
                .filter("_copy = 1 and _is_new")
                .select(*self.schema)
            )
            new_df.write.parquet(self.folder.path, "append", self.partition)

    def partitions(self) -> list[date]:
        """List the dates of the existing partitions."""
        partition_specs = (
            child.name.partition("=") for child in self.folder.children()
        )
        return [
            date.fromisoformat(value)
            for name, _, value in partition_specs
            if name == self.partition
        ]

    def replace_partitions(
        self, rows: DataFrame, partitions: Sequence[date] | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, optionally limited to ``partitions``.

        Files are swapped only after all tasks have succeeded, so ``rows`` may read this table.
        """
        if self.partition is None:
            raise ValueError("the table is not partitioned")
        if partitions is not None:
            rows = rows.filter(
                F.col(self.partition).cast("string").isin(*map(str, partitions))
            )
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path)

    def withdraw(self, partition: date) -> None:
        """Remove a partition from the table and archive its files under ``_withdrawn``."""
        name = f"{self.partition}={partition}"
        archive = self.folder / f"_withdrawn/{uuid4().hex}"
        archive.make_folder()
        (self.folder / name).move_to(archive / name)

    def _possible_copies(self, rows: DataFrame) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding all stored duplicates of ``rows``, plus false positives.

        The result is staged because a range shuffle evaluates its input twice: once to sample the
        range boundaries and once to shuffle.
        """
        if not self.folder.exists():
            return nullcontext(self.read())
        row_hash = F.xxhash64(*self.schema)
        pruned_df = self._without_new_days(rows)
        candidates_df = apply_bloom_filter(
            self._overlapping(pruned_df), pruned_df.select(row_hash), row_hash
        )
        return staged(candidates_df, "copies")

    def _without_new_days(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to stored dates for data skipping, unless a null partition exists."""
        partition_specs = (
            child.name.partition("=") for child in self.folder.children()
        )
        existing_dates = [
            value for name, _, value in partition_specs if name == self.partition
        ]
        if self.partition is None or _NULL_PARTITION in existing_dates:
            return rows
        return rows.filter(F.col(self.partition).isin(existing_dates))

    def _overlapping(self, rows: DataFrame) -> DataFrame:
        can_prune = self.partition and self.folder.exists()
        return self.read(
            get_partition_values(rows, self.partition) if can_prune else None
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer that rebalances to avoid small files and split skewed partitions."""
        rows = conform_to_schema(rows, self.schema)
        if self.partition is None:
            return rows.write
        return rows.hint("rebalance", self.partition).write.partitionBy(self.partition)
