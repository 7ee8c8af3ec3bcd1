"""Sort-based exact deduplication using only built-in Spark functions.

The normalized bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal
content adjacent, and each row is compared in full with the previous one. Hashes are used only for
partitioning and ordering, never to decide whether two rows are equal.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.columns import (
    ASCII_WHITESPACE,
    row_key,
    row_key_sort_order,
    text_or_empty,
)
from meterbook.llm.frames import select_one_per_key
from meterbook.sinks.scratch import materialize

TextNormalizer = Callable[[Column], Column]

# Range partition keys use a prefix of this length plus a hash, so sampling never collects full texts.
_SPLITTER_BYTES = 32

# The target salt bucket size is at least the row count divided by this value. That bounds both
# broadcasts below: there are fewer hot keys than this, and fewer than twice as many salt buckets.
_MAX_HOT_KEYS = 100_000


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), ASCII_WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame,
    normalizer: TextNormalizer = without_white_space,
    rank: Column | None = None,
    slice_rows: int = 500,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content_sha256`` per row.

    Among rows with equal normalized text, the one with the lowest ``rank`` is kept, with ties
    broken by the smallest id (nulls last). Null and empty texts form one group. Identical rows
    are counted individually, and exactly one row per group is kept.

    Args:
        normalizer: Normalizes the text before comparison.
        rank: A priority expression over ``docs``. By default, all rows have the same rank.
        slice_rows: Content with more copies than this may be salted across several buckets.
    """
    return _resolve_duplicates(docs, normalizer, rank, slice_rows).drop("key")


def drop_exact_duplicates(
    docs: DataFrame,
    normalizer: TextNormalizer = without_white_space,
    rank: Column | None = None,
    slice_rows: int = 500,
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns."""
    return select_one_per_key(
        docs, _resolve_duplicates(docs, normalizer, rank, slice_rows).filter("kept")
    )


def _resolve_duplicates(
    docs: DataFrame, normalizer: TextNormalizer, rank: Column | None, slice_rows: int
) -> DataFrame:
    """Group duplicates within salt buckets, then merge hot keys across buckets in a second sort."""
    rank = F.lit(0) if rank is None else rank
    content_df = docs.select(
        F.struct(rank.alias("rank"), row_key_sort_order(row_key()).alias("row")).alias(
            "claim"
        ),
        normalizer(text_or_empty()).cast("binary").alias("content"),
        F.lit(1).alias("copies"),
    ).withColumn("hash", F.xxhash64("content"))
    rows_per_bucket = max(slice_rows, math.ceil(docs.count() / _MAX_HOT_KEYS))
    runs_df = materialize(
        _aggregate_sorted_runs(_salt_hot_keys(content_df, rows_per_bucket)),
        "content-runs",
    )

    bucket_leaders_df = runs_df.filter(F.col("content").isNotNull()).withColumn(
        "slice", F.lit(None).cast("int")
    )
    global_leaders_df = _aggregate_sorted_runs(bucket_leaders_df).select(
        F.col("claim").alias("leader"),
        F.col("leader").alias("winner"),
        F.col("copies").alias("all_copies"),
    )
    canonical = F.coalesce("winner", "leader")
    return runs_df.join(F.broadcast(global_leaders_df), "leader", "left").select(
        "claim.row.key",
        "claim.row.key.doc_id",
        canonical["row"]["key"]["doc_id"].alias("keep_id"),
        F.coalesce("all_copies", "copies").alias("group_size"),
        (F.col("leads") & (F.col("claim") == canonical)).alias("kept"),
        "content_sha256",
    )


def _salt_hot_keys(df: DataFrame, rows_per_bucket: int) -> DataFrame:
    """Add a ``slice`` salt column that spreads hot keys across buckets and is otherwise null."""
    counts_df = df.groupBy("hash").count().filter(F.col("count") > rows_per_bucket)
    hot_keys_df = counts_df.select(
        "hash", F.ceil(F.col("count") / rows_per_bucket).alias("slices")
    )
    return df.join(
        F.broadcast(materialize(hot_keys_df, "crowded")), "hash", "left"
    ).withColumn("slice", F.pmod(F.xxhash64("claim"), "slices").cast("int"))


def _aggregate_sorted_runs(df: DataFrame) -> DataFrame:
    """Annotate each row with the minimum ``claim`` and total ``copies`` of its equal-content run.

    ``content`` is retained only on the first row of each salted run.
    """
    partition_cols = ["splitter", "hash", "slice"]
    ordered_window = Window.partitionBy(*partition_cols).orderBy("content", "claim")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = F.col("leads")
    content = F.col("content")
    return (
        df.withColumn("splitter", F.substring(content, 1, _SPLITTER_BYTES))
        .repartitionByRange(*partition_cols)
        .withColumn("leads", ~content.eqNullSafe(F.lag(content).over(ordered_window)))
        .withColumn(
            "leader",
            F.last(F.when(is_run_start, F.col("claim")), True).over(running_window),
        )
        .withColumn("content_sha256", F.sha2(content, 256))
        .withColumn(
            "content", F.when(is_run_start & F.col("slice").isNotNull(), content)
        )
        .withColumn(
            "copies",
            F.sum("copies").over(Window.partitionBy(*partition_cols, "leader")),
        )
        .select(
            "claim", "leader", "leads", "copies", "hash", "content", "content_sha256"
        )
    )
