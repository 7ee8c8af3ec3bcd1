"""Cross-document line deduplication using only built-in Spark functions.

A line shared by many documents is kept in only one of them. Each line is reduced to a 128-bit
hash. The hashes are range-partitioned and sorted by document and position, so first occurrences
can be identified in a single pass. The result is a compressed bitmap per document, computed
without shuffling any line text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.columns import set_bit_positions, single_bit_mask
from meterbook.llm.columns import (
    ASCII_WHITESPACE,
    ascii_lower,
    bind_once,
    row_key,
    text_or_empty,
)
from meterbook.llm.frames import join_by_row_key, unique_column_name
from meterbook.sinks.scratch import materialize

_SALTED_HASH_KEY = ["hash_high", "hash_low", "slice"]


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Lines are compared after trimming and ASCII lower-casing.

    Attributes:
        min_chars: Lines shorter than this are always kept.
        min_documents: Minimum number of documents a line must appear in to be deduplicated.
        keep_in_largest: Keep a shared line in the document with the largest ID, else the smallest.
        slices: Number of salt buckets for the first sort of a line's occurrences. Defaults to the
            number of shuffle partitions, since more buckets would not spread the data further.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_in_largest: bool = True
    slices: int | None = None


def keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``key`` (ID and text hash) and a ``keep`` bitmap for each document with lines to drop.

    ``keep`` is a sorted array of 64-bit words: bit b of ``bits`` is set if line ``64 * word + b``
    is kept. Words with all bits set are omitted, as are documents with no dropped lines.

    Rows with the same ID count as one document. So do all rows with a null ID, and that document
    retains a shared line only if no other document contains it. The document that retains a line
    also keeps its own repeats of that line.
    """
    bitmap_words = (
        _find_lines_to_drop(
            materialize(_hash_lines(docs, config), "line-hashes"), config
        )
        .groupBy("key", F.shiftright("line", 6).alias("word"))
        .agg(F.bitwise_not(F.bit_or(single_bit_mask(F.col("line") % 64))).alias("bits"))
    )
    return bitmap_words.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep")
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = False
) -> DataFrame:
    """Remove dropped lines from ``text``. If ``counts`` is set, add ``n_lines`` and ``n_dropped``.

    All rows are preserved. A text with no dropped lines is unchanged, so null stays null and counts
    as one empty line. A text whose lines are all dropped becomes an empty string.
    """
    bitmap_col_name = unique_column_name(docs, "keep")
    bitmap = F.col(bitmap_col_name)
    lines = F.split(text_or_empty(), "\n")
    deduplicated_text = bind_once(
        lines, lambda all_lines: _join_kept_lines(all_lines, bitmap)
    )
    output_cols = {
        "text": F.when(bitmap.isNull(), F.col("text")).otherwise(deduplicated_text)
    }
    if counts:
        num_dropped = F.aggregate(
            bitmap, F.lit(0), lambda acc, word: acc + 64 - F.bit_count(word["bits"])
        )
        output_cols["n_lines"] = F.size(lines).cast("long")
        output_cols["n_dropped"] = F.coalesce(num_dropped, F.lit(0)).cast("long")
    return (
        join_by_row_key(docs, bitmaps, "keep", bitmap_col_name)
        .withColumns(output_cols)
        .drop(bitmap_col_name)
    )


def drop_shared_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig(), counts: bool = False
) -> DataFrame:
    """Deduplicate lines across ``docs`` by computing and applying their keep bitmaps."""
    return apply_bitmaps(
        docs, materialize(keep_bitmaps(docs, config), "keep-bitmaps"), counts
    )


def _hash_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    trimmed = F.btrim("content", F.lit(ASCII_WHITESPACE))
    return (
        docs.select(
            row_key().alias("key"), F.split(text_or_empty(), "\n").alias("lines")
        )
        .select("key", F.posexplode_outer("lines").alias("line", "content"))
        .filter(F.length(trimmed) >= config.min_chars)
        .withColumn("content", ascii_lower(trimmed))
        .select(
            F.xxhash64("content").alias("hash_high"),
            F.xxhash64(F.lit(1), "content").alias("hash_low"),
            "key.*",
            "line",
        )
    )


def _find_lines_to_drop(hashes: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Rank each line's documents within salt buckets, then rank the top candidates globally.

    A document ranked beyond ``min_documents`` in its own bucket drops the line regardless of the
    other buckets. This limits skew: the second sort gathers only a few documents per bucket for
    a hot key.
    """
    num_buckets = config.slices or int(
        hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = hashes.withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(num_buckets)))
    locally_ranked = (
        _rank_documents_per_slice(salted, config)
        .withColumn("lost", F.col("place") > config.min_documents)
        .withColumn("slice", F.when(F.col("lost"), F.col("slice")).otherwise(-1))
        .drop("place")
    )
    is_shared = (
        F.max("place").over(Window.partitionBy(*_SALTED_HASH_KEY))
        >= config.min_documents
    )
    return (
        _rank_documents_per_slice(locally_ranked, config)
        .withColumn("lost", F.col("lost") | (is_shared & (F.col("place") > 1)))
        .filter("lost")
        .select(F.struct("doc_id", "text_hash").alias("key"), "line")
    )


def _rank_documents_per_slice(hashes: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Add ``place``, the dense rank of the document within each line hash and salt bucket."""
    doc_order = (
        F.desc_nulls_last("doc_id")
        if config.keep_in_largest
        else F.asc_nulls_last("doc_id")
    )
    return (
        hashes.repartitionByRange(*_SALTED_HASH_KEY)
        .sortWithinPartitions(*_SALTED_HASH_KEY, doc_order, "line")
        .withColumn(
            "place",
            F.dense_rank().over(
                Window.partitionBy(*_SALTED_HASH_KEY).orderBy(doc_order)
            ),
        )
    )


def _join_kept_lines(lines: Column, bitmap: Column) -> Column:
    def get_dropped_indices(word: Column) -> Column:
        return F.transform(
            set_bit_positions(F.bitwise_not(word["bits"])),
            lambda b: 64 * word["word"] + b,
        )

    all_indices = F.sequence(F.lit(0), F.size(lines) - 1)
    kept_indices = F.array_except(
        all_indices, F.flatten(F.transform(bitmap, get_dropped_indices))
    )
    return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")
