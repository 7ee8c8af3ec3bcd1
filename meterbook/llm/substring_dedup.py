"""Corpus-wide exact substring deduplication using sharded suffix arrays.

A window is a fixed number of consecutive bytes or words in one text. Comparing all pairs of shards
would take quadratic time, so the data is partitioned by content:

1. A window's anchor is its minimizer, the minimum hash of the shorter substrings within it, so
   equal windows have equal anchors. Consecutive windows with the same anchor form a segment. A
   segment whose anchor occurs only once cannot contain a repeat, and identical segments are
   deduplicated and counted before sorting.
2. Segments are sharded by anchor, and sorting a shard's suffixes gives the runs of equal windows.
   If every segment of an anchor has a duplicate, all their windows repeat and sorting is skipped.
3. Segments of a skewed (``crowded``) anchor are spread across all shards instead. Each shard emits
   a sorted list with one digest per run of these windows, and the lists are range-partitioned and
   merged using binary search.

Comparisons within a shard use bytes or 64-bit word hashes. Segments and merged windows are
compared by 128-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from meterbook.llm.batches import TokenizedTexts, to_byte_buffer, slices, union_spans
from meterbook.llm.columns import (
    SPANS,
    ASCII_WHITESPACE,
    bind_once,
    merge_spans,
    row_key,
    span,
    text_or_empty,
)
from meterbook.llm.frames import join_by_row_key, unique_column_name
from meterbook.llm.suffix_array import build_lcp_array, build_suffix_array, rank_windows
from meterbook.operators.skew import salted_join, with_group_totals
from meterbook.sinks.scratch import materialize, staged

# A window's address is its segment id times this value, plus its offset. Segments are split so
# that the last address of each is unused, which keeps address ranges from spanning two segments.
_ADDRESSES_PER_SEGMENT = 2048

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SCAN_SYMBOLS = 1 << 16
_DIGEST_DTYPE = np.dtype("S16")

_SEGMENTS_SCHEMA = "start int, windows int, anchor long, recurs boolean, digest binary"
_SHARD_RESULTS_SCHEMA = "part long, digests binary, firsts binary, ends binary"


@dataclass(frozen=True)
class ByteRepeatConfig:
    """Settings for byte-level repeat detection. Only ``window_bytes`` affects the result.

    Attributes:
        window_bytes: Minimum length of a repeated substring to remove.
        shard_bytes: Approximate size of each shard's suffix array.
    """

    window_bytes: int = 400
    shard_bytes: int = 1 << 20

    @property
    def window(self) -> int:
        return self.window_bytes

    @property
    def shard_size(self) -> int:
        return self.shard_bytes

    def units(self, text: Column) -> Column:
        return text.cast("binary")

    def piece(self, units: Column, start: Column, length: Column) -> Column:
        return units.substr(start + 1, length)

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one integer per unit, and the start offset of each text plus the final end offset."""
        return to_byte_buffer(texts)

    def sorted_windows(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of the sorted windows, and run ids shared by equal windows."""
        order = build_suffix_array(data)
        is_run_start = build_lcp_array(data, order, self.window) < self.window
        return order, np.cumsum(is_run_start, dtype=np.int32)


@dataclass(frozen=True)
class WordRepeatConfig:
    """Word-level equivalent of :class:`ByteRepeatConfig`.

    Matching is case-sensitive and ignores differences in the ASCII whitespace between words.

    Attributes:
        window_words: Minimum length of a repeated passage to detect.
        shard_words: Approximate size of each shard's suffix array.
    """

    window_words: int = 51
    shard_words: int = 1 << 18

    @property
    def window(self) -> int:
        return self.window_words

    @property
    def shard_size(self) -> int:
        return self.shard_words

    def units(self, text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(f"[^{ASCII_WHITESPACE}]+"), 0)

    def piece(self, units: Column, start: Column, length: Column) -> Column:
        return F.array_join(F.slice(units, start + 1, length), " ")

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.split(texts)
        vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[words.index], np.searchsorted(
            words.row, np.arange(len(texts) + 1)
        )

    def sorted_windows(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks = rank_windows(data, self.window)
        order = np.argsort(ranks)
        return order, ranks[order]


RepeatConfig = ByteRepeatConfig | WordRepeatConfig


def find_repeated_spans(
    docs: DataFrame, config: RepeatConfig = ByteRepeatConfig()
) -> DataFrame:
    """Return ``key`` (id and text hash) and the maximal byte or word ``spans`` of repeated windows.

    A window is repeated if it also occurs at any other position: in another row, in a duplicate of
    the same row, or in the same text, including overlaps. Texts with no repeats are omitted.
    """
    texts = docs.select("doc_id", "text")
    occurrences = _find_candidate_segments(texts, config)
    segments = materialize(_deduplicate_segments(occurrences, config), "segments")
    segments_to_sort = segments.filter(~F.col("all_copied"))
    total_size, n_skewed_windows = segments_to_sort.agg(
        F.sum(F.col("windows") + config.window - 1),
        F.sum(F.when(F.col("crowded"), F.col("windows"))),
    ).first()
    n_shards = math.ceil((total_size or 1) / config.shard_size)
    n_ranges = math.ceil((n_skewed_windows or 1) * 4 / config.shard_size)

    runs = (
        _extract_segment_texts(texts, segments_to_sort, n_shards, config)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, config, n_ranges), _SHARD_RESULTS_SCHEMA
        )
        .groupBy("part")
        .applyInArrow(
            lambda results: _merge_shard_results(results),
            "segment long, first long, end long",
        )
    )
    full_segment_run = F.array(
        F.struct(F.lit(0).alias("first"), F.col("windows").alias("end"))
    )
    runs_by_segment = (
        runs.groupBy("segment")
        .agg(F.collect_list(F.struct("first", "end")).alias("runs"))
        .join(segments_to_sort.select("segment", "digest"), "segment")
        .select("digest", "runs")
        .union(segments.filter("all_copied").select("digest", full_segment_run))
    )
    start = F.col("start")
    run_span = span(start + F.col("first"), start + F.col("end") + config.window - 1)
    return (
        salted_join(
            occurrences.select("digest", "key", "start"),
            runs_by_segment,
            "digest",
            "key",
        )
        .select("key", "start", F.inline("runs"))
        .groupBy("key")
        .agg(F.collect_set(run_span).alias("spans"))
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def remove_repeats(
    docs: DataFrame,
    config: ByteRepeatConfig = ByteRepeatConfig(),
    mark: WordRepeatConfig | None = None,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` columns, removing every occurrence of each repeat.

    Both columns refer to the UTF-8 encoded text. A span boundary can fall inside a multi-byte
    character, so ``kept_bytes`` is binary. Null text is treated as empty, and text shorter than
    the window is unchanged.

    A passage of many short words can be below the byte threshold for removal. If ``mark`` is set,
    a second, word-level search adds ``repeated_word_spans``, whether or not those words are removed.
    """
    spans_df = find_repeated_spans(docs, config).toDF("key", "removed_spans")
    if mark is not None:
        word_spans_df = find_repeated_spans(docs, mark).toDF(
            "key", "repeated_word_spans"
        )
        spans_df = spans_df.join(word_spans_df, "key", "full")
    temp_col = unique_column_name(docs, "spans")
    span_cols = spans_df.columns[1:]
    spans = {
        name: F.coalesce(F.col(temp_col)[name], F.array().cast(SPANS))
        for name in span_cols
    }
    kept_bytes = bind_once(
        text_or_empty().cast("binary"),
        lambda data: _remove_spans(data, spans["removed_spans"]),
    )
    joined_df = join_by_row_key(
        docs, spans_df.withColumn("spans", F.struct(*span_cols)), "spans", temp_col
    )
    return joined_df.withColumns({**spans, "kept_bytes": kept_bytes}).drop(temp_col)


def _find_candidate_segments(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""
    keyed_df = texts.select(row_key().alias("key"), text_or_empty().alias("text"))
    schema = f"key {keyed_df.dtypes[0][1]}, {_SEGMENTS_SCHEMA}"
    anchor_count = F.sum(1 + F.col("recurs").cast("int")).alias("sightings")
    with staged(
        keyed_df.mapInArrow(lambda batches: _segment_batches(batches, config), schema),
        "anchors",
    ) as segments:
        candidates = with_group_totals(
            segments, "anchor", "key", anchor_count, having=F.col("sightings") > 1
        )
        return materialize(candidates.drop("recurs", "sightings"), "segment-places")


def _deduplicate_segments(occurrences: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return one row per distinct segment, with an id, an occurrence count and one source location."""
    distinct_df = occurrences.groupBy("digest", "anchor", "windows").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("place")
    )
    is_skewed = (
        F.sum(F.col("windows") + config.window) > config.shard_size // 2
    ).alias("crowded")
    all_duplicated = (F.min("copies") > 1).alias("all_copied")
    flagged_df = with_group_totals(
        materialize(distinct_df, "distinct-segments"),
        "anchor",
        "digest",
        is_skewed,
        all_duplicated,
    )
    return flagged_df.withColumn("segment", _generate_segment_id())


def _generate_segment_id() -> Column:
    """Generate a unique 52-bit id (24 bits for the partition), leaving room for the window offset."""
    row_index = F.monotonically_increasing_id() % (1 << 33)
    checked_index = F.when(row_index < 1 << 28, row_index).otherwise(
        F.raise_error("use more shuffle partitions")
    )
    return F.shiftleft(F.spark_partition_id().cast("long"), 28) + checked_index


def _extract_segment_texts(
    texts: DataFrame, segments: DataFrame, n_shards: int, config: RepeatConfig
) -> DataFrame:
    shard_key = F.when(F.col("crowded"), F.xxhash64("digest")).otherwise(
        F.xxhash64("anchor")
    )
    shard = F.pmod(shard_key, F.lit(n_shards)).alias("shard")
    segment_ref = F.struct(
        "place.start", "windows", "segment", "copies", "crowded", shard
    )
    refs_by_key = segments.groupBy("place.key").agg(
        F.collect_list(segment_ref).alias("wishes")
    )

    def add_segment_data(units: Column) -> Column:
        overlap = config.window - 1
        return F.transform(
            "wishes",
            lambda ref: ref.withField(
                "data", config.piece(units, ref["start"], ref["windows"] + overlap)
            ),
        )

    joined_df = join_by_row_key(texts, refs_by_key, "wishes", "wishes")
    extracted = F.when(
        F.col("wishes").isNotNull(),
        bind_once(config.units(text_or_empty()), add_segment_data),
    )
    return joined_df.select(F.inline(extracted)).drop("start", "windows")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. They are cast to string only for concatenation."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _segment_batches(
    batches: Iterable[pa.RecordBatch], config: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["text"]):
            data, offsets = config.symbols(batch["text"][row_slice])
            if np.diff(offsets).max() >= config.window:
                yield _split_into_segments(
                    batch["key"][row_slice], data, offsets, config
                )


def _split_into_segments(
    keys: pa.Array, data: np.ndarray, offsets: np.ndarray, config: RepeatConfig
) -> pa.RecordBatch:
    """Split the windows of concatenated texts into segments at anchor changes and text boundaries."""
    window = config.window
    anchors, anchor_starts = _compute_anchors(data, window)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    splits = np.unique(np.concatenate([offsets, window_ends, anchor_changes]))
    oversized = np.flatnonzero(np.diff(splits) >= _ADDRESSES_PER_SEGMENT)
    extra_splits = (
        np.arange(splits[i], splits[i + 1], _ADDRESSES_PER_SEGMENT - 1)
        for i in oversized
    )
    splits = np.unique(np.concatenate([splits, *extra_splits]))

    rows = np.searchsorted(offsets, splits[:-1], side="right") - 1
    in_bounds = splits[:-1] < window_ends[rows]
    rows = rows[in_bounds]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds]
    return pa.record_batch(
        {
            "key": keys.take(rows),
            "start": (starts - offsets[rows]).astype(np.int32),
            "windows": (ends - starts).astype(np.int32),
            "anchor": anchors[starts],
            "recurs": np.searchsorted(anchor_starts, ends - 1)
            > np.searchsorted(anchor_starts, starts),
            "digest": _compute_digests(data, starts, ends + window - 1),
        }
    )


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and the positions of windows that begin with their anchor.

    If a segment contains the same window twice, it also contains the anchor twice, so it extends
    past a window that begins with the anchor. Rolling hashes and sliding minima are both computed
    by repeatedly doubling their width, in chunks that fit in the CPU cache.
    """
    # Largest power of two up to a third of the window, so common phrases don't become anchors.
    anchor_size = 1 << max(1, window // 3).bit_length() - 1
    n_candidates = window - anchor_size + 1
    anchors, anchor_starts = [], []
    for start in range(0, len(data) - window + 1, _SCAN_SYMBOLS):
        hashes = data[start : start + _SCAN_SYMBOLS + window - 1].astype(np.uint64)
        width = 1
        while width < anchor_size:
            hashes = (
                hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
                + hashes[width:]
            )
            width *= 2
        min_hashes = hashes = (hashes * np.uint64(_HASH_MULTIPLIER)).view(np.int64)
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        anchors.append(min_hashes)
        anchor_starts.append(
            start + np.flatnonzero(min_hashes == hashes[: len(min_hashes)])
        )
    return np.concatenate(anchors), np.concatenate(anchor_starts)


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    raw, starts, ends = data.tobytes(), starts * data.itemsize, ends * data.itemsize
    return [
        xxh3_128_digest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _search_shard(shard: pa.Table, config: RepeatConfig, n_ranges: int) -> pa.Table:
    """Find the repeats within a shard, and emit digests of skewed anchors' windows for the merge.

    Local repeats are emitted as address ranges under a ``part`` unique to the shard. The digests
    are sorted and range-partitioned, with one ``part`` per digest range.
    """
    window = config.window
    data, offsets = config.symbols(shard["data"].combine_chunks())
    order, run_ids = config.sorted_windows(data)

    rows = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))[order]
    in_bounds = order + window <= offsets[1:][rows]
    order = order[in_bounds]
    run_ids = run_ids[in_bounds]
    rows = rows[in_bounds]
    addresses = (
        shard["segment"].to_numpy()[rows] * _ADDRESSES_PER_SEGMENT
        + order
        - offsets[rows]
    )
    repeated = addresses[
        np.bincount(run_ids, shard["copies"].to_numpy()[rows])[run_ids] > 1
    ]
    run_starts, run_ends = union_spans(repeated, repeated + 1)
    results = [
        (-1 - shard["shard"][0].as_py(), b"", run_starts.tobytes(), run_ends.tobytes())
    ]

    needs_merge = shard["crowded"].to_numpy()[rows] & (np.diff(run_ids, prepend=-1) > 0)
    starts = order[needs_merge]
    digests = np.frombuffer(
        b"".join(_compute_digests(data, starts, starts + window)), _DIGEST_DTYPE
    )
    digest_order = np.argsort(digests)
    digests = digests[digest_order]
    addresses = addresses[needs_merge][digest_order]
    range_ids = digests.view(">u4")[::4].astype(np.int64) * n_ranges >> 32
    for range_id in np.unique(range_ids).tolist():
        start, end = np.searchsorted(range_ids, [range_id, range_id + 1])
        results.append(
            (
                range_id,
                digests[start:end].tobytes(),
                addresses[start:end].tobytes(),
                b"",
            )
        )
    return pa.table(
        list(map(list, zip(*results))), ["part", "digests", "firsts", "ends"]
    )


def _merge_shard_results(results: pa.Table) -> pa.Table:
    """Return the runs of repeated windows for one ``part``, either shard-local or cross-shard.

    Each shard emits a window's digest once, however often the window occurs in it. A window is
    therefore in multiple shards if and only if its digest appears more than once after merging.
    """
    digests, starts, ends = (
        np.frombuffer(b"".join(results[name].to_pylist()), dtype)
        for name, dtype in (
            ("digests", _DIGEST_DTYPE),
            ("firsts", np.int64),
            ("ends", np.int64),
        )
    )
    if len(digests):
        sorted_digests = np.sort(digests, kind="stable")
        shard_counts = np.searchsorted(
            sorted_digests, digests, "right"
        ) - np.searchsorted(sorted_digests, digests)
        starts, ends = union_spans(
            starts[shard_counts > 1], starts[shard_counts > 1] + 1
        )
    segment_ids, offsets = np.divmod(starts, _ADDRESSES_PER_SEGMENT)
    return pa.table(
        {"segment": segment_ids, "first": offsets, "end": offsets + ends - starts}
    )
