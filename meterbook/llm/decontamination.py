"""Benchmark decontamination using word n-gram matching with an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: ASCII letters are lowercased, and words
are runs of ASCII letters, digits and non-ASCII characters. Each word n-gram of an item is one
pattern. Documents are scanned map-side in one pass, and matches are mapped to the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import (
    lengths_to_offsets,
    union_spans,
    to_utf8_list,
    with_arrow_columns,
)
from meterbook.llm.columns import (
    SPANS,
    ascii_lower,
    total_span_length,
    bind_once,
    merge_spans,
    row_key,
    text_or_empty,
)
from meterbook.llm.frames import unique_column_name
from meterbook.operators.frames import union_by_name
from meterbook.sinks.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Lowercases ASCII letters and replaces every non-word byte with a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class Benchmark:
    """Evaluation items to exclude from a corpus.

    Attributes:
        items: A DataFrame with ``item_id`` and the text columns. Duplicate items count once, and
            items with no words never match. Null-id items match but are omitted from ``item_ids``.
        columns: The text columns to match, such as the question and the answer.
        window_words: The n-gram size in words. A shorter text becomes a single n-gram.
        max_pattern_bytes: Approximate limit on the n-gram bytes collected for one automaton, which
            uses about 40 times that much memory. The total size is computed first; above the limit,
            the n-grams are sharded across automata and the corpus is scanned once per shard.
    """

    items: DataFrame
    columns: Sequence[str] = ("text",)
    window_words: int = 10
    max_pattern_bytes: int = 8 << 20

    def scanners(self) -> Iterator[NgramMatcher]:
        ngrams = F.flatten(
            F.array(*(self._windows(text_or_empty(name)) for name in self.columns))
        )
        ngrams_df = self.items.select(
            "item_id", F.explode(ngrams).alias("window")
        ).distinct()
        ngrams_df = materialize(ngrams_df, "benchmark-windows")
        total_bytes = ngrams_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
        ).first()[0]
        num_shards = max(1, math.ceil((total_bytes or 0) / self.max_pattern_bytes))
        shard_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards))
        return (
            NgramMatcher(ngrams_df.filter(shard_id == shard).toArrow())
            for shard in range(num_shards)
        )

    def _windows(self, text: Column) -> Column:
        ngram_size = self.window_words

        def build_ngrams(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
            )
            return F.transform(
                starts, lambda i: F.array_join(F.slice(words, i, ngram_size), " ")
            )

        words = F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 0)
        return F.array_remove(bind_once(words, build_ngrams), "")


class NgramMatcher:
    """Aho-Corasick matcher over a table of ``window`` and ``item_id``, built lazily on first use.

    Bytes are decoded as Latin-1, and patterns are padded with spaces to match whole words only.
    """

    def __init__(self, windows: pa.Table) -> None:
        self._windows = windows
        self._automaton: ahocorasick.Automaton | None = None

    def is_hit(self, texts: pa.Array) -> list[list[bool]]:
        normalized = (
            _normalize_whitespace(text.translate(_BYTE_NORMALIZATION_TABLE))
            for text in to_utf8_list(texts)
        )
        return [[any(self._hits(text)) for text in normalized]]

    def overlaps(self, texts: pa.Array) -> list[tuple]:
        return list(zip(*map(self._overlap, to_utf8_list(texts))))

    def _overlap(self, text: bytes) -> tuple[int, list, list, list]:
        translated = text.translate(_BYTE_NORMALIZATION_TABLE)
        normalized = _normalize_whitespace(translated)
        n_words = normalized.count(b" ") - 1
        matches = list(self._hits(normalized))
        if not matches:
            return n_words, [], [], []
        match_ends, pattern_ids = np.array(matches).T
        word_ends = np.searchsorted(
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == 32), match_ends
        )
        word_starts = word_ends - self._lengths[pattern_ids]
        item_ids = {
            item_id
            for pattern_id in np.unique(pattern_ids)
            for item_id in self._items[pattern_id]
        } - {None}

        is_word_byte = np.frombuffer(b" " + translated + b" ", np.uint8) != 32
        char_offsets = lengths_to_offsets(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        word_bounds = char_offsets[np.flatnonzero(np.diff(is_word_byte))].reshape(-1, 2)
        word_spans = union_spans(word_starts, word_ends)
        char_spans = union_spans(
            word_bounds[word_starts, 0], word_bounds[word_ends - 1, 1]
        )
        return n_words, sorted(item_ids), list(zip(*word_spans)), list(zip(*char_spans))

    def _hits(self, normalized: bytes) -> Iterator[tuple[int, int]]:
        """Return the trailing space's offset and the pattern id for each match."""
        if self._automaton is None:
            self._build()
        return (
            self._automaton.iter(normalized.decode("latin-1"))
            if self._items
            else iter(())
        )

    def _build(self) -> None:
        item_ids_by_ngram = defaultdict(list)
        for ngram, item_id in zip(
            to_utf8_list(self._windows["window"]), self._windows["item_id"]
        ):
            item_ids_by_ngram[ngram].append(item_id.as_py())
        self._items = list(item_ids_by_ngram.values())
        self._lengths = np.array([ngram.count(b" ") + 1 for ngram in item_ids_by_ngram])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, ngram in enumerate(item_ids_by_ngram):
            self._automaton.add_word(
                _normalize_whitespace(ngram).decode("latin-1"), pattern_id
            )
        self._automaton.make_automaton()


def find_benchmark_overlaps(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Compute each row's n-gram overlap with the benchmark. Null text is treated as empty.

    Returns:
        ``doc_id``; ``n_words``; ``item_ids``, the sorted ids of items with a matching n-gram;
        ``word_spans`` and ``char_spans``, the matched ranges as word and code point offsets into
        the original text; and ``n_hit``, the number of words covered by any match.
    """
    id_type = benchmark.items.select("item_id").dtypes[0][1]
    output_ddl = f"n_words long, item_ids array<{id_type}>, word_spans {SPANS}, char_spans {SPANS}"
    keyed_df = docs.select(row_key().alias("key"), "text")
    scan_dfs = [
        with_arrow_columns(
            keyed_df, [text_or_empty()], matcher.overlaps, output_ddl
        ).drop("text")
        for matcher in benchmark.scanners()
    ]
    overlaps_df = scan_dfs[0] if len(scan_dfs) == 1 else _merge_scan_results(scan_dfs)
    return overlaps_df.select(
        "key.doc_id", "*", total_span_length(F.col("word_spans")).alias("n_hit")
    ).drop("key")


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows containing a benchmark n-gram. Preserves all columns and does not deduplicate."""
    hit_col = unique_column_name(docs, "hit")
    for shard, matcher in enumerate(benchmark.scanners()):
        # Materialize the remaining rows between scans so only one automaton is in memory at a time.
        docs = materialize(docs, "decontaminated") if shard else docs
        flagged_df = with_arrow_columns(
            docs, [text_or_empty()], matcher.is_hit, f"{hit_col} boolean"
        )
        docs = flagged_df.filter(~F.col(hit_col)).drop(hit_col)
    return docs


def _normalize_whitespace(text: bytes) -> bytes:
    return b" ".join([b"", *text.split(), b""])


def _merge_scan_results(scan_dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge per-shard matches. Each scan has one row per input row, including duplicates."""
    array_cols = ("item_ids", "word_spans", "char_spans")
    array_aggs = (F.flatten(F.collect_set(name)).alias(name) for name in array_cols)
    input_row_count = (F.count("*") / len(scan_dfs)).cast("int").alias("repeats")
    return (
        union_by_name(scan_dfs)
        .groupBy("key", "n_words")
        .agg(*array_aggs, input_row_count)
        .withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "key",
            "n_words",
            F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
            merge_spans(F.col("word_spans")).alias("word_spans"),
            merge_spans(F.col("char_spans")).alias("char_spans"),
        )
    )
