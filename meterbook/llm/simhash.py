"""SimHash near-duplicate detection, with a pigeonring filter before the Hamming distance check.

The 64 bits form a ring of m segments. If two fingerprints differ in at most d bits, there is a
start segment from which every chain of l segments differs in at most l * d / m bits (Qin and Xiao,
2018). Such a chain begins with one of a few patterns of equal segments, so fingerprints are
bucketed by start and pattern. Within a bucket, the chain thresholds prune candidate pairs, and
the full distance is computed only for the remaining pairs. The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterbook.llm.batches import to_utf8_list, with_arrow_columns
from meterbook.llm.columns import row_key, row_key_sort_order, text_or_empty
from meterbook.llm.components import UnionFind, connected_components
from meterbook.llm.frames import select_one_per_key
from meterbook.operators.skew import salted_join, with_group_totals
from meterbook.sinks.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_ROWS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class PigeonringConfig:
    """Distance threshold and bucketing settings for the fingerprint search.

    Attributes:
        max_distance: Maximum Hamming distance between matching fingerprints.
        equal_segments: Minimum number of segments in a bucket key. The ring has ``max_distance``
            plus this many segments. Higher values give smaller buckets, but replicate each
            fingerprint to more of them.
        block_rows: Larger buckets are split into blocks of this size, and each pair of blocks
            (a tile) is searched independently.
    """

    max_distance: int = 4
    equal_segments: int = 2
    block_rows: int = 2048

    def __post_init__(self) -> None:
        if self.max_distance < 0 or self.equal_segments < 1 or self.segments > 64:
            raise ValueError(
                "the ring needs more segments than the distance, and 64 at most"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + self.equal_segments

    def sized_for(self, n_fingerprints: int) -> PigeonringConfig:
        """Return a config with keys lengthened, if needed, so random collisions overfill no bucket."""
        key_bits = 64 * self.equal_segments // self.segments
        if n_fingerprints >> key_bits <= self.block_rows // 4 or self.segments == 64:
            return self
        return replace(self, equal_segments=self.equal_segments + 1).sized_for(
            n_fingerprints
        )

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: Iterable[int]) -> int:
        """Return the bitmask of the segments at the given offsets from ``start``."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit for bit in range(64) if bit * self.segments // 64 in segment_ids
        )

    def patterns(self) -> list[tuple[int, ...]]:
        """Return the possible offsets of the first equal segments in a chain within its thresholds."""
        return [
            offsets
            for offsets in combinations(range(self.segments), self.equal_segments)
            if all(
                offset - n_equal <= self.budget(offset)
                for n_equal, offset in enumerate(offsets)
            )
        ]


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in to_utf8_list(texts)
        )
        return [np.frombuffer(packed, "<i8")]

    return with_arrow_columns(
        docs, [text_or_empty()], compute_fingerprints, "fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, ring: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Texts with no words are matched like any others, and duplicate rows are preserved. Rows are
    matched on text only, so sharing an id does not connect them. The component id is null only if
    every id in the component is null.
    """
    components_df = _assign_components(docs, shingle_words, ring).select(
        "key.doc_id", "fingerprint", "group"
    )
    min_doc_id = F.min("doc_id").alias("component_id")
    labelled_df = with_group_totals(
        materialize(components_df, "groups"), "group", "doc_id", min_doc_id
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, ring: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum id, preserving all columns."""
    min_key = F.min(row_key_sort_order(F.col("key")))["key"].alias("key")
    return select_one_per_key(
        docs,
        _assign_components(docs, shingle_words, ring).groupBy("group").agg(min_key),
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, ring: PigeonringConfig = PigeonringConfig()
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all matching pairs.

    Fingerprints are deduplicated before the search. Each task returns a spanning forest of the
    pairs it finds, so a large near-duplicate cluster yields about one edge per member and bucket.
    """
    distinct_df = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    ring = ring.sized_for(distinct_df.count())
    return (
        _replicate_to_tiles(_assign_buckets(distinct_df, ring), ring.block_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_search_tiles, ring=ring), "node long, root long")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_PER_BATCH]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hash_bytes)).tobytes()


def _assign_components(
    docs: DataFrame, shingle_words: int, ring: PigeonringConfig
) -> DataFrame:
    """Return each row's key, fingerprint and ``group`` (its component's minimum fingerprint)."""
    keyed_df = with_fingerprints(
        docs.select(row_key().alias("key"), "text"), shingle_words
    )
    fingerprints_df = materialize(keyed_df.drop("text"), "fingerprints")
    components_df = connected_components(find_fingerprint_edges(fingerprints_df, ring))
    roots_df = components_df.withColumnRenamed("node", "fingerprint")
    return salted_join(fingerprints_df, roots_df, "fingerprint", "key", "left").select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("group")
    )


def _assign_buckets(fingerprints: DataFrame, ring: PigeonringConfig) -> DataFrame:
    """Emit one row per fingerprint, start and pattern. Hash collisions harmlessly merge buckets."""
    bucket_structs = []
    for start in range(ring.segments):
        for offsets in ring.patterns():
            mask = F.lit(int(np.uint64(ring.mask(start, offsets)).view(np.int64))).cast(
                "long"
            )
            bucket = F.xxhash64(
                F.lit(start), mask, F.col("fingerprint").bitwiseAND(mask)
            )
            bucket_structs.append(
                F.struct(F.lit(start).alias("start"), bucket.alias("bucket"))
            )
    return fingerprints.select("fingerprint", F.inline(F.array(*bucket_structs)))


def _replicate_to_tiles(buckets: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row to every tile that pairs its block with a block of the same bucket."""
    oversized_df = buckets.groupBy("bucket").count().filter(F.col("count") > block_rows)
    block_counts_df = oversized_df.select(
        "bucket", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    tile = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return (
        buckets.join(materialize(block_counts_df, "crowded-buckets"), "bucket", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
        .select(tile.alias("tile"), "start", "fingerprint")
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], ring: PigeonringConfig
) -> Iterator[pa.RecordBatch]:
    """Search batches sorted by tile, processing a bounded number of complete tiles at a time."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if buffer.shape[1] >= _ROWS_PER_BATCH:
            last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield _find_spanning_edges(*buffer[:, :last_tile_start], ring)
            buffer = buffer[:, last_tile_start:]
    yield _find_spanning_edges(*buffer, ring)


def _find_spanning_edges(
    tiles: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
    ring: PigeonringConfig,
) -> pa.RecordBatch:
    """Return a spanning forest of matching pairs, comparing each tile's rows at increasing offsets."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    bits = fingerprints.view(np.uint64)
    chain_filters = [
        (
            np.uint64([ring.mask(start, range(n)) for start in range(ring.segments)]),
            ring.budget(n),
        )
        for n in range(2, ring.segments)
    ]
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    rows, offset = np.arange(len(tiles)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        left = rows
        diff_bits = bits[rows] ^ bits[rows + offset]
        for masks, threshold in chain_filters:
            is_viable = np.bitwise_count(diff_bits & masks[starts[left]]) <= threshold
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        union_find.link(node_ids[left], node_ids[left + offset])
        offset += 1
    roots = nodes[union_find.roots(np.arange(len(nodes)))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )
