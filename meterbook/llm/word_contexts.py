"""Distributed exchange clustering of a full vocabulary, without collecting word bigram counts.

Word ids start at 1, and 0 is the text boundary. Words are partitioned into blocks by id, and each
is stored with all its successors and predecessors. Tasks propose the reassignments. Apart from the
class bigram matrix, they receive and return only one small integer per word: its class id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterbook.llm.word_classes import find_best_classes, log_likelihood
from meterbook.sinks.scratch import staged

# Approximate number of tokens whose contexts are aggregated in one block.
_BLOCK_TOKENS = 1 << 20

# Number of words per stored row. Their reassignments are computed as one batch.
_ROW_WORDS = 2048

_SIDES = ("following", "preceding")


def serialize_arrays(**columns: np.ndarray) -> bytes:
    """Serialize equal-length arrays to a compressed Arrow IPC stream."""
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(value: bytes) -> list[np.ndarray]:
    reader = pa.ipc.open_stream(value, options=pa.ipc.IpcReadOptions(use_threads=False))
    return [column.to_numpy() for column in reader.read_next_batch().columns]


def refine_word_classes(
    passages: DataFrame,
    word_to_class: np.ndarray,
    class_bigrams: np.ndarray,
    sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the class assignments, and return them with their exact class bigram counts.

    Each sweep proposes the best class for every word, holding all other assignments fixed. The
    proposals are accepted if the recomputed likelihood increases. Otherwise half of them are
    dropped and the rest are retried, so the likelihood never decreases.

    Args:
        passages: Batches of complete texts as serialized word ids in ``tokens``, with 0 after each
            text. A negative value is a placeholder for the ``id`` with that ``mark`` in ``numbered``.
        word_to_class: Initial class of each word.
        class_bigrams: Class bigram counts for the initial assignments.
        sweeps: Maximum number of passes over the vocabulary.
    """
    classes = len(class_bigrams)
    blocks = 1 + int(class_bigrams.sum()) // _BLOCK_TOKENS
    context_schema = "following binary, preceding binary"
    aggregated = (
        passages.mapInArrow(
            partial(_route_pairs_to_blocks, blocks=blocks),
            f"block long, {context_schema}",
        )
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(_aggregate_block_pairs, blocks=blocks),
            f"words binary, {context_schema}",
        )
    )
    with staged(aggregated, "word-contexts") as contexts:
        for _ in range(sweeps):
            proposed = _propose_classes(contexts, word_to_class, class_bigrams, blocks)
            changed_ids = np.flatnonzero(proposed != word_to_class)
            while len(changed_ids):
                candidate = word_to_class.copy()
                candidate[changed_ids] = proposed[changed_ids]
                candidate_bigrams = _count_class_bigrams(contexts, candidate, classes)
                if log_likelihood(candidate_bigrams) > log_likelihood(class_bigrams):
                    word_to_class, class_bigrams = candidate, candidate_bigrams
                    break
                changed_ids = changed_ids[1::2]
            if not len(changed_ids):
                break
    return word_to_class, class_bigrams


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _route_pairs_to_blocks(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Count each passage's word pairs, and route every pair to the blocks of both its words."""
    for batch in batches:
        for serialized, id_mapping in zip(batch["tokens"], batch["numbered"]):
            tokens = deserialize_arrays(serialized.as_py())[0].astype(np.int64)
            if id_mapping.is_valid:
                placeholders, ids = (
                    column.to_numpy() for column in id_mapping.values.flatten()
                )
                tokens[tokens < 0] = ids[np.argsort(placeholders)][tokens[tokens < 0]]
            prev_tokens = np.roll(tokens, 1)
            sides = [
                _partition_pairs_by_block(prev_tokens, tokens, blocks),
                _partition_pairs_by_block(tokens, prev_tokens, blocks),
            ]
            columns = [list(sides[0]), *(list(side.values()) for side in sides)]
            yield pa.record_batch(columns, ["block", *_SIDES])


def _partition_pairs_by_block(
    words: np.ndarray, neighbours: np.ndarray, blocks: int
) -> dict[int, bytes]:
    pairs, counts = np.unique(words << 32 | neighbours, return_counts=True)
    block_ids = ((pairs >> 32) % blocks).astype(np.min_scalar_type(blocks))
    order = np.argsort(block_ids, kind="stable")
    return {
        int(block_ids[indices[0]]): _serialize_pairs(
            (pairs[indices] >> 32) // blocks, pairs[indices], counts[indices]
        )
        for indices in np.split(order, 1 + np.flatnonzero(np.diff(block_ids[order])))
    }


def _serialize_pairs(
    local_ids: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> bytes:
    """Serialize pairs sorted by their words' ``local_ids``, delta-encoding the ids to save space."""
    deltas = np.diff(local_ids, prepend=0).astype(np.uint32)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    return serialize_arrays(
        step=deltas, neighbour=(pairs & 0xFFFFFFFF).astype(np.uint32), count=counts
    )


def _deserialize_pairs(value: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    deltas, neighbours, counts = deserialize_arrays(value)
    return np.cumsum(deltas, dtype=np.int64), neighbours, counts


class _PairCountAccumulator:
    """Aggregates pair counts incrementally, so memory scales with the number of distinct pairs."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._room = 2 * _BLOCK_TOKENS

    def add(self, value: bytes) -> None:
        local_ids, neighbours, counts = _deserialize_pairs(value)
        self._parts.append((local_ids << 32 | neighbours, counts))
        self._room -= len(counts)
        if self._room < 0:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        pairs, counts = map(np.concatenate, zip(*self._parts))
        self._parts.clear()
        counts = counts[np.argsort(pairs)]
        pairs.sort()
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        self._parts.append(
            (pairs[starts], np.add.reduceat(counts, starts, dtype=np.int64))
        )
        self._room = max(len(starts), _BLOCK_TOKENS)
        return self._parts[0]


def _aggregate_block_pairs(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Sum each block's pair counts and split them into rows. Every word has pairs on both sides."""
    for block, rows in groupby(_rows(batches), itemgetter("block")):
        accumulators = {side: _PairCountAccumulator() for side in _SIDES}
        for row in rows:
            for side in _SIDES:
                accumulators[side].add(row[side])
        totals = {side: accumulators[side].totals() for side in _SIDES}
        num_words = 1 + int(totals["following"][0][-1] >> 32)
        for start in range(0, num_words, _ROW_WORDS):
            end = min(start + _ROW_WORDS, num_words)
            output_row = {
                "words": [serialize_arrays(word=block + blocks * np.arange(start, end))]
            }
            for side, (pairs, counts) in totals.items():
                chunk = slice(*np.searchsorted(pairs, [start << 32, end << 32]))
                output_row[side] = [
                    _serialize_pairs(
                        (pairs[chunk] >> 32) - start, pairs[chunk], counts[chunk]
                    )
                ]
            yield pa.record_batch(output_row)


def _scan(
    contexts: DataFrame, word_to_class: np.ndarray, map_fn: Callable, schema: str
) -> pa.Table:
    """Broadcast the class assignments, apply ``map_fn`` to each partition and collect the output."""
    broadcast = contexts.sparkSession.sparkContext.broadcast(word_to_class)
    try:
        result = contexts.mapInArrow(
            lambda batches: map_fn(_rows(batches), broadcast.value), schema
        )
        return result.toArrow()
    finally:
        broadcast.destroy()


def _count_class_bigrams(
    contexts: DataFrame, word_to_class: np.ndarray, classes: int
) -> np.ndarray:
    def count_partition(
        rows: Iterable[dict], word_to_class: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(classes * classes)
        for row in rows:
            offsets = (
                word_to_class[deserialize_arrays(row["words"])[0]].astype(np.int64)
                * classes
            )
            local_ids, neighbours, counts = _deserialize_pairs(row["following"])
            totals += np.bincount(
                offsets[local_ids] + word_to_class[neighbours], counts, len(totals)
            )
        yield pa.record_batch({"count": totals})

    partial_counts = _scan(
        contexts.select("words", "following"),
        word_to_class,
        count_partition,
        "count double",
    )
    return partial_counts["count"].to_numpy().reshape(-1, classes, classes).sum(axis=0)


def _propose_classes(
    contexts: DataFrame,
    word_to_class: np.ndarray,
    class_bigrams: np.ndarray,
    blocks: int,
) -> np.ndarray:
    classes = len(class_bigrams)

    def propose_for_partition(
        rows: Iterable[dict], word_to_class: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for row in rows:
            words = deserialize_arrays(row["words"])[0]
            counts_by_side = []
            for local_ids, neighbours, counts in (
                _deserialize_pairs(row[side]) for side in _SIDES
            ):
                is_self_loop = neighbours == words[local_ids]
                self_loops = np.bincount(
                    local_ids[is_self_loop], counts[is_self_loop], len(words)
                )
                flat_indices = local_ids * classes + word_to_class[neighbours]
                neighbour_counts = np.bincount(
                    flat_indices, counts * ~is_self_loop, len(words) * classes
                )
                counts_by_side.append(neighbour_counts.reshape(-1, classes))
            best_classes = find_best_classes(
                class_bigrams, word_to_class[words], *counts_by_side, self_loops
            ).astype(word_to_class.dtype)
            yield pa.record_batch(
                {"first": words[:1], "classes": [best_classes.tobytes()]}
            )

    proposed = word_to_class.copy()
    for row in _rows(
        _scan(
            contexts, word_to_class, propose_for_partition, "first long, classes binary"
        ).to_batches()
    ):
        best_classes = np.frombuffer(row["classes"], word_to_class.dtype)
        proposed[row["first"] :: blocks][: len(best_classes)] = best_classes
    return proposed
