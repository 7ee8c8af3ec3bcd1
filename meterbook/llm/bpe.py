"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Each slice of texts is pre-tokenized with the split pattern, and each distinct piece is encoded
once. Pieces are bucketed by length into padded matrices, one piece per row. On each iteration,
every row merges its leftmost lowest-ranked pair, looked up in a hash table of id pairs, and the
matrix is compacted. No shuffle is required.
"""

from __future__ import annotations

import heapq
from base64 import b64decode
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    from_byte_buffer,
    with_arrow_columns,
)
from meterbook.llm.columns import text_or_empty

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned after Unicode 16: letters first, then digits.
# tiktoken splits using Unicode 16, so it treats them as neither letters nor digits.
_NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F

    11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6
"""
_NEWER_CHARACTER = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS)
)

# The vocabulary is sent to every executor, so its size is capped.
MAX_VOCABULARY = 1 << 21

# Maximum piece length in bytes for each bucket.
_BUCKET_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256, 512, 1024)

# Sentinel rank for pairs that cannot be merged; also used as matrix padding.
_NO_MERGE_RANK = np.iinfo(np.int32).max


class PairHashTable:
    """Open-addressing hash table mapping a pair of adjacent token ids to the merged token id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE_RANK, np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] = self._next(slots[pending])
        return self._merged[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """BPE vocabulary. A token's rank is also its id, and lower-ranked pairs merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        if max(ranks.values()) >= MAX_VOCABULARY:
            raise ValueError(f"ranks must be below {MAX_VOCABULARY}")
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairHashTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHARACTER).to_pylist()
        matches = list(map(self._split, texts.to_pylist(), has_newer_chars))
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.string()
        ).dictionary_encode()
        piece_ids = self._encode_pieces(pieces.dictionary.cast(pa.binary())).take(
            pieces.indices
        )
        text_offsets = piece_ids.offsets.take(
            lengths_to_offsets([len(row) for row in matches])
        )
        return pa.ListArray.from_arrays(text_offsets, piece_ids.values)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences delimited by ``offsets`` to bytes. Raises on unknown ids."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = to_byte_buffer(tokens)
        return from_byte_buffer(data, token_offsets[offsets], pa.binary())

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        """Pre-tokenize text, treating letters and digits added after Unicode 16 as symbols."""
        if not has_newer_chars:
            return self._pattern.findall(text)
        masked = regex.sub(_NEWER_CHARACTER, "\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in one flat array, replacing each piece's bytes with right-padded ids."""
        data, offsets = to_byte_buffer(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.append(self._byte_ids[data], np.int32(_NO_MERGE_RANK))

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        ids[:-1][np.repeat(in_vocab, lengths)] = _NO_MERGE_RANK
        ids[starts[in_vocab]] = vocab_ids[in_vocab]

        buckets = np.where(in_vocab, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            columns = np.arange(width + 1)
            indices = np.where(
                columns < lengths[rows, None], starts[rows, None] + columns, -1
            )
            ids[indices] = self._merge_rows(ids[indices])
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            ids[offsets[row] : offsets[row + 1]] = self._merge_long(pieces[row].as_py())

        is_token = ids != _NO_MERGE_RANK
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets].astype(np.int32), ids[is_token]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each matrix row until none remain. The last column is padding."""
        result = np.full_like(ids, _NO_MERGE_RANK)
        ranks = self._pairs.merged(ids, np.roll(ids, -1, axis=1))
        active = np.arange(len(ids))
        while len(active):
            width = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(active)), merge_pos]
            can_merge = min_rank != _NO_MERGE_RANK
            result[active[~can_merge], :width] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            active = active[can_merge]
            merge_pos = merge_pos[can_merge]
            min_rank = min_rank[can_merge]
            ids = ids[keep_mask].reshape(len(active), width - 1)
            ranks = ranks[keep_mask].reshape(len(active), width - 1)

            rows = np.arange(len(active))
            ids[rows, merge_pos] = min_rank
            ranks[rows, merge_pos] = self._pairs.merged(
                min_rank, ids[rows, merge_pos + 1]
            )
            ranks[rows, merge_pos - 1] = self._pairs.merged(
                ids[rows, merge_pos - 1], min_rank
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece with a heap; the matrix approach would be quadratic."""
        ranks, size = self._ranks, len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            end = next_pos[next_pos[start]]
            if end <= size and (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        ids = [ranks[piece[start : start + 1]] for start in range(size)]
        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if ids[start] != _NO_MERGE_RANK and next_pos[next_pos[start]] == end:
                ids[start], ids[next_pos[start]] = rank, _NO_MERGE_RANK
                next_pos[start], prev_pos[end] = end, start
                push_candidate(start)
                if start:
                    push_candidate(prev_pos[start])
        return ids

    @property
    def _ranks(self) -> dict[bytes, int]:
        if not hasattr(self, "_rank_of"):
            self._rank_of = {
                token: rank for rank, token in enumerate(self._tokens.to_pylist())
            }
        return self._rank_of


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row. Null or empty text produces no tokens.

    Special tokens are not recognized: an end-of-text marker is encoded as ordinary text. If
    ``packed`` is true, the ids are stored as little-endian uint32 values in one binary value.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = vocabulary.encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        if packed:
            ids = from_byte_buffer(
                ids.values.to_numpy().astype("<u4"), 4 * offsets, pa.binary()
            )
        return [ids, np.diff(offsets)]

    ids_type = "binary" if packed else "array<int>"
    return with_arrow_columns(
        docs, [text_or_empty()], encode_batch, f"token_ids {ids_type}, n_tokens long"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed ``token_ids`` into a ``decoded`` column. Nulls yield empty bytes."""

    def decode_batch(ids: pa.Array) -> list[pa.Array]:
        if pa.types.is_list(ids.type):
            offsets = lengths_to_offsets(
                pc.list_value_length(ids).fill_null(0).to_numpy()
            )
            return [vocabulary.decode(ids.flatten().to_numpy(), offsets)]
        data, offsets = to_byte_buffer(ids.fill_null(b""))
        return [vocabulary.decode(data.view("<u4"), offsets // 4)]

    return with_arrow_columns(df, [F.col("token_ids")], decode_batch, "decoded binary")
