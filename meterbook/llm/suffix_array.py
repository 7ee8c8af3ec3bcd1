"""Suffix array and LCP array construction for a byte shard, and window ranks for wider symbols."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The initial sort key packs this many prefix bytes, plus the prefix length, into one integer.
_SEED_BYTES = 7

# Kasai's algorithm is vectorised across lanes, each covering this many consecutive positions.
_LANE_LENGTH = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using Larsson-Sadakane prefix doubling (2007).

    Suffixes with a common prefix form a group, ranked by its last index in the suffix array. Each
    iteration sorts only the unresolved groups, keyed by the rank of the suffix ``depth`` bytes
    ahead, which doubles the depth. Singleton groups are skipped in later iterations.
    """
    size = len(data)
    suffix_array = np.arange(size, dtype=np.int32)
    indices = np.arange(size, dtype=np.int32)
    ranks = np.zeros(size + 1, np.int32)
    keys = _sliding_word_view(_zero_pad(data, 8), ">u8")[:size] & ~np.uint64(0xFF)
    keys |= np.minimum(size - suffix_array, _SEED_BYTES).astype(np.uint64)
    starts, depth = suffix_array, _SEED_BYTES
    while len(indices):
        sort_order = np.argsort(keys)
        starts = starts[sort_order]
        keys = keys[sort_order]
        suffix_array[indices] = starts
        group_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        group_sizes = np.diff(group_ends, prepend=-1)
        group_ranks = np.repeat(indices[group_ends] + 1, group_sizes)
        ranks[starts] = group_ranks

        unresolved = np.repeat(group_sizes > 1, group_sizes)
        indices = indices[unresolved]
        starts = starts[unresolved]
        keys = group_ranks[unresolved].astype(np.int64) << 32 | ranks[starts + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its sorted predecessor.

    Lengths are capped at ``max_lcp``. Uses Kasai et al. (2001): in text order, the LCP drops by at
    most one from one suffix to the next, so each comparison resumes from that lower bound.
    """
    size = len(data)
    padded = _zero_pad(data, 2 * max_lcp + 8)
    words = _sliding_word_view(padded, "<u8")
    windows = sliding_window_view(padded, max_lcp)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:size]
    permuted_lcp = np.empty(size, np.int32)

    pos = np.arange(0, size, _LANE_LENGTH)
    lcp = np.zeros(len(pos), np.int64)
    for _ in range(min(size, _LANE_LENGTH)):
        if pos[-1] == size:
            pos, lcp = pos[:-1], lcp[:-1]
        prev_pos = predecessors[pos]
        upper_bound = np.minimum(size - np.maximum(pos, prev_pos), max_lcp)

        diff_bits = words[pos + lcp] ^ words[prev_pos + lcp]
        lcp += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        pending = np.flatnonzero((diff_bits == 0) & (lcp < upper_bound))
        mismatches = (
            windows[pos[pending] + lcp[pending]]
            != windows[prev_pos[pending] + lcp[pending]]
        )
        lcp[pending] += np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), max_lcp
        )

        permuted_lcp[pos] = lcp = np.minimum(lcp, upper_bound)
        pos, lcp = pos + 1, np.maximum(lcp - 1, 0)
    return permuted_lcp[suffix_array]


def rank_windows(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return the lexicographic rank of every sliding window of ``window_size`` symbols.

    Uses Karp, Miller and Rosenberg (1972): a window is ranked by the ranks of two shorter windows
    that cover it, so the width doubles in each iteration. Equal windows have equal ranks.
    """
    ranks = np.unique_inverse(symbols).inverse_indices
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        ranks = np.unique_inverse(ranks[:-step] << 32 | ranks[step:]).inverse_indices
        width += step
    return ranks


def _zero_pad(data: np.ndarray, pad_length: int) -> np.ndarray:
    return np.concatenate([data, np.zeros(pad_length, np.uint8)])


def _sliding_word_view(padded: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of the 64-bit word that starts at each byte offset."""
    return np.ndarray(len(padded) - 7, dtype, padded, strides=(1,))
