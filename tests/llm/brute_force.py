"""Brute-force reference implementations of the operators with exact results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

WHITESPACE = " \t\n\x0b\x0c\r"


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def exact_copies(rows):
    """Yield (doc_id, keep_id, group_size, kept, normalised text), keeping the longest duplicate."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(f"[{WHITESPACE}]", "", text or "")].append((doc_id, text or ""))
    for normalised_text, group in groups.items():
        group.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0] or 0))
        for rank, (doc_id, _) in enumerate(group):
            yield doc_id, group[0][0], len(group), rank == 0, normalised_text


def remove_duplicate_lines(rows, min_chars=20, min_documents=3, holder=max):
    """Yield (doc_id, line count, dropped line count, remaining text) after line deduplication."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in lower(text).split("\n"):
            doc_ids_by_line[line.strip(WHITESPACE)].add(doc_id)

    def should_keep(doc_id, line):
        key = lower(line).strip(WHITESPACE)
        is_exempt = len(key) < min_chars or len(doc_ids_by_line[key]) < min_documents
        return is_exempt or doc_id == holder(
            doc_ids_by_line[key] - {None}, default=None
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def fingerprint(text, shingle_size=4):
    words = re.findall(f"[^{WHITESPACE}]+", lower(text))
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    bit_counts = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(fingerprints, max_distance=4):
    """Map each fingerprint to a frozenset of the fingerprints in its connected component."""
    components, unvisited = {}, set(fingerprints)
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {
                f
                for f in unvisited
                if ((f ^ member) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            members.extend(neighbours)
        components.update(dict.fromkeys(members, frozenset(members)))
    return components


def near_copies(rows):
    """Return (doc_id, unsigned SimHash fingerprint, component_id) for each document."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(f for _, f in fingerprints)
    doc_ids = defaultdict(set)
    for doc_id, f in fingerprints:
        doc_ids[components[f]].add(doc_id)
    return [
        (doc_id, f, min(doc_ids[components[f]] - {None}, default=None))
        for doc_id, f in fingerprints
    ]


def overlaps(rows, items, ngram_size=10):
    """Yield (doc_id, word count, matched word count, matched benchmark item ids)."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - ngram_size + 1)):
                ngram_index[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        )


def repeats(rows, size=400):
    """Yield (doc_id, removed spans, remaining bytes) after removing repeated byte windows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(d[n : n + size]) for _, d in encoded_docs for n in range(len(d) - size + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - size + 1):
            if counts[hash(data[n : n + size])] > 1:
                duplicate_mask[n : n + size] = b"\x01" * size
        spans = tuple(match.span() for match in re.finditer(b"\x01+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )


def find_repeated_spans(rows, size=51):
    """Yield (doc_id, word spans covered by repeated n-grams)."""
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    counts = Counter(
        hash(w[n : n + size])
        for _, w in tokenized_docs
        for n in range(len(w) - size + 1)
    )
    for doc_id, words in tokenized_docs:
        duplicate_mask = bytearray(len(words))
        for n in range(len(words) - size + 1):
            if counts[hash(words[n : n + size])] > 1:
                duplicate_mask[n : n + size] = b"\x01" * size
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"\x01+", duplicate_mask)
        )
