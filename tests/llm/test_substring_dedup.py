import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import queries
from meterbook.llm.substring_dedup import (
    ByteRepeatConfig,
    WordRepeatConfig,
    remove_repeats,
)
from meterbook.llm.suffix_array import build_lcp_array, build_suffix_array, rank_windows
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    digest,
    create_docs_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def outcome(docs_df, config=ByteRepeatConfig()):
    rows = remove_repeats(docs_df, config).collect()
    return to_multiset(
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes) for r in rows
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 40, b"\0" * 9])),
    st.integers(1, 99),
)
def test_suffix_and_lcp_arrays_match_brute_force(chunks, limit):
    raw = b"".join(chunks)
    data = np.frombuffer(raw, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = sorted(raw[start:] for start in range(len(raw)))
    assert [raw[start:] for start in suffix_array] == suffixes
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == [
        min(n, limit) for n in lcp_lengths
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**64 - 1])), st.integers(1, 9))
def test_uint64_windows_are_ranked_lexicographically(symbols, window):
    windows = [tuple(symbols[n : n + window]) for n in range(len(symbols) - window + 1)]
    expected = list(map(sorted(set(windows)).index, windows))
    assert rank_windows(np.array(symbols, np.uint64), window).tolist() == expected


def test_repeated_passages_query_matches_brute_force(spark, given_dir):
    rows = read_input_rows(given_dir, "documents", "doc_id", "text")
    expected = []
    word_spans = dict(brute_force.find_repeated_spans(rows))
    for doc_id, spans, kept_bytes in brute_force.repeats(rows):
        removed_length = sum(end - start for start, end in spans)
        word_count = sum(end - start for start, end in word_spans[doc_id])
        expected.append(
            (
                doc_id,
                removed_length + len(kept_bytes),
                removed_length,
                len(spans),
                digest(kept_bytes),
                word_count,
            )
        )
    assert to_multiset(queries.repeated_passages(spark, given_dir)) == to_multiset(
        expected
    )


def test_repeats_over_fifty_words_are_reported_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit = generate_text(1, 51)
    at_limit = generate_text(2, 50)
    texts = [
        f"a {over_limit} b",
        f"c {over_limit} d",
        over_limit.replace(" ", "\r\n"),
        f"e {at_limit} f",
        at_limit,
    ]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (n, len(text.encode()), 0, 0, digest(text), word_count)
        for n, (text, word_count) in enumerate(zip(texts, [51, 51, 51, 0, 0]))
    ]
    assert to_multiset(queries.repeated_passages(spark, str(tmp_path))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("window, shard_words", [(7, 200), (51, 2000)])
def test_word_spans_match_brute_force_for_edge_cases_and_common_passage(
    spark, window, shard_words
):
    rng = random.Random(window)
    passage = generate_text(5, 40)
    rows = make_edge_case_rows() + [
        (20, "x " * window),
        (21, "y " * (window + 1)),
        (22, "a b " * 3000),
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n // 2, 9)} {passage} {generate_text(n // 3, 9)} {n}",
        )
        for n in range(90)
    ]
    chunks = ["p ", "p\t", "p\x0b\x0c", "P ", "p\xa0", "p\x1c"]
    rows += [
        (200 + n, "".join(rng.choices(chunks, [20, 9, 9, 1, 1, 1], k=n)))
        for n in range(120)
    ]
    word_config = WordRepeatConfig(window, shard_words)
    result_rows = remove_repeats(
        with_conflicting_columns(create_docs_df(spark, rows)), mark=word_config
    ).collect()
    word_spans = to_multiset(
        (r.doc_id, tuple(map(tuple, r.repeated_word_spans))) for r in result_rows
    )
    assert word_spans == to_multiset(brute_force.find_repeated_spans(rows, window))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    exact_text, short_text, split_text = (
        generate_text(n, 200).encode("ascii", "ignore").decode() for n in (7, 8, 9)
    )
    rows = make_edge_case_rows() + [
        (20, f"é{exact_text[:399]}é"),
        (21, f"ü{exact_text[:399]}ê"),
        (22, f"1{short_text[:399]}2"),
        (23, f"3{short_text[:399]}4"),
        (24, split_text[:300]),
        (25, split_text[300:600]),
        (26, split_text[:600]),
        (27, "x" * 400),
        (28, "y" * 401),
        (29, "start " + "ab " * 9000 + "end"),
    ]
    assert outcome(
        with_conflicting_columns(create_docs_df(spark, rows))
    ) == to_multiset(brute_force.repeats(rows))


@pytest.mark.parametrize("window, shard_bytes", [(1, 500), (16, 300), (24, 1 << 20)])
def test_random_texts_match_brute_force_across_shards(spark, window, shard_bytes):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("ab", [4, 1], k=rng.randrange(120))))
        for n in range(150)
    ]
    rows += [(200 + n, chr(67 + n) * (window + n % 3 - 1)) for n in range(9)]
    rows += [
        (300 + n, (generate_text(n, 9)[:n] * 30)[: window + n]) for n in range(1, 30)
    ]
    expected = to_multiset(brute_force.repeats(rows, window))
    assert (
        outcome(create_docs_df(spark, rows), ByteRepeatConfig(window, shard_bytes))
        == expected
    )


def test_repeats_around_common_passage_are_merged_across_shards(spark):
    passage = generate_text(1, 60)[:300]
    rows = [
        (
            n,
            f"{n} {generate_text(n // 2, 12)} {passage} {generate_text(n // 3, 12)} {n}",
        )
        for n in range(240)
    ]
    expected = to_multiset(brute_force.repeats(rows))
    assert (
        outcome(create_docs_df(spark, rows), ByteRepeatConfig(shard_bytes=4000))
        == expected
    )


def test_handles_empty_input_and_input_without_repeats(spark):
    assert not outcome(create_docs_df(spark, []))
    rows = [(1, generate_text(1, 200))]
    assert outcome(create_docs_df(spark, rows)) == to_multiset(
        [(1, (), rows[0][1].encode())]
    )
