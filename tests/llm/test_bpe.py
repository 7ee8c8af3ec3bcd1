import os
import struct
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm import bpe, queries
from tests.llm.corpus import (
    to_multiset,
    digest,
    create_docs_df,
    read_input_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def ranks_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE)


@pytest.fixture(scope="module")
def vocabulary(ranks_file):
    return bpe.Vocabulary.from_file(ranks_file)


@pytest.fixture(scope="module")
def wanted_ids(ranks_file):
    entries = map(bytes.split, ranks_file.read_bytes().splitlines())
    return make_reference_encoder(
        {b64decode(token): int(rank) for token, rank in entries}
    )


def test_query_matches_tiktoken(spark, given_dir, wanted_ids):
    expected = []
    for doc_id, text in read_input_rows(given_dir, "documents", "doc_id", "text"):
        ids = wanted_ids(text)
        expected.append(
            (doc_id, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(text))
        )
    assert to_multiset(queries.bpe_round_trip(spark, given_dir)) == to_multiset(
        expected
    )


@settings(deadline=None)
@given(
    st.lists(st.text(" \t\n\r\x1c\x85 'sdlre0٣Aaé漢😀!.́\x00", max_size=60), min_size=1)
)
def test_encode_matches_tiktoken_on_arbitrary_text(vocabulary, wanted_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(wanted_ids, texts)
    )


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_tiktoken_for_every_code_point(
    vocabulary, wanted_ids, plane
):
    # The "'s" suffix is a single token after a letter or digit, but is split after a symbol.
    code_points = [
        code
        for code in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{chr(code)}'s" for code in code_points]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != wanted_ids(text)] == []


@pytest.mark.parametrize("length", [4, 5, 16, 17, 1024, 1025, 30_000])
def test_encode_matches_tiktoken_across_piece_lengths(vocabulary, wanted_ids, length):
    texts = [
        "a" * length,
        " " * length,
        generate_text(length, length).replace(" ", "")[:length],
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(wanted_ids, texts)
    )


def test_ties_merge_leftmost_and_exact_token_matches_skip_merging():
    ranks = BYTE_RANKS | {b"aab": 256, b"aa": 257, b"xyz": 258}
    texts = ["aaa", "aaab", "aabaab", "xyz", "xyzx"]
    ids = bpe.Vocabulary(ranks).encode(pa.array(texts)).to_pylist()
    assert ids == list(map(make_reference_encoder(ranks), texts))
    assert ids[0] == [257, 97] and ids[3] == [258]


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_with_edge_cases_and_conflicting_columns(
    spark, vocabulary, wanted_ids, packed
):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary, packed), vocabulary)
    assert to_multiset(
        result_df.select("doc_id", "n_tokens", "decoded", "computed")
    ) == to_multiset(
        (doc_id, len(wanted_ids(text)), (text or "").encode(), "computed")
        for doc_id, text in make_edge_case_rows()
    )


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    ids_df = spark.createDataFrame([[None], [[]]], "token_ids array<int>")
    assert to_multiset(bpe.decode(ids_df, vocabulary).select("decoded")) == to_multiset(
        [[b""], [b""]]
    )
    assert bpe.encode(create_docs_df(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
