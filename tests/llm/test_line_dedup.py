import random

import pytest

from meterbook.llm import queries
from meterbook.llm.columns import text_or_empty
from meterbook.llm.line_dedup import LineDedupConfig, drop_shared_lines, keep_bitmaps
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

BOILERPLATE_LINE = "All rights are reserved here"


def outcome(docs_df, config=LineDedupConfig()):
    result_df = drop_shared_lines(docs_df, config, counts=True)
    return to_multiset(
        result_df.select("doc_id", "n_lines", "n_dropped", text_or_empty())
    )


def test_query_matches_brute_force(spark, given_dir):
    rows = read_input_rows(given_dir, "documents", "doc_id", "text")
    expected = to_multiset(
        (*row[:3], digest(row[3])) for row in brute_force.remove_duplicate_lines(rows)
    )
    assert to_multiset(queries.shared_lines(spark, given_dir)) == expected


def test_handles_edge_cases_and_conflicting_columns(spark):
    boundary_lines = ["é" * 19, "é" * 20, "É" * 20, "😀" * 19]
    rows = make_edge_case_rows() + [
        (30 + n, "\n".join(boundary_lines[: 4 - n % 3])) for n in range(4)
    ]
    rows += [
        (40, f" {BOILERPLATE_LINE}\r\n"),
        (None, BOILERPLATE_LINE.upper()),
        (41, f"{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    assert outcome(docs_df) == to_multiset(brute_force.remove_duplicate_lines(rows))
    assert drop_shared_lines(docs_df).columns == docs_df.columns


@pytest.mark.parametrize("slices, largest", [(1, True), (3, True), (64, False)])
def test_skewed_lines_match_brute_force_for_any_slice_count(spark, slices, largest):
    rng = random.Random(slices)
    lines = [generate_text(n, 8) for n in range(200)]
    rows = [
        (n, "\n".join([BOILERPLATE_LINE, *rng.choices(lines, k=4)])) for n in range(150)
    ]
    expected = brute_force.remove_duplicate_lines(rows, holder=max if largest else min)
    config = LineDedupConfig(keep_in_largest=largest, slices=slices)
    assert outcome(create_docs_df(spark, rows), config) == to_multiset(expected)


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    lines = [generate_text(n, 8) for n in range(300)]
    lines[0] = lines[63] = lines[257] = BOILERPLATE_LINE
    rows = [
        (1, "\n".join(lines)),
        (2, BOILERPLATE_LINE),
        (3, BOILERPLATE_LINE),
        (4, "alone"),
    ]
    bitmaps = keep_bitmaps(create_docs_df(spark, rows)).collect()
    assert {row.key.doc_id: list(map(tuple, row.keep)) for row in bitmaps} == {
        1: [(0, 2**63 - 2), (4, ~2)],
        2: [(0, ~1)],
    }
    assert outcome(create_docs_df(spark, rows)) == to_multiset(
        brute_force.remove_duplicate_lines(rows)
    )


def test_handles_empty_input(spark):
    assert not outcome(create_docs_df(spark, []))
