import pytest

from meterbook.llm import queries
from meterbook.llm.decontamination import (
    Benchmark,
    find_benchmark_overlaps,
    drop_contaminated,
)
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

BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (1, generate_text(1, 30)),
    (2, "One?"),
    (3, None),
    (4, "?!"),
]
BENCHMARK_ITEMS += [(10, generate_text(1, 12)), (None, generate_text(3, 15))]


def create_benchmark(spark, items, **options):
    return Benchmark(
        spark.createDataFrame(items, "item_id long, text string"), **options
    )


def test_query_matches_brute_force(spark, given_dir):
    expected = brute_force.overlaps(
        read_input_rows(given_dir, "documents", "doc_id", "text"),
        read_input_rows(given_dir, "benchmark", "item_id", "text"),
    )
    assert to_multiset(
        queries.benchmark_contamination(spark, given_dir)
    ) == to_multiset(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest(",".join(sorted(map(str, item_ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected
    )


@pytest.mark.parametrize("max_pattern_bytes", [1 << 20, 800])
def test_handles_edge_cases_with_single_or_multiple_automata(spark, max_pattern_bytes):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(1, 9)),
        (21, "someone, ones"),
        (22, "ONE_one one"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows))
    benchmark = create_benchmark(
        spark, BENCHMARK_ITEMS, max_pattern_bytes=max_pattern_bytes
    )
    expected = list(brute_force.overlaps(rows, BENCHMARK_ITEMS))
    actual = find_benchmark_overlaps(docs_df, benchmark).collect()
    assert to_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual
    ) == to_multiset(expected)

    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        r for r, overlap in zip(rows, expected) if not overlap[2]
    )


def test_question_and_answer_matches_map_to_original_text_offsets(spark):
    items_df = spark.createDataFrame(
        [("q7", "Où est la gare?", "tout droit")],
        "item_id string, question string, answer string",
    )
    text = "😀 -- Où  EST\nla (gare)? Eh, tout... droit!"
    benchmark = Benchmark(items_df, ("question", "answer"), window_words=3)
    result = find_benchmark_overlaps(
        create_docs_df(spark, [(1, text)]), benchmark
    ).first()
    assert [text[start:end] for start, end in result.char_spans] == [
        "Où  EST\nla (gare",
        "tout... droit",
    ]
    assert list(map(tuple, result.word_spans)) == [(1, 5), (6, 8)]
    assert result.item_ids == ["q7"]


def test_handles_empty_input(spark):
    assert (
        find_benchmark_overlaps(
            create_docs_df(spark, []), create_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result = find_benchmark_overlaps(
        create_docs_df(spark, [(1, "a b")]), create_benchmark(spark, [])
    ).first()
    assert (result.n_words, result.n_hit, result.item_ids) == (2, 0, [])
