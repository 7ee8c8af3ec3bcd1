from pyspark.sql import functions as F

from meterbook.llm import queries
from meterbook.llm.columns import text_or_empty
from meterbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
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


def expected(rows):
    return to_multiset(
        (*row[:4], digest(row[4])) for row in brute_force.exact_copies(rows)
    )


def deduplicate_keep_longest(docs_df, **options):
    return to_multiset(
        find_exact_duplicates(docs_df, rank=-F.length(text_or_empty()), **options)
    )


def test_query_matches_brute_force(spark, given_dir):
    result_df = queries.exact_copies(spark, given_dir)
    assert result_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert to_multiset(result_df) == expected(
        read_input_rows(given_dir, "documents", "doc_id", "text")
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a b"),
        (21, "a  b"),
        (19, "\ta\nb"),
        (22, "a b"),
        (23, "A b"),
    ]
    assert deduplicate_keep_longest(
        with_conflicting_columns(create_docs_df(spark, rows))
    ) == expected(rows)


def test_skewed_key_split_across_slices_forms_one_group(spark):
    rows = [(n, "same text" + " " * (n % 7)) for n in range(300)]
    rows += [(n, generate_text(n % 40, 5)) for n in range(300, 600)] + [
        (6, "same text" + " " * 6)
    ]
    assert deduplicate_keep_longest(
        create_docs_df(spark, rows), slice_rows=5
    ) == expected(rows)


def test_hash_and_prefix_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), F.lit(2))
    )
    rows = [(n, "x" * 100 + str(n % 9)) for n in range(60)]
    assert deduplicate_keep_longest(
        create_docs_df(spark, rows), slice_rows=5
    ) == expected(rows)


def test_keeps_smallest_id_with_all_columns_by_default(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(3, "a  b"), (2, "ab"), (2, "ab"), (None, "a b")])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df) == to_multiset(
        docs_df.filter("doc_id = 2").distinct()
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(create_docs_df(spark, [])).count() == 0
