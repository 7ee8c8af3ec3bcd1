import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterbook.llm import queries
from meterbook.llm.components import connected_components
from meterbook.llm.simhash import (
    PigeonringConfig,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    read_input_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_query_matches_brute_force(spark, given_dir):
    expected = brute_force.near_copies(
        read_input_rows(given_dir, "documents", "doc_id", "text")
    )
    result_df = queries.simhash_components(spark, given_dir)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"{f:016x}", component_id) for doc_id, f, component_id in expected
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_rows()))
    expected = brute_force.near_copies(make_edge_case_rows())
    assert to_multiset(
        (d, f % 2**64, c) for d, f, c in find_near_duplicates(docs_df).collect()
    ) == to_multiset(expected)

    deduped_df = drop_near_duplicates(docs_df)
    components = brute_force.find_connected_components(f for _, f, _ in expected)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        {components[f]: [c] for _, f, c in expected}.values()
    )


@given(st.sets(st.integers(0, 63), max_size=6), st.integers(0, 2), st.integers(1, 3))
def test_pairs_within_max_distance_share_a_bucket_and_pass_chain_filter(
    flipped_bits, slack, equal_segments
):
    config = PigeonringConfig(len(flipped_bits) + slack, equal_segments)
    diff_mask = sum(1 << bit for bit in flipped_bits)

    def passes_filter(start):
        chains = (
            (config.mask(start, range(n)), config.budget(n))
            for n in range(1, config.segments)
        )
        shares_bucket = any(
            not diff_mask & config.mask(start, offsets) for offsets in config.patterns()
        )
        return shares_bucket and all(
            (diff_mask & mask).bit_count() <= max_bits for mask, max_bits in chains
        )

    assert any(map(passes_filter, range(config.segments)))


@pytest.mark.parametrize(
    "ring",
    [PigeonringConfig(block_rows=16), PigeonringConfig(3, 1), PigeonringConfig(4, 4)],
)
def test_dense_near_duplicate_clusters_preserve_connectivity(spark, ring):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    fingerprints = {
        c ^ sum(1 << b for b in rng.sample(range(63), 4)) for c in centres * 250
    }
    edges_df = find_fingerprint_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), ring
    )
    components = brute_force.find_connected_components(fingerprints, ring.max_distance)
    expected = to_multiset(
        (f, min(members)) for f, members in components.items() if f != min(members)
    )
    assert expected and to_multiset(connected_components(edges_df)) == expected


def test_bucket_key_width_scales_with_corpus_size():
    assert [
        PigeonringConfig().sized_for(10**n).equal_segments for n in (3, 9, 10, 12)
    ] == [2, 2, 3, 4]


def test_connected_components_on_long_path_graph(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        list(zip(nodes, nodes[1:])), "node long, root long"
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        (node, 0) for node in range(1, 300)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).count() == 0
