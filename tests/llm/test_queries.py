"""Check query results against their reference SQL and verify their physical plans."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterbook.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd_texts")
    texts = [text for _, text in make_edge_case_rows()[:-1]]
    items = [generate_text(1, 30), "ONE", None, "?"]
    for name, id_column, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        table = pa.table({id_column: range(8, 8 + len(values)), "text": values})
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("tables", ["given_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.shared_lines, queries_sql.LINE_DEDUP_SQL),
        (queries.exact_copies, queries_sql.EXACT_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, request, tables, query, definition):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, input_dir), input_dir, definition)


@pytest.mark.parametrize("query", [queries.shared_lines, queries.exact_copies])
def test_sort_based_operators_use_range_partitioning_and_no_python_udfs(
    plans_of, odd_dir, query
):
    plans = "".join(plans_of(query, odd_dir))
    assert "rangepartitioning" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plans)


@pytest.mark.parametrize(
    "query", [queries.bpe_round_trip, queries.benchmark_contamination]
)
def test_map_only_operators_do_not_shuffle_documents(plans_of, odd_dir, query):
    assert "Exchange" not in plans_of(query, odd_dir)[-1]
