"""Tests that every query with an exact expected result matches its SQL definition."""

from functools import partial

import pytest

from meterbook.plans.catalog import get_all_queries, get_sql_definition
from meterbook.session import run_concurrently
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if get_sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, given_dir, awkward_dir, empty_dir, name):
    """Check all three datasets concurrently, as independent jobs must be able to share a session."""
    query = QUERIES_WITH_SQL[name]

    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, get_sql_definition(query))

    run_concurrently(
        spark,
        [
            partial(check_dataset, data_dir)
            for data_dir in (given_dir, awkward_dir, empty_dir)
        ],
    )
