"""Tests that every query with reference SQL returns the same result as that SQL."""

import pytest

from tests.support.compare import assert_same_table, run_sql
from ticketmill.catalog import all_queries
from ticketmill.expected import expected_sql


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("query", list(filter(expected_sql, all_queries().values())))
def test_query_matches_expected_sql(query, data, result_of, data_dirs):
    expected = run_sql(expected_sql(query), data_dirs[data])
    assert (
        expected.num_rows or data != "odd"
    ), "The odd rows must give every query some work"
    assert_same_table(result_of(query, data), expected)
