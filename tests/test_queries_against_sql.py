"""Tests that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from tests.support.compare import (
    SQL_FILES,
    assert_same_rows,
    run_sql,
    read_reference_sql,
)

ORDERED_QUERIES = {"industry_summary", "deposit_hhi", "ownership_changes"}


@pytest.mark.parametrize("query", SQL_FILES)
def test_query_matches_reference_sql(results, data_dir, query):
    actual = results[query].result()
    expected = run_sql(data_dir, read_reference_sql(query))
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(actual, expected, ordered=query in ORDERED_QUERIES)
