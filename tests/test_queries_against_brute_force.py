"""Tests that file-based and sequential queries match their brute-force Python reference implementations."""

import pytest

from quarterbook.cli import QUERIES
from tests.support.brute_force import BruteForce
from tests.support.compare import SQL_FILES, assert_same_rows

BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(BruteForce, name)]


@pytest.fixture(scope="session")
def brute_force(data_dir):
    return BruteForce(data_dir)


@pytest.mark.parametrize("query", BRUTE_FORCE_QUERIES)
def test_query_matches_brute_force(results, brute_force, query):
    expected = list(getattr(brute_force, query)())
    assert expected
    assert_same_rows(results[query].result(), expected)


def test_unvalidated_archives_with_corrupt_and_large_members(
    spark, sample_dir, tmp_path
):
    (tmp_path / "report_archives.parquet").symlink_to(
        f"{sample_dir}/inbox_archives.parquet"
    )
    reference = BruteForce(tmp_path)
    for name in ("check_deliveries", "export_panel"):
        expected = list(getattr(reference, name)())
        assert expected
        assert_same_rows(QUERIES[name](spark, str(tmp_path)), expected)


def test_only_model_and_approximate_queries_lack_exact_reference():
    for name in QUERIES.keys() - SQL_FILES.keys() - set(BRUTE_FORCE_QUERIES):
        assert name.startswith("approx_") or ".models." in QUERIES[name].__module__
