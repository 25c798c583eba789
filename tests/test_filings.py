"""Tests for upserting filings into a stored panel and incrementally refreshing its ownership changes."""

import pytest

from quarterbook.analytics.ownership import holder_flows, ownership_changes
from quarterbook.errors import DataCheckError
from quarterbook.plans import reports, upsert
from quarterbook.sources.store import Store
from quarterbook.sources.tables import read_table
from tests.support.builders import timestamp_at_hour, quarter, table
from tests.support.compare import (
    assert_same_rows,
    run_sql,
    read_reference_sql,
    collect_tuples,
)


@pytest.fixture
def panel(spark, awkward_dir):
    return read_table(spark, awkward_dir, "call_reports")


@pytest.fixture
def filings(spark, awkward_dir):
    return read_table(spark, awkward_dir, "report_filings")


def test_out_of_order_batches_match_single_merge_and_keep_changes_in_sync(
    store, awkward_dir, panel, filings
):
    upsert.init_panel(store, panel)
    reports.init_ownership_changes(panel, store)
    for batch_filter in (
        "year(received_at) > 2015 AND year(callymd) < 2014",
        "pmod(filing_id, 2) = 0",
        "true",
    ):
        affected_quarters = upsert.merge_filings(store, filings.filter(batch_filter))
        reports.refresh_ownership_changes(
            store.read(upsert.REPORTS_TABLE), store, affected_quarters
        )
        assert_same_rows(
            store.read(reports.TRACKED_CHANGES_TABLE),
            ownership_changes(store.read(upsert.REPORTS_TABLE)),
        )

    expected = run_sql(awkward_dir, read_reference_sql("upsert_filings"))
    assert_same_rows(
        store.read(upsert.REPORTS_TABLE).select(expected.column_names), expected
    )
    invalid_filter = (
        "cert IS NULL OR callymd IS NULL OR callymd IN ('2013-05-31', '2013-06-29')"
    )
    assert_same_rows(
        store.read(upsert.QUARANTINE_TABLE).drop("reason"),
        filings.filter(invalid_filter).distinct(),
    )
    reasons = {row.reason for row in store.read(upsert.QUARANTINE_TABLE).collect()}
    assert reasons == {"no_cert", "no_date", "not_a_quarter_end"}


def test_rewrites_only_affected_quarter_partitions(spark, store, panel):
    upsert.init_panel(store, panel)
    reports.init_ownership_changes(panel, store)
    paths_before = {
        name: set(store.paths(name))
        for name in (upsert.REPORTS_TABLE, reports.TRACKED_CHANGES_TABLE)
    }
    filing = {
        "filing_id": 1,
        "received_at": timestamp_at_hour(0),
        "callymd": quarter(2011, 2),
        "cert": 5,
        "rssdid": 77,
    }
    affected_quarters = upsert.merge_filings(
        store, table(spark, "report_filings", [filing])
    )
    reports.refresh_ownership_changes(
        store.read(upsert.REPORTS_TABLE), store, affected_quarters
    )
    rewritten = {
        name: sorted(path[-10:] for path in set(store.paths(name)) - paths)
        for name, paths in paths_before.items()
    }
    assert rewritten == {
        upsert.REPORTS_TABLE: ["2011-06-30"],
        reports.TRACKED_CHANGES_TABLE: ["2011-03-31", "2011-06-30"],
    }


def test_interrupted_merge_leaves_panel_unchanged(
    spark, store, panel, filings, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    upsert.init_panel(store, panel)
    rows_before = collect_tuples(store.read(upsert.REPORTS_TABLE).drop("eqtanr"))
    monkeypatch.setattr(upsert, "quarantine_filings", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        upsert.merge_filings(store, filings)
    assert_same_rows(
        Store(spark, store.folder).read(upsert.REPORTS_TABLE).drop("eqtanr"),
        rows_before,
    )


def test_feeds_with_same_cert_are_isolated(spark, store):
    q1, q2 = quarter(2020, 1), quarter(2020, 2)
    reports_df = table(
        spark,
        "call_reports",
        [{"callymd": q1, "cert": 7, "eq": feed_id} for feed_id in (1, 2)],
    )
    upsert.init_panel(store, reports_df.selectExpr("eq AS feed_id", "*"))
    filing_df = table(
        spark, "report_filings", [{"filing_id": 1, "callymd": q2, "cert": 7, "eq": 3}]
    )
    with pytest.raises(DataCheckError, match="need a feed_id"):
        upsert.merge_filings(store, filing_df)
    upsert.merge_filings(store, filing_df.selectExpr("*", "2L AS feed_id"))
    merged_df = store.read(upsert.REPORTS_TABLE)
    assert_same_rows(
        merged_df.select("feed_id", "callymd", "eq"),
        [(1, q1, 1), (2, q1, 2), (2, q2, 3)],
    )
    with pytest.raises(DataCheckError, match="feeds 1 and 2 both have a bank 7"):
        holder_flows(merged_df)
    assert holder_flows(merged_df.filter("feed_id = 2")).isEmpty()
