"""Tests for analytics on small inputs with hand-calculated expected results."""

import math
from datetime import date

from quarterbook.analytics.event_study import takeover_event_study
from quarterbook.analytics.industry import size_class_transitions
from quarterbook.analytics.ownership import holder_growth_sources
from quarterbook.analytics.revisions import filing_revisions
from tests.support.builders import timestamp_at_hour, quarter, table
from tests.support.compare import assert_same_rows


def test_revisions_compare_first_and_last_filings(spark):
    columns = ("filing_id", "received_at", "cert", "rssdid", "asset", "depdom", "eq")
    filings = [
        (9, timestamp_at_hour(0), 1, 11, 100, 50, -10),
        (2, timestamp_at_hour(5), 1, 11, 130, 50, -5),
        (3, timestamp_at_hour(1), 2, 12, 100, None, 0),
        (4, timestamp_at_hour(1), 2, 13, 100, None, 0),
        (5, timestamp_at_hour(2), 3, 14, 100, 0, 0),
        (5, timestamp_at_hour(2), 3, 14, 100, 0, 0),
        (6, timestamp_at_hour(3), None, 15, 999, 9, 9),
    ]
    rows = [dict(zip(columns, filing), callymd=quarter(2021, 1)) for filing in filings]
    # Assets go from 300 to 330, deposits stay at 50, and equity rises from -10 to -5.
    expected = [(quarter(2021, 1), 3, 2, 1, 1, 10.0, 0.0, 50.0)]
    assert_same_rows(filing_revisions(table(spark, "report_filings", rows)), expected)


def test_size_class_transitions_compare_consecutive_year_ends(spark):
    asset_histories = {
        1: {4: 99_999, 8: 100_000},
        2: {4: 5, 8: 6},
        3: {4: 5, 7: 6},
        4: {4: 5, 8: 7},
        5: {4: 1_000_000, 8: None},
        6: {8: 5},
    }
    rows = [
        {"cert": cert, "callymd": quarter(2000, quarter_number), "asset": asset}
        for cert, history in asset_histories.items()
        for quarter_number, asset in history.items()
    ]
    expected = [
        (2000, "small", "medium", 1, 25.0),
        (2000, "small", "small", 2, 50.0),
        (2000, "small", "gone", 1, 25.0),
        (2000, "large", "unknown", 1, 100.0),
    ]
    assert_same_rows(
        size_class_transitions(table(spark, "call_reports", rows)), expected
    )


def test_event_study_compares_acquired_bank_with_all_banks(spark):
    columns = ("cert", "rssdhcr", "depdom", "eqtanr")
    acquired_bank = [(1, 11, 100, 4.0), (1, 12, 200, 6.0), (1, 12, 100, 8.0)]
    unchanged_bank = [(2, 13, 50, 10.0)] * 3
    rows = [
        dict(zip(columns, row), callymd=quarter(2000, n))
        for n, row in zip([1, 2, 3] * 2, acquired_bank + unchanged_bank)
    ]
    # The other bank doesn't grow, so the mean growth of all banks is half the acquired bank's.
    log_growth = 100 * math.log(2)
    expected = [
        (-1, 1, None, 4.0, None, -3.0),
        (0, 1, log_growth, 6.0, log_growth / 2, -2.0),
        (1, 1, -log_growth, 8.0, -log_growth / 2, -1.0),
    ]
    assert_same_rows(
        takeover_event_study(table(spark, "call_reports", rows), reach=1),
        expected,
        ordered=True,
    )


def compute_growth_sources(spark, *reports):
    columns = ("callymd", "cert", "rssdhcr", "depdom")
    return holder_growth_sources(
        table(spark, "call_reports", [dict(zip(columns, report)) for report in reports])
    )


def test_growth_is_split_by_source_across_year_end(spark):
    first, second, third = (
        quarter(1999, quarter_number) for quarter_number in (4, 5, 6)
    )
    retained_bank = [(first, 1, 7, 100), (second, 1, 7, 110), (third, 1, 7, None)]
    sold_bank = [(first, 2, 7, 20), (second, 2, 8, 25)]
    acquired_bank = [(second, 3, None, 4), (third, 3, 8, -5)]
    new_banks = [(third, 4, 7, 9), (third, 5, 9, None)]
    expected = [
        (first, 7, 120, 10, 0, 0, 20, 0, 110),
        (first, 8, 0, 0, 25, 0, 0, 0, 25),
        (second, 7, 110, -110, 0, 9, 0, 0, 9),
        (second, 8, 25, 0, -5, 0, 0, 25, -5),
        (second, 9, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        compute_growth_sources(
            spark, *retained_bank, *sold_bank, *acquired_bank, *new_banks
        ),
        expected,
    )
    assert compute_growth_sources(spark).isEmpty()


def test_growth_sources_handle_duplicates_null_keys_and_mid_quarter_dates(spark):
    first = quarter(2000, 1)
    second = quarter(2000, 2)
    february = date(2000, 2, 29)
    march = date(2001, 3, 15)
    # One copy of a duplicate report is matched to the next quarter, and the other counts as an exit.
    duplicates = [(first, 1, 7, 100), (first, 1, 7, 100), (second, 1, 7, 110)]
    null_keys = [(first, None, 8, 1), (second, None, 8, 3), (None, 2, 8, 50)]
    expected = [(first, 7, 200, 10, 0, 0, 0, 100, 110), (first, 8, 1, 2, 0, 0, 0, 0, 3)]
    assert_same_rows(compute_growth_sources(spark, *duplicates, *null_keys), expected)
    mid_quarter_reports = [
        (february, 1, 7, 10),
        (date(2000, 5, 31), 1, 7, 12),
        (march, 2, 7, 5),
        (quarter(2001, 2), 2, 7, 6),
    ]
    expected = [(february, 7, 10, 2, 0, 0, 0, 0, 12), (march, 7, 5, -5, 0, 0, 0, 0, 0)]
    assert_same_rows(compute_growth_sources(spark, *mid_quarter_reports), expected)
