"""Golden tests for the three standard reports, using a panel small enough to verify by hand.

Bank 1 never changes owner. Bank 2 is acquired. Bank 3 falls back to its direct holder, then gains a top holder.
Bank 4 exits and re-enters the panel. Bank 5 has no RSSD IDs. Bank 6 enters with null deposits. No bank reports in
2012 Q1.
"""

import pytest

from quarterbook.analytics.concentration import deposit_hhi
from quarterbook.analytics.industry import industry_summary
from quarterbook.analytics.ownership import ownership_changes
from quarterbook.functions.holders import TOP_HOLDER
from quarterbook.operators.timeline import presence_grid
from tests.support.builders import quarter, table
from tests.support.compare import assert_same_rows

JUNE, SEPTEMBER, DECEMBER, MARCH, NEXT_JUNE = (
    quarter(2011, number) for number in range(2, 7)
)
COLUMNS = ("callymd", "cert", "rssdid", "rssdhcd", "rssdhcr", "asset", "depdom", "eq")
ROWS = [
    (JUNE, 1, 101, 800, 900, 500, 400, 50),
    (JUNE, 2, 102, None, None, 300, 200, 30),
    (JUNE, 3, 103, 801, 0, 150, 100, 15),
    (JUNE, 4, 104, 0, 0, 50, 40, 5),
    (JUNE, 5, None, None, None, 100, 60, 10),
    (SEPTEMBER, 1, 101, 800, 900, 600, 400, 50),
    (SEPTEMBER, 2, 102, 800, 900, 300, 200, 20),
    (SEPTEMBER, 3, 103, 801, 0, 250, 200, 20),
    (SEPTEMBER, 4, 104, 0, 0, 150, 100, 15),
    (SEPTEMBER, 5, None, None, None, 200, 100, 20),
    (DECEMBER, 1, 101, 800, 900, 700, 500, 50),
    (DECEMBER, 2, 102, 802, 900, 300, 250, 30),
    (DECEMBER, 3, 103, 801, 901, 400, 250, 30),
    (DECEMBER, 6, 106, None, None, 100, None, 10),
    (NEXT_JUNE, 1, 101, 800, 900, 800, None, 0),
    (NEXT_JUNE, 4, 104, 0, 0, 100, None, 0),
]


@pytest.fixture(scope="module")
def panel(spark):
    return table(spark, "call_reports", [dict(zip(COLUMNS, row)) for row in ROWS])


def test_industry_summary(panel):
    expected = [
        (JUNE, 1100, 800, 110, 5, 4, 10.0, 5 / 4),
        (SEPTEMBER, 1500, 1000, 125, 5, 3, 12.0, 5 / 3),
        (DECEMBER, 1500, 1000, 120, 4, 3, 12.5, 4 / 3),
        (NEXT_JUNE, 900, 0, 0, 2, 2, None, 1.0),
    ]
    assert_same_rows(industry_summary(panel), expected, ordered=True)


def test_deposit_concentration(panel):
    expected = [
        (SEPTEMBER, 60.0**2 + 30**2 + 10**2),
        (DECEMBER, 75.0**2 + 25**2),
        (NEXT_JUNE, 0.0),
    ]
    assert_same_rows(deposit_hhi(panel), expected, ordered=True)
    assert_same_rows(deposit_hhi(panel, cutoff=SEPTEMBER), expected[1:], ordered=True)
    assert deposit_hhi(panel, holder=TOP_HOLDER).first().hhi == pytest.approx(
        60**2 + 20**2 + 10**2 + 10**2
    )


def test_ownership_changes(panel):
    expected = [
        (JUNE, 2, 102, 900, SEPTEMBER, 2, True),
        (JUNE, 5, None, None, SEPTEMBER, None, True),
        (SEPTEMBER, 3, 801, 901, DECEMBER, 1, True),
        (SEPTEMBER, 4, 104, None, DECEMBER, None, False),
        (SEPTEMBER, 5, None, None, DECEMBER, None, False),
        *(
            (DECEMBER, cert, top_holder, None, MARCH, None, None)
            for cert, top_holder in ((1, 900), (2, 900), (3, 901), (6, 106))
        ),
    ]
    changes_df = ownership_changes(panel)
    assert_same_rows(
        changes_df.drop(
            *(name for name in changes_df.columns if name.startswith("rssd"))
        ),
        expected,
    )


def test_exists_next_matches_presence_grid(panel):
    grid_df = presence_grid(panel).withColumnRenamed("callymd", "callymd_next")
    joined_df = ownership_changes(panel).join(grid_df, ["callymd_next", "cert"], "left")
    assert joined_df.filter("NOT exists_next <=> present").isEmpty()
