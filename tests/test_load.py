"""Tests for loading selected variables directly from archives."""

from datetime import date

import pytest

from quarterbook.conventions import Conventions
from quarterbook.errors import RequestError
from quarterbook.plans import load
from quarterbook.sources.archives import Archives
from tests.support.builders import archive_table, quarter, section, table, zip_bytes
from tests.support.compare import assert_same_rows

Q4, Q1 = quarter(1999, 4), quarter(2000, 1)


@pytest.fixture(scope="module")
def archives(spark):
    members = {
        "rpt9912/STRU1.csv": section(Q4, "name", {1: "One", 2: "Two", 3: "Three"}),
        "rpt9912/FTS1.csv": section(
            Q4, "DEPDOM", {1: '"1,000"', 2: "", 4: "4", 5: "5", "5.0": "6", "": "7"}
        ),
        "rpt9912/RAT1.csv": section(Q4, "RATIO", {3: "3"}),
        "rpt9911/RAT1.csv": section(Q4, "RATIO", {9: "9"}),
        "rpt0003/RAT1.csv": section(Q1, "RATIO,LATER", {1: "2.5,x"}),
    }
    return Archives(archive_table(spark, {"a.zip": zip_bytes(members)}))


@pytest.mark.parametrize(
    "period", ["1999Q4", "1999-12", "1999-12-31", date(1999, 10, 2)]
)
def test_load_quarter_accepts_any_period_within_quarter(archives, period):
    result = load.load_quarter(archives, period, ["Name", "depdom", "CERT"])
    assert result.reports.columns == ["feed_id", "callymd", "cert", "name", "depdom"]
    assert_same_rows(result.reports, [(1, Q4, 1, "One", 1000), (1, Q4, 2, "Two", None)])
    expected_rejects = [(4, "repeated_key"), (5, "repeated_key"), (6, "bad_key")]
    assert_same_rows(result.set_aside.select("row_no", "reason"), expected_rejects)


def test_load_range_unifies_schema_and_reports_empty_quarters(archives):
    result = load.load_range(archives, "199909", "2000-03", ["NAME", "RATIO"])
    assert_same_rows(
        result.reports, [(1, Q4, Q4, 3, "Three", 3.0), (1, Q1, Q1, 1, None, 2.5)]
    )
    assert result.quarters_without_members == [quarter(1999, 3)]


def test_required_variables_precede_requested_variables(spark):
    members = {
        "rpt9912/STRU1.csv": section(Q4, "NAME", {1: "One"}),
        "rpt9912/FTS1.csv": section(Q4, "A,B", {1: "2,3"}),
    }
    archives = Archives(
        archive_table(spark, {"a.zip": zip_bytes(members)}),
        Conventions(required_variables=("name", "b")),
    )
    reports_df = load.load_quarter(
        archives, "1999Q4", {"A": "bigint", "B": "double"}
    ).reports
    assert reports_df.columns == ["feed_id", "callymd", "cert", "name", "b", "a"]
    assert_same_rows(reports_df, [(1, Q4, 1, "One", 3.0, 2)])


def test_saved_types_apply_unified_schema_to_single_quarter(archives, store):
    load.save_variable_types(archives, store)
    types = load.read_variable_types(store, ["ratio", "later"])
    assert_same_rows(
        load.load_quarter(archives, "9912", types).reports, [(1, Q4, 3, 3.0, None)]
    )


@pytest.mark.parametrize(
    ("period", "variables", "message"),
    [
        ("last year", ["NAME"], "is no period"),
        ("1990Q1", ["NAME"], "no usable member"),
        ("1999Q4", ["NAME", "NAEM"], "no member has the variable NAEM"),
        ("1999Q4", ["CERT"], "no variable"),
    ],
)
def test_invalid_arguments_raise_request_error(archives, period, variables, message):
    with pytest.raises(RequestError, match=message):
        load.load_quarter(archives, period, variables)


def test_requests_without_rows_report_reason(spark, archives):
    cases = [
        ("1999Q4", None, ["ratio", "NAEM"], None),
        ("soon", None, ["NAME"], "unreadable_period"),
        ("1999Q4", "1999-12-30", ["NAME"], "no_quarter"),
        ("1999Q4", None, [None, "cert"], "no_variable"),
        ("2000Q1", None, ["NAME"], "no_contributing_member"),
        ("1999Q4", None, ["DEPDOM", "RATIO"], "no_common_key"),
    ]
    rows = (
        {
            "request_id": request_id,
            "feed_id": 1,
            "start_text": start,
            "end_text": end,
            "var_names": names,
        }
        for request_id, (start, end, names, _) in enumerate(cases)
    )
    requests = load.LoadRequests(archives, table(spark, "load_requests", rows))
    result = requests.serve()
    assert_same_rows(result.cells, [(0, Q4, Q4, 3, "RATIO", "3", 3.0)])
    assert_same_rows(
        result.unserved,
        [
            (request_id, 1, case[-1])
            for request_id, case in enumerate(cases)
            if case[-1]
        ],
    )
    assert_same_rows(
        requests.unmatched_names(),
        [(0, 1, "NAEM"), (1, 1, "NAME"), (2, 1, "NAME"), (4, 1, "NAME")],
    )
