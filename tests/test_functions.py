"""Tests for scalar expressions, focusing on common parsing edge cases."""

import random
from datetime import date

import pyarrow as pa
import pytest

from quarterbook.conventions import DEFAULT_CONVENTIONS
from quarterbook.functions import cells, paths, periods
from quarterbook.functions.sql import literal, upper_case
from quarterbook.operators.wide import RESERVED_COLUMNS, encode_column_name
from tests.support import brute_force
from tests.support.compare import collect_tuples


def evaluate(spark, expression: str, inputs) -> dict:
    df = spark.createDataFrame(pa.table({"x": pa.array(list(inputs), pa.string())}))
    return dict(collect_tuples(df.selectExpr("x", f"{expression} AS y")))


def assert_evaluates_to(spark, expression: str, expected: dict) -> None:
    assert evaluate(spark, expression, expected) == expected


def test_parses_integers(spark):
    valid = {
        "1,234": 1234,
        " 12.0 ": 12,
        "1e3": 1000,
        "1250e-1": 125,
        "-0.0": 0,
        "+007": 7,
        "0e999": 0,
        "5.": 5,
    }
    boundary = {
        "9223372036854775807.000": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993.0": 2**53 + 1,
    }
    invalid = [
        "12.5",
        "1.00000000000000000001",
        "9223372036854775808",
        "1e400",
        "1e-400",
    ]
    invalid += ["1 2", "12\n", "", "0x1", None]
    assert_evaluates_to(
        spark, cells.whole_number("x"), valid | boundary | dict.fromkeys(invalid)
    )


def test_parses_numbers(spark):
    invalid = ["NaN", "Infinity", "1d", "1f", "\t1", "1e", ".", "-", ",", "٣", None]
    assert_evaluates_to(
        spark,
        cells.number("x"),
        {"1,234.5": 1234.5, " -.5E1": -5.0, "0": 0.0} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (cells.number, brute_force.number),
        (cells.whole_number, brute_force.whole),
        (cells.type_rank, brute_force.type_rank),
    ],
)
def test_parsing_random_cells_matches_exact_reference(spark, function, plain):
    rng = random.Random(3)
    inputs = {
        "".join(rng.choices("000012599..,,-+eE x", k=rng.randrange(1, 7)))
        for _ in range(20_000)
    }
    assert_evaluates_to(spark, function("x"), {text: plain(text) for text in inputs})


def test_parses_report_dates(spark):
    valid = dict.fromkeys(
        ["1999-03-31", "19990331", "3/31/1999", "03/31/1999"], date(1999, 3, 31)
    )
    invalid = [
        "1999-3-31",
        "1999-02-30",
        " 1999-03-31",
        "1999-03-31 00:00",
        "31/3/1999",
        "990331",
        "00000331",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        periods.parse_day("x", DEFAULT_CONVENTIONS.date_formats),
        valid | dict.fromkeys(invalid),
    )


def test_parses_custom_date_formats(spark):
    assert_evaluates_to(
        spark,
        periods.parse_day("x", ["d.M.yyyy"]),
        {"31.3.1999": date(1999, 3, 31), "31-3-1999": None},
    )
    with pytest.raises(ValueError, match="one year"):
        periods.parse_day("x", ["yyyy-MM"])


def test_parse_period_returns_first_and_last_day(spark):
    date_ranges = {
        "2020Q1": (date(2020, 1, 1), date(2020, 3, 31)),
        " 1986q4 ": (date(1986, 10, 1), date(1986, 12, 31)),
        "2020-02": (date(2020, 2, 1), date(2020, 2, 29)),
        "198612": (date(1986, 12, 1), date(1986, 12, 31)),
        "6901": (date(1969, 1, 1), date(1969, 1, 31)),
        "6812": (date(2068, 12, 1), date(2068, 12, 31)),
        "20200215": (date(2020, 2, 15), date(2020, 2, 15)),
    } | dict.fromkeys(
        ["2020", "2020Q5", "2020-13", "2021-02-29", "Q1 2020", "", None], (None, None)
    )
    expected = {
        text: {"first_day": first, "last_day": last}
        for text, (first, last) in date_ranges.items()
    }
    assert_evaluates_to(spark, periods.parse_period("x"), expected)


def test_quarter_arithmetic_preserves_month_ends(spark):
    date_expr = "CAST(x AS date)"
    assert_evaluates_to(
        spark,
        periods.quarter_end(date_expr),
        {"2020-03-31": date(2020, 3, 31), "2020-04-01": date(2020, 6, 30)},
    )
    assert_evaluates_to(
        spark, periods.shift_quarters(date_expr, 1), {"2020-09-30": date(2020, 12, 31)}
    )
    assert periods.neighbour_quarters([date(2020, 6, 30), date(1, 3, 31)], -1) == {
        date(2020, 3, 31)
    }
    quarter_ends = {
        "2020-06-30": [date(2020, 3, 31), date(2020, 6, 30)],
        "2020-06-29": [date(2020, 3, 31)],
        "2019-01-01": [],
    }
    assert_evaluates_to(
        spark,
        periods.quarter_range("DATE'2020-03-31'", date_expr),
        quarter_ends | {None: []},
    )


def test_parses_member_paths(spark):
    data_paths = ["rpt8403/FTS8403.csv", " rpt8401/x.CSV.bak "]
    merger_paths = ["rpt8403/MeRg8403.csv", "merged/notes.txt"]
    other_paths = [
        "rpt8403/",
        "rpt8413/a.csv",
        "rpt8403/old/a.csv",
        "RPT8403/a.csv",
        "a.csv",
        "x/rpt8403/a.csv",
    ]
    kinds = (
        dict.fromkeys(data_paths, "data")
        | dict.fromkeys(merger_paths, "merger")
        | dict.fromkeys(other_paths, "other")
    )
    assert_evaluates_to(spark, paths.member_kind("x", "rpt"), kinds)
    sections = {
        "d/FTS8403.CSV": "fts",
        "d/new_rat1.csv ": "rat",
        "d/fts.csv": None,
        "d/FTS8403.csv.bak": None,
    }
    assert_evaluates_to(spark, paths.member_section("x"), sections)
    quarters = {
        "f/pq/rpt_198412.pq": date(1984, 12, 31),
        "rpt_198411.pq": None,
        "f/pq/xrpt_198412.pq": None,
    }
    assert_evaluates_to(spark, paths.quarter_of_file("x", "rpt"), quarters)


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "new\nline", ""]
)
def test_sql_literal_round_trips_special_characters(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_upper_case_matches_header_reader(spark):
    assert_evaluates_to(
        spark,
        upper_case("x"),
        {text: text.upper() for text in ("eq_1", "ärger", "straße")},
    )


def test_encoded_column_names_do_not_collide():
    variables = [
        "ASSET",
        "A.B",
        "A%2EB",
        "A B",
        "",
        "%",
        "FEED_ID",
        "FEED_ID%",
        "Ä",
        "WRITE-ID",
    ]
    names = {encode_column_name(variable) for variable in variables}
    assert len(names) == len(variables) and not names & {*RESERVED_COLUMNS, "write-id"}
    assert encode_column_name("ASSET") == "asset"
