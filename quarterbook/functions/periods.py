"""Calendar quarter arithmetic and parsing of date, month and quarter strings."""

import re
from calendar import monthrange
from collections.abc import Iterable, Sequence
from datetime import MAXYEAR, MINYEAR, date

from quarterbook.functions.sql import literal, matches

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DATE_FIELDS = {
    "yyyy": _YEAR,
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}
_DAY_FORMATS = ("yyyy-MM-dd", "yyyyMMdd")


def quarter_end(date_expr: str) -> str:
    """Return the last day of the quarter containing ``date_expr``."""
    return f"last_day(add_months(trunc({date_expr}, 'quarter'), 2))"


def is_quarter_end(date_expr: str) -> str:
    """Check whether ``date_expr`` is the last day of its quarter."""
    return f"({date_expr} = {quarter_end(date_expr)})"


def shift_quarters(end_date: str, offset: int) -> str:
    """Shift a quarter-end date by ``offset`` calendar quarters."""
    return f"last_day(add_months({end_date}, {3 * offset}))"


def neighbour_quarters(end_dates: Iterable[date], offset: int) -> set[date]:
    """Shift Python dates as ``shift_quarters`` does, to select which quarters of a table to read."""
    months = (
        divmod(end_date.year * 12 + end_date.month - 1 + 3 * offset, 12)
        for end_date in end_dates
    )
    return {
        date(year, month_idx + 1, monthrange(year, month_idx + 1)[1])
        for year, month_idx in months
        if MINYEAR <= year <= MAXYEAR
    }


def quarter_index(date_expr: str) -> str:
    """Return a sequential index for the calendar quarter containing ``date_expr``."""
    return f"(year({date_expr}) * 4 + quarter({date_expr}) - 1)"


def quarter_range(start_date: str, end_date: str) -> str:
    """Return an array of the quarter-end dates in an inclusive range; empty for reversed or null bounds."""
    first = quarter_index(start_date)
    last = f"({quarter_index(f'date_add({end_date}, 1)')} - 1)"
    dates = f"transform(sequence({first}, {last}), q -> last_day(make_date(CAST(q div 4 AS int), q % 4 * 3 + 3, 1)))"
    return f"IF({first} <= {last}, {dates}, array())"


def month_start(yymm: str) -> str:
    """Return the first day of the month given by a valid ``YYMM`` string."""
    year = f"CAST(left({yymm}, 2) AS int)"
    return f"make_date({year} + IF({year} >= {CENTURY_PIVOT}, 1900, 2000), CAST(right({yymm}, 2) AS int), 1)"


def parse_day(text: str, formats: Sequence[str]) -> str:
    """Parse ``text`` with the first format whose pattern matches; null if none matches or the date is invalid."""
    return (
        "CASE "
        + " ".join(_build_date_parse_clause(text, fmt) for fmt in formats)
        + " END"
    )


def _build_date_parse_clause(text: str, fmt: str) -> str:
    tokens = re.split("(yyyy|MM|M|dd|d)", fmt)
    fields = [token[0] for token in tokens if token in _DATE_FIELDS]
    if sorted(fields) != sorted("yMd"):
        raise ValueError(f"date format {fmt!r} needs one year, one month and one day")
    pattern = "".join(
        f"({_DATE_FIELDS[token]})" if token in _DATE_FIELDS else re.escape(token)
        for token in tokens
    )
    replacement = "-".join(f"${fields.index(field) + 1}" for field in "yMd")
    iso_date = (
        text
        if fmt == "yyyy-MM-dd"
        else f"regexp_replace({text}, {literal(pattern)}, '{replacement}')"
    )
    return f"WHEN {matches(text, pattern)} THEN try_cast({iso_date} AS date)"


def parse_period(text: str) -> str:
    """Parse a period into a ``struct<first_day, last_day>`` date range; both fields are null for invalid input.

    A period is a quarter (``2020Q1``), a month (``2020-03``, ``202003``, ``2003``) or a day
    (``2020-03-31``, ``20200331``). The format is determined strictly by pattern matching.
    """
    text = f"trim({text})"
    year = f"CAST(left({text}, 4) AS int)"
    periods_by_pattern = {
        f"{_YEAR}[Qq][1-4]": (
            f"make_date({year}, CAST(right({text}, 1) AS int) * 3 - 2, 1)",
            3,
        ),
        f"{_YEAR}-?{_MONTH}": (
            f"make_date({year}, CAST(right({text}, 2) AS int), 1)",
            1,
        ),
        f"[0-9]{{2}}{_MONTH}": (month_start(text), 1),
    }
    branches = " ".join(
        f"WHEN {matches(text, pattern)} THEN {_date_range_struct(start, f'last_day(add_months({start}, {months - 1}))')}"
        for pattern, (start, months) in periods_by_pattern.items()
    )
    parsed_date = parse_day(text, _DAY_FORMATS)
    return f"CASE {branches} ELSE {_date_range_struct(parsed_date, parsed_date)} END"


def _date_range_struct(start_date: str, end_date: str) -> str:
    return f"named_struct('first_day', {start_date}, 'last_day', {end_date})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = 86_400_000_000
    return f"date_from_unix_date(CAST(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day} AS int))"
