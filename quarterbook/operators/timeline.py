"""Time-series helpers for a panel: its calendar of dates and each bank's adjacent quarters.

A panel has one row per bank and quarter end, so a bank's history, like the list of all dates, has at most four rows
per calendar year. This bounds every per-bank window and every broadcast of dates, regardless of data volume.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from quarterbook.errors import DataCheckError
from quarterbook.functions.periods import quarter_end, quarter_index, shift_quarters
from quarterbook.functions.sql import exprs
from quarterbook.session import get_parallelism

BANK_KEY = ("cert",)


def follows_banks_by_cert(
    analysis: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an analysis keyed on ``cert`` alone to raise ``DataCheckError`` if two feeds share a ``cert``."""

    @wraps(analysis)
    def wrapper(panel: DataFrame, *args, **kwargs) -> DataFrame:
        if "feed_id" in panel.columns:
            feeds = panel.groupBy("cert").agg(
                *exprs("min(feed_id) AS one", "max(feed_id) AS other")
            )
            if conflict := feeds.filter("one != other").first():
                message = f"feeds {conflict.one} and {conflict.other} both have a bank {conflict.cert}"
                raise DataCheckError(f"{message}; filter the panel to one feed first")
        return analysis(panel, *args, **kwargs)

    return wrapper


def bank_history_window(bank_key: Sequence[str] = BANK_KEY) -> str:
    """Return a window clause over each bank's reports in date order."""
    return f"OVER (PARTITION BY {', '.join(bank_key)} ORDER BY callymd)"


def quarter_range_window(start_offset: int, end_offset: int) -> str:
    """Return a window clause over a bank's reports between two calendar quarter offsets; negative is earlier."""
    start, end = (
        f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        for offset in (start_offset, end_offset)
    )
    return (
        f"OVER (PARTITION BY cert ORDER BY quarter_no RANGE BETWEEN {start} AND {end})"
    )


def with_quarter_no(panel: DataFrame) -> DataFrame:
    """Add the ``quarter_no`` column required by ``quarter_range_window`` and ``quarter_offset_expr``."""
    return panel.selectExpr("*", f"{quarter_index('callymd')} AS quarter_no")


def quarter_offset_expr(value: str, offset: int) -> str:
    """Return SQL for the same bank's value exactly ``offset`` calendar quarters away; null if it has no report then."""
    return f"max({value}) {quarter_range_window(offset, offset)}"


def with_next_quarter(
    panel: DataFrame, columns: Sequence[str], bank_key: Sequence[str] = BANK_KEY
) -> DataFrame:
    """Add ``has_next`` and, as ``COLUMN_next``, the bank's values in the next calendar quarter.

    A plain ``lead`` would skip missing quarters and hide gaps in a bank's reporting.
    """
    return _with_adjacent_quarter(panel, columns, bank_key, "lead", 1, "next")


def with_previous_quarter(
    panel: DataFrame, columns: Sequence[str], bank_key: Sequence[str] = BANK_KEY
) -> DataFrame:
    """Add ``has_previous`` and, as ``COLUMN_previous``, the bank's values in the previous calendar quarter."""
    return _with_adjacent_quarter(panel, columns, bank_key, "lag", -1, "previous")


def _with_adjacent_quarter(
    panel: DataFrame,
    columns: Sequence[str],
    bank_key: Sequence[str],
    window_fn: str,
    offset: int,
    suffix: str,
) -> DataFrame:
    window = bank_history_window(bank_key)
    is_adjacent = (
        f"{window_fn}(callymd) {window} <=> {shift_quarters('callymd', offset)}"
    )
    shifted = panel.selectExpr(
        "*",
        f"{is_adjacent} AS has_{suffix}",
        *(f"{window_fn}({name}) {window} AS {name}_{suffix}" for name in columns),
    )
    masked_exprs = (
        f"IF(has_{suffix}, {name}_{suffix}, NULL) AS {name}_{suffix}"
        for name in columns
    )
    return shifted.selectExpr(*panel.columns, f"has_{suffix}", *masked_exprs)


def all_dates_subquery(panel: DataFrame) -> Column:
    """Return a scalar subquery for the panel's distinct dates as a sorted array, evaluated once per query."""
    return (
        panel.selectExpr("callymd")
        .distinct()
        .selectExpr("sort_array(collect_list(callymd))")
        .scalar()
    )


def latest_date_subquery(panel: DataFrame) -> Column:
    """Return a scalar subquery for the panel's latest date, evaluated once per query."""
    return panel.selectExpr("max(callymd)").scalar()


def earliest_date_subquery(panel: DataFrame) -> Column:
    """Return a scalar subquery for the panel's earliest date, evaluated once per query."""
    return panel.selectExpr("min(callymd)").scalar()


def with_calendar(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Filter ``df`` to the panel's dates and add each date's position in the panel's calendar.

    Adds ``date_no`` (zero-based), ``previous_date`` and ``next_date`` (the nearest ones, null at either end) and
    ``next_quarter_reported``, which is true if any bank reports in the next calendar quarter.
    """
    dates = (
        panel.selectExpr("callymd")
        .distinct()
        .selectExpr("sort_array(collect_list(callymd)) AS dates")
    )
    calendar = dates.selectExpr(
        "dates", "posexplode(dates) AS (date_no, callymd)"
    ).selectExpr(
        "callymd",
        "date_no",
        "get(dates, date_no - 1) AS previous_date",
        "get(dates, date_no + 1) AS next_date",
        f"get(dates, date_no + 1) <=> {shift_quarters('callymd', 1)} AS next_quarter_reported",
    )
    return join_by_date(df, calendar)


def join_by_date(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Join ``df`` to a table with one row per quarter end, broadcasting that table to avoid a shuffle."""
    return df.join(broadcast(dates), "callymd")


def sum_by_date(df: DataFrame, key: str, amounts: Mapping[str, str]) -> DataFrame:
    """Sum the named amounts per ``callymd`` and ``key``. Dates and amounts must not be null.

    Intended for keys that span years but have too few rows per date to benefit from partial aggregation. A year's
    four quarters are pivoted into columns and shuffled as one row. ``days_early`` distinguishes dates in a quarter.
    """
    quarters = range(1, 5)
    with_date_parts = df.selectExpr(
        key,
        "year(callymd) AS year",
        "quarter(callymd) AS quarter",
        f"datediff({quarter_end('callymd')}, callymd) AS days_early",
        *(f"{amount} AS {name}" for name, amount in amounts.items()),
    )
    sum_exprs = (
        f"sum({name}) FILTER (WHERE quarter = {n}) AS {name}_{n}"
        for name in amounts
        for n in quarters
    )
    pivoted = with_date_parts.groupBy(key, "year", "days_early").agg(*exprs(*sum_exprs))

    def build_stack_args(quarter: int) -> str:
        date_expr = f"date_sub(last_day(make_date(year, {3 * quarter}, 1)), days_early)"
        return ", ".join([date_expr, key, *(f"{name}_{quarter}" for name in amounts)])

    names = ", ".join(amounts)
    unpivoted = pivoted.selectExpr(
        f"stack(4, {', '.join(map(build_stack_args, quarters))}) AS (callymd, {key}, {names})"
    )
    return unpivoted.filter(f"coalesce({names}) IS NOT NULL")


@follows_banks_by_cert
def presence_grid(panel: DataFrame) -> DataFrame:
    """Return every combination of observed date and bank, with ``present`` true where the bank reported.

    Missing dates are generated per bank, so the grid is never joined or shuffled. The number of tasks is fixed
    because Spark would size them by their input, which is far smaller than the grid.
    """
    by_bank = panel.repartition(get_parallelism(panel.sparkSession), "cert").groupBy(
        "cert"
    )
    bank_dates = by_bank.agg(*exprs("collect_list(callymd) AS reported")).withColumn(
        "dates", all_dates_subquery(panel)
    )
    grid = bank_dates.selectExpr(
        "cert",
        "size(reported) AS reports",
        "posexplode_outer(array_union(reported, dates)) AS (place, callymd)",
    )
    return grid.selectExpr("callymd", "cert", "place < reports AS present")
