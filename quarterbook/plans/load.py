"""Load selected variables and quarters directly from the archives, without running an export.

Quarters are pruned using archive listings and members using their headers. Only the requested cells are then read.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY, KEY_NAMES, Conventions
from quarterbook.errors import RequestError
from quarterbook.functions.cells import cast_cell, number
from quarterbook.functions.periods import parse_period, quarter_end, quarter_range
from quarterbook.functions.sql import literal, one_of, quoted, text_array
from quarterbook.operators import requests as asking
from quarterbook.operators.keys import semi_join, get_rejected_rows
from quarterbook.operators.skew import join_lookup
from quarterbook.operators.variables import infer_variable_types
from quarterbook.operators.wide import infer_cell_kinds, encode_column_name
from quarterbook.scratch import materialize
from quarterbook.sources.archives import (
    FEED_QUARTER_KEY,
    MEMBER_KEY,
    Archives,
    MemberSource,
    get_data_rows,
    get_header_rows,
)
from quarterbook.sources.store import Store

# Variable names, or a mapping from each name to its target type: bigint, double or string.
Variables = Sequence[str] | dict[str, str]
Period = str | date

VARIABLE_TYPES_TABLE = "variable_types"


@dataclass(frozen=True)
class LoadResult:
    """The result of a single load request.

    Attributes:
        reports: One row per feed, quarter and key that appears exactly once in every contributing member. The set
            of rows therefore depends on the requested variables.
        set_aside: Rows of contributing members rejected for an invalid or duplicate key, with the ``reason``.
        quarters_without_members: Requested quarters that have no contributing members.
    """

    reports: DataFrame
    set_aside: DataFrame
    quarters_without_members: list[date]

    def save_findings(self, store: Store) -> None:
        """Save rejected rows to ``set_aside_rows`` and missing quarters to the ``quarters_without_members`` mark."""
        with store.transaction():
            store.replace("set_aside_rows", self.set_aside)
            store.marks["quarters_without_members"] = [
                end.isoformat() for end in self.quarters_without_members
            ]


def load_folder(
    spark: SparkSession,
    archive_dir: str,
    variables: Variables,
    start: Period,
    end: Period | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> LoadResult:
    """Load the archives under ``archive_dir`` with ``load_quarter``, or with ``load_range`` if ``end`` is given."""
    archives = Archives.in_folder(spark, archive_dir, conventions)
    return (
        load_quarter(archives, start, variables)
        if end is None
        else load_range(archives, start, end, variables)
    )


def load_quarter(
    source: MemberSource, period: Period, variables: Variables
) -> LoadResult:
    """Load the quarter containing ``period``, such as ``1986Q4``, ``1986-12`` or ``1986-12-31``.

    Raises ``RequestError`` in the same cases as ``load_range``, or if the quarter has no contributing members.
    """
    result = _load(source, _resolve_quarters(source.spark, period, None), variables)
    if result.quarters_without_members:
        raise RequestError(
            f"no usable member of {period} has any of {', '.join(variables)}"
        )
    return replace(result, reports=result.reports.drop("quarter_end"))


def load_range(
    source: MemberSource, start: Period, end: Period, variables: Variables
) -> LoadResult:
    """Load and union the quarters ending between the first day of ``start`` and the last day of ``end``.

    Names are case-insensitive. Unspecified types are inferred as the narrowest that fit, and a variable is null in
    quarters that lack it. Raises ``RequestError`` for an unparseable period or a variable not found in any member.
    """
    return _load(source, _resolve_quarters(source.spark, start, end), variables)


def save_variable_types(source: MemberSource, store: Store) -> DataFrame:
    """Infer each variable's type across all members, then save and return the result."""
    return store.replace(VARIABLE_TYPES_TABLE, infer_variable_types(source.records()))


def read_variable_types(store: Store, names: Sequence[str]) -> dict[str, str]:
    """Read the saved types of the given variables. Pass them to loads for a consistent schema across quarters."""
    names = [name.upper() for name in names]
    saved = (
        store.read(VARIABLE_TYPES_TABLE)
        .filter(one_of("var_name", names))
        .selectExpr("var_name", "inferred_type")
    )
    types = dict(saved.collect())
    return {name: types.get(name) or "string" for name in names}


def _resolve_quarters(
    spark: SparkSession, start: Period, end: Period | None
) -> list[date]:
    def period_bounds_expr(period: Period) -> str:
        return f"({parse_period(literal(period.isoformat()[:10] if isinstance(period, date) else period))})"

    last_day = (
        quarter_end("first_day")
        if end is None
        else f"{period_bounds_expr(end)}.last_day"
    )
    bounds = spark.sql(
        f"SELECT {period_bounds_expr(start)}.first_day AS first_day"
    ).selectExpr("*", f"{last_day} AS last_day")
    resolved = bounds.selectExpr(
        "*", f"{quarter_range('first_day', 'last_day')} AS quarters"
    ).first()
    for period, day in ((start, resolved.first_day), (end, resolved.last_day)):
        if day is None:
            raise RequestError(
                f"{period!r} is no period; write it like 2020Q1, 2020-03, 202003 or 2020-03-31"
            )
    return resolved.quarters


def _load(
    source: MemberSource, quarters: list[date], variables: Variables
) -> LoadResult:
    requested_types = (
        variables if isinstance(variables, dict) else dict.fromkeys(variables)
    )
    merged_types = (
        dict.fromkeys(source.conventions.required_variables) | requested_types
    )
    types = {
        name.upper(): dtype
        for name, dtype in merged_types.items()
        if name.upper() not in KEY_NAMES
    }
    if not types:
        raise RequestError("no variable was asked for")
    matching_members = source.offering(
        types, f"closes_quarter AND {one_of('quarter_end', quarters)}"
    ).extract()
    member_order_expr = f"struct({', '.join(MEMBER_KEY)}) AS member_no"
    records = materialize(matching_members.records(variables=list(types))).selectExpr(
        "*", member_order_expr
    )
    requested_names_expr = f"array_intersect(names, {text_array(types)}) AS wanted"
    member_index = asking.get_members_by_variable(
        get_header_rows(records).selectExpr("*", requested_names_expr)
    )
    found_names, found_quarters = member_index.selectExpr(
        "collect_set(var_name)", "collect_set(quarter_end)"
    ).first()
    _require_known_variables(source, set(types) - set(found_names))

    if None in types.values():
        inferred_types = infer_cell_kinds(records, source.conventions.text_variables)[
            ""
        ].storage_types()
        types = {
            name: dtype or inferred_types.get(name, "string")
            for name, dtype in types.items()
        }
    columns = (
        f"{cast_cell(f'cells[{literal(name)}]', types[name])} AS {quoted(encode_column_name(name))}"
        for name in types
    )
    results = asking.fetch_cells(
        asking.build_read_plans(member_index),
        asking.group_cells_by_key(get_data_rows(records)),
    )
    return LoadResult(
        reports=results.selectExpr(*FEED_QUARTER_KEY, *KEY, *columns),
        set_aside=_get_rejected_rows(records),
        quarters_without_members=sorted(set(quarters) - set(found_quarters)),
    )


def _require_known_variables(source: MemberSource, names: set[str]) -> None:
    """Raise ``RequestError`` for likely typos: variables missing from all quarters, not just the requested ones."""
    if not names:
        return
    headers = source.offering(names, with_keys=False).headers()
    known_names = headers.selectExpr("explode(names) AS name").filter(
        one_of("name", names)
    )
    unknown_names = names - set(known_names.selectExpr("collect_set(name)").first()[0])
    if unknown_names:
        raise RequestError(
            f"no member has the variable {', '.join(sorted(unknown_names))}"
        )


def _get_rejected_rows(records: DataFrame) -> DataFrame:
    rejected = get_rejected_rows(get_data_rows(records), asking.MEMBER_ROW_KEY)
    return rejected.selectExpr(
        *FEED_QUARTER_KEY,
        *MEMBER_KEY,
        "row_no",
        "date_text",
        "cert_text",
        "reason",
        "cells",
    )


@dataclass(frozen=True)
class BatchLoadResult:
    """The results of a batch of load requests.

    Attributes:
        cells: One row per request, quarter, retained key and variable, with ``text_value`` and ``number_value``.
        unserved: Requests that returned no rows, with the ``reason``.
    """

    cells: DataFrame
    unserved: DataFrame


class LoadRequests:
    """A batch of independent load requests. An invalid request does not affect the others or fail the batch.

    ``requests`` has the columns ``request_id``, ``feed_id``, ``start_text``, ``end_text`` and ``var_names``.
    Each member's header and rows are read once, regardless of how many requests need them.
    """

    def __init__(self, source: MemberSource, requests: DataFrame):
        self._source = source
        self._parsed = materialize(asking.parse_requests(requests))
        self._asked = asking.explode_requested_variables(self._parsed)
        members = semi_join(
            source.members().filter("closes_quarter"), self._asked, FEED_QUARTER_KEY
        )
        available = asking.get_available_variables(
            source.headers(members.selectExpr(*MEMBER_KEY, *FEED_QUARTER_KEY))
        )
        self._needed = materialize(
            semi_join(available, self._asked, asking.FEED_VARIABLE_KEY)
        )

    def columns(self) -> DataFrame:
        """Return one row per request and contributing member, with the variables to read from that member."""
        return asking.resolve_columns(self._asked, self._needed)

    def unmatched_names(self) -> DataFrame:
        """Return the requested variable names that match no member."""
        return asking.unmatched_names(self._parsed, self._asked, self._needed)

    def serve(self) -> BatchLoadResult:
        """Read the contributing members and return the results of all requests."""
        members = materialize(asking.get_members_to_read(self._needed))
        cells_by_key = materialize(
            asking.group_cells_by_key(get_data_rows(self._source.records(members)))
        )
        matched = join_lookup(
            self._asked,
            asking.get_members_by_variable(members),
            asking.FEED_VARIABLE_KEY,
            "inner",
        )
        read_plans = materialize(asking.build_read_plans(matched, ["request_id"]))
        results = asking.fetch_cells(read_plans, cells_by_key)
        cells = results.selectExpr(
            "request_id",
            "quarter_end",
            *KEY,
            "explode_outer(cells) AS (var_name, text_value)",
        )
        unserved = self._unserved(
            asking.flag_answered_requests(read_plans, cells_by_key)
        )
        return BatchLoadResult(
            cells.selectExpr("*", f"{number('text_value')} AS number_value"), unserved
        )

    def _unserved(self, request_status: DataFrame) -> DataFrame:
        unserved = self._parsed.join(request_status, "request_id", "left").filter(
            "answered IS NOT TRUE"
        )
        return unserved.selectExpr(
            "request_id",
            "feed_id",
            f"""CASE
                WHEN first_day IS NULL OR last_day IS NULL THEN 'unreadable_period'
                WHEN {quarter_end("first_day")} > last_day THEN 'no_quarter'
                WHEN size(variables) = 0 THEN 'no_variable'
                WHEN answered IS NULL THEN 'no_contributing_member'
                ELSE 'no_common_key'
            END AS reason""",
        )
