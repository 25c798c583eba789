"""Parse requests for variables over a range of quarters, and resolve them to archive members and cells.

A member *contributes* to a request if it is in the directory of the quarter's last month and its header has both
key columns and a requested variable. A key is kept if it occurs exactly once in every contributing member, and a
variable is read from the first contributing member that has it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.conventions import DEFAULT_CONVENTIONS, KEY, KEY_NAMES
from quarterbook.functions.paths import directory_name
from quarterbook.functions.periods import (
    CENTURY_PIVOT,
    parse_period,
    quarter_end,
    quarter_range,
)
from quarterbook.functions.sql import exprs, text_array, upper_case
from quarterbook.operators.checks import HAS_MISSING_KEY_COLUMNS
from quarterbook.operators.keys import semi_join, rows_with_unique_key
from quarterbook.operators.skew import join_in_tiles, join_lookup
from quarterbook.operators.variables import HEADER_VARIABLES
from quarterbook.sources.archives import FEED_QUARTER_KEY, MEMBER_KEY

FEED_VARIABLE_KEY = [*FEED_QUARTER_KEY, "var_name"]
MEMBER_ROW_KEY = [*FEED_QUARTER_KEY, "member_no", *KEY]

_IN_EVERY_CONTRIBUTOR = "size(array_except(contributors, {})) = 0"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into its ``first_day`` and ``last_day`` (null if unparseable) and its ``variables``.

    Without an ``end_text``, a request covers the quarter containing its start. Variable names are uppercased
    and deduplicated; nulls and key column names are dropped.
    """
    periods = requests.selectExpr(
        "*",
        f"{parse_period('start_text')} AS _start",
        f"{parse_period('end_text')} AS _end",
    )
    normalized_names = f"transform(array_compact(coalesce(var_names, array())), name -> {upper_case('name')})"
    return periods.selectExpr(
        "request_id",
        "feed_id",
        "_start.first_day AS first_day",
        f"IF(end_text IS NULL, {quarter_end('_start.first_day')}, _end.last_day) AS last_day",
        f"array_except({normalized_names}, {text_array(KEY_NAMES)}) AS variables",
    )


def request_quarters(
    parsed: DataFrame, prefix: str = DEFAULT_CONVENTIONS.prefix
) -> DataFrame:
    """Return one row per request and quarter, with ``status`` set to ``ok``.

    A request with no quarters gets a single row with status ``unreadable`` or ``empty``.
    """
    quarters = parsed.selectExpr(
        "*", f"explode_outer({quarter_range('first_day', 'last_day')}) AS quarter_end"
    )
    return quarters.selectExpr(
        "request_id",
        "quarter_end",
        f"{directory_name('quarter_end', prefix)} AS dir_name",
        """CASE WHEN quarter_end IS NOT NULL THEN 'ok'
            WHEN first_day IS NULL OR last_day IS NULL THEN 'unreadable' ELSE 'empty' END AS status""",
    )


def explode_requested_variables(parsed: DataFrame) -> DataFrame:
    """Return one row per request, quarter and variable, limited to the 100 years that directory names can encode."""
    start_date = f"greatest(first_day, DATE'{1900 + CENTURY_PIVOT}-01-01')"
    end_date = f"least(last_day, DATE'{1999 + CENTURY_PIVOT}-12-31')"
    quarters = (
        f"IF(first_day <= last_day, {quarter_range(start_date, end_date)}, array())"
    )
    by_quarter = parsed.selectExpr(
        "request_id", "feed_id", "variables", f"explode({quarters}) AS quarter_end"
    )
    return by_quarter.selectExpr(
        "request_id", *FEED_QUARTER_KEY, "explode_outer(variables) AS var_name"
    ).filter("var_name IS NOT NULL")


def get_available_variables(headers: DataFrame) -> DataFrame:
    """Return one row per variable of each member that has both key columns."""
    valid_headers = headers.filter(f"NOT {HAS_MISSING_KEY_COLUMNS}")
    return valid_headers.selectExpr(
        *MEMBER_KEY, *FEED_QUARTER_KEY, f"explode({HEADER_VARIABLES}) AS var_name"
    )


def resolve_columns(requested: DataFrame, available: DataFrame) -> DataFrame:
    """Return one row per request and contributing member, with the ``var_list`` to read from it."""
    matched = requested.join(available, FEED_VARIABLE_KEY).groupBy(
        "request_id", *MEMBER_KEY, "quarter_end"
    )
    return matched.agg(
        *exprs("array_join(sort_array(collect_list(var_name)), ',') AS var_list")
    )


def unmatched_names(
    parsed: DataFrame, requested: DataFrame, available: DataFrame
) -> DataFrame:
    """The names that a request asks for and no usable member of its quarters has."""
    names = parsed.selectExpr("request_id", "feed_id", "explode(variables) AS var_name")
    matched = semi_join(requested, available, FEED_VARIABLE_KEY).selectExpr(
        "request_id", "var_name"
    )
    return names.join(matched, ["request_id", "var_name"], "left_anti").selectExpr(
        "request_id", "feed_id", "var_name"
    )


def get_members_to_read(required: DataFrame) -> DataFrame:
    """Group the required rows of ``get_available_variables`` by member, collecting its ``wanted`` variables.

    ``member_no`` is a member's position within its feed and quarter, ordered by archive and then by ZIP order.
    """
    members = required.groupBy(*MEMBER_KEY, *FEED_QUARTER_KEY).agg(
        *exprs("collect_list(var_name) AS wanted")
    )
    return members.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY feed_id, quarter_end ORDER BY archive_path, ordinal) AS member_no",
    )


def get_members_by_variable(members: DataFrame) -> DataFrame:
    """Collect the numbers of the members containing each wanted variable (``holders``), per feed and quarter."""
    variables = members.selectExpr(
        *FEED_QUARTER_KEY, "member_no", "explode(wanted) AS var_name"
    )
    return variables.groupBy(*FEED_VARIABLE_KEY).agg(
        *exprs("collect_list(member_no) AS holders")
    )


def build_read_plans(
    members_by_variable: DataFrame, request_key: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the requested rows of ``get_members_by_variable`` into one plan per ``request_key``, feed and quarter.

    A plan lists the ``contributors`` and maps each variable to its source member (``suppliers``).
    """
    return members_by_variable.groupBy(*request_key, *FEED_QUARTER_KEY).agg(
        *exprs(
            "array_distinct(flatten(collect_list(holders))) AS contributors",
            "map_from_entries(collect_list(struct(var_name, array_min(holders)))) AS suppliers",
        )
    )


def group_cells_by_key(df: DataFrame) -> DataFrame:
    """Group by feed, quarter and key, mapping each member that has the key exactly once to its cells (``held``)."""
    unique_rows = rows_with_unique_key(
        df.selectExpr(*MEMBER_ROW_KEY, "cells"), MEMBER_ROW_KEY
    )
    by_bank = unique_rows.groupBy(*FEED_QUARTER_KEY, *KEY)
    return by_bank.agg(
        *exprs("map_from_entries(collect_list(struct(member_no, cells))) AS held")
    )


def fetch_cells(plans: DataFrame, bank_cells: DataFrame) -> DataFrame:
    """Return one row per plan and retained key, with ``cells`` mapping each requested variable to its text or null.

    There is one plan per feed and quarter, or any number if plans have a ``request_id``. In that case a bank's rows
    are grouped once regardless of the number of requests; the results fan out from there and are never shuffled.
    """
    if "request_id" in plans.columns:
        joined = join_in_tiles(
            bank_cells, plans, FEED_QUARTER_KEY, ", ".join(KEY), "request_id"
        )
    else:
        joined = join_lookup(bank_cells, plans, FEED_QUARTER_KEY, "inner")
    matched = joined.filter(_IN_EVERY_CONTRIBUTOR.format("map_keys(held)"))
    return matched.selectExpr(
        "* EXCEPT (held, contributors, suppliers)",
        "transform_values(suppliers, (name, member) -> held[member][name]) AS cells",
    )


def flag_answered_requests(plans: DataFrame, bank_cells: DataFrame) -> DataFrame:
    """Flag whether each request with a plan is ``answered`` by at least one key.

    Only the few distinct sets of members that contain a key need to be checked.
    """
    member_sets = bank_cells.selectExpr(
        *FEED_QUARTER_KEY, "sort_array(map_keys(held)) AS holding"
    ).distinct()
    answered_expr = f"bool_or(holding IS NOT NULL AND {_IN_EVERY_CONTRIBUTOR.format('holding')}) AS answered"
    return (
        plans.join(member_sets, FEED_QUARTER_KEY, "left")
        .groupBy("request_id")
        .agg(*exprs(answered_expr))
    )
