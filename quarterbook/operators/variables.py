"""Profile variables across members: values, types, completeness and schema drift.

Thousands of variables are handled as rows, not columns. Plans stay small, and cells are aggregated before any shuffle.
"""

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY, KEY_NAMES
from quarterbook.functions.cells import CELL_TYPES, number, type_rank
from quarterbook.functions.sql import exprs, text_array
from quarterbook.sources.archives import MEMBER_KEY

# The distinct non-key columns in a member's header ``names``.
HEADER_VARIABLES = f"array_except(names, {text_array(KEY_NAMES)})"


def explode_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its ``text_value`` and, if numeric, its ``number_value``."""
    cells = df.selectExpr(
        *MEMBER_KEY, "row_no", *KEY, "explode(cells) AS (var_name, text_value)"
    )
    return cells.selectExpr(
        *MEMBER_KEY,
        "row_no",
        "var_name",
        *KEY,
        "text_value",
        f"{number('text_value')} AS number_value",
    )


def explode_variable_occurrences(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-empty ``cell`` of a ``var_name``, plus one per header containing the variable.

    The header rows carry the member's ``row_count``.
    """
    return records.selectExpr(
        *columns, "row_count", "explode(cells) AS (var_name, cell)"
    )


def infer_variable_types(records: DataFrame) -> DataFrame:
    """Return one row per variable, with the narrowest type that fits all its cells and its completeness counts.

    ``narrower_members`` counts the members for which a narrower type would be inferred in isolation.
    """
    member_stats = (
        explode_variable_occurrences(records, *MEMBER_KEY, "quarter_end")
        .groupBy(*MEMBER_KEY, "quarter_end", "var_name")
        .agg(
            *exprs(
                f"max({type_rank('cell')}) AS rank",
                "count(cell) AS filled",
                "max(row_count) AS row_count",
            )
        )
    )
    return member_stats.groupBy("var_name").agg(
        *exprs(
            f"get({text_array(CELL_TYPES)}, max(rank)) AS inferred_type",
            "count(*) AS member_count",
            "sum(filled) AS filled_cells",
            "sum(row_count - filled) AS missing_cells",
            "CASE max(rank) WHEN 2 THEN count_if(rank < 2) WHEN 1 THEN count_if(rank < 1) ELSE 0 END"
            " AS narrower_members",
            "min(quarter_end) AS first_quarter",
            "max(quarter_end) AS last_quarter",
        )
    )


def profile_variables(records: DataFrame) -> DataFrame:
    """Compute missing, text and zero cell counts and the numeric min, max and mean per quarter and variable."""
    cells = explode_variable_occurrences(records, "quarter_end").selectExpr(
        "*", f"{number('cell')} AS value"
    )
    return cells.groupBy("quarter_end", "var_name").agg(
        *exprs(
            "sum(row_count) AS cell_count",
            "sum(row_count) - count(cell) AS missing_cells",
            "count(cell) - count(value) AS text_cells",
            "count_if(value = 0) AS zero_cells",
            "min(value) AS min_value",
            "max(value) AS max_value",
            "avg(value) AS mean_value",
        )
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Return the variables ``added`` or ``dropped`` between consecutive schemas of each feed's sections.

    A window partition has one row per quarter, each with one entry per variable, regardless of the feed's size.
    """
    by_section = headers.filter("section_name IS NOT NULL").groupBy(
        "feed_id", "section_name", "quarter_end"
    )
    schemas = by_section.agg(
        *exprs(f"array_distinct(flatten(collect_set({HEADER_VARIABLES}))) AS layout")
    )
    window = "OVER (PARTITION BY feed_id, section_name ORDER BY quarter_end)"
    with_previous = schemas.selectExpr(
        "*",
        f"lag(layout) {window} AS earlier",
        f"lag(quarter_end) {window} AS previous_quarter",
    )
    changes = with_previous.filter("previous_quarter IS NOT NULL").selectExpr(
        "*",
        """inline(concat(
            transform(array_except(layout, earlier), name -> named_struct('var_name', name, 'drift', 'added')),
            transform(array_except(earlier, layout), name -> named_struct('var_name', name, 'drift', 'dropped'))))""",
    )
    return changes.selectExpr(
        "feed_id",
        "section_name",
        "quarter_end",
        "var_name",
        "previous_quarter",
        "drift",
    )
