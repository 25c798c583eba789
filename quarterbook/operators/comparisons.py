"""Compare exported data with what the export drops: duplicate variables and reissued deliveries of a quarter."""

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.cells import same_value
from quarterbook.functions.sql import exprs
from quarterbook.operators.deliveries import (
    CheckedDeliveries,
    find_delivery_faults,
    get_first_deliveries,
    filter_by_deliveries,
    outer_join_members,
)
from quarterbook.operators.keys import anti_join
from quarterbook.operators.variables import HEADER_VARIABLES
from quarterbook.scratch import materialize
from quarterbook.sources.archives import (
    DELIVERY_KEY,
    FEED_QUARTER_KEY,
    MEMBER_KEY,
    MemberSource,
    get_data_rows,
)


def find_duplicate_variable_conflicts(source: MemberSource) -> DataFrame:
    """Find non-empty values of duplicate variables that differ from the first occurrence, in exported deliveries.

    Headers are read first so that only the keys and the few duplicated variables are extracted from the rows.
    """
    members = filter_by_deliveries(
        source.members(), get_first_deliveries(source.members())
    ).selectExpr(*MEMBER_KEY, *FEED_QUARTER_KEY)
    variables_df = source.headers(members).selectExpr(
        *members.columns, f"explode_outer({HEADER_VARIABLES}) AS var_name"
    )
    variable_window = "OVER (PARTITION BY archive_path, quarter_end, var_name)"
    flagged_df = variables_df.selectExpr(
        "*",
        f"count(var_name) {variable_window} > 1 AS shared",
        f"ordinal = min(ordinal) {variable_window} AS kept",
    )
    read_plan_df = materialize(
        flagged_df.groupBy(*members.columns).agg(
            *exprs(
                "collect_list(IF(shared, var_name, NULL)) AS wanted",
                "collect_list(IF(shared AND kept, var_name, NULL)) AS kept_names",
            )
        )
    )
    records = materialize(source.records(read_plan_df))
    valid_df = anti_join(
        get_data_rows(records), find_delivery_faults(records), DELIVERY_KEY
    )
    cells_df = valid_df.selectExpr(
        "feed_id", *KEY, "ordinal", "kept_names", "explode(cells) AS (var_name, cell)"
    )
    is_first_occurrence = "array_contains(kept_names, var_name)"
    join_key = ["feed_id", *KEY, "var_name"]
    first_values_df = cells_df.filter(is_first_occurrence).selectExpr(
        *join_key, "cell AS kept_value"
    )
    duplicates_df = cells_df.filter(f"NOT {is_first_occurrence}").selectExpr(
        *join_key, "ordinal", "cell AS dropped_value"
    )
    conflicts_df = duplicates_df.join(first_values_df, join_key, "left").filter(
        f"NOT {same_value('kept_value', 'dropped_value')}"
    )
    return conflicts_df.selectExpr(*join_key, "ordinal", "kept_value", "dropped_value")


def find_reissue_differences(source: MemberSource) -> DataFrame:
    """Find values that differ between each valid delivery and the quarter's valid delivery with the lowest path.

    Quarters with a single delivery are not unpacked. Reports are joined before their cells are exploded, and only
    differing cells are returned.
    """
    reissued_df = (
        get_first_deliveries(source.members())
        .filter("delivery_count > 1")
        .selectExpr(*FEED_QUARTER_KEY)
    )
    valid_deliveries = CheckedDeliveries.read(
        source, source.members().join(reissued_df, FEED_QUARTER_KEY, "left_semi")
    ).sound()
    paths_df = valid_deliveries.outcomes().selectExpr(*FEED_QUARTER_KEY, "archive_path")
    base_paths_df = paths_df.groupBy(*FEED_QUARTER_KEY).agg(
        *exprs("min(archive_path) AS base_path")
    )
    pairs_df = paths_df.join(base_paths_df, FEED_QUARTER_KEY).filter(
        "archive_path != base_path"
    )
    reports_df = outer_join_members(
        get_data_rows(materialize(valid_deliveries.kept_records())),
        [*DELIVERY_KEY, *KEY],
    )
    base_df = reports_df.selectExpr(
        "archive_path AS base_path", "quarter_end", *KEY, "cells AS base_cells"
    )
    base_df = base_df.join(pairs_df, ["base_path", "quarter_end"]).selectExpr(
        "archive_path", *KEY, "base_cells"
    )
    other_df = filter_by_deliveries(reports_df, pairs_df).selectExpr(
        "archive_path", *KEY, "cells AS other_cells"
    )
    zipped_cells_expr = """map_zip_with(coalesce(base_cells, map()), coalesce(other_cells, map()),
        (name, base, other) -> named_struct('var_name', name, 'base_value', base, 'other_value', other))"""
    joined_df = base_df.join(other_df, ["archive_path", *KEY], "full")
    values_df = joined_df.selectExpr(
        "archive_path", *KEY, f"inline(map_values({zipped_cells_expr}))"
    )
    return values_df.filter(f"NOT {same_value('base_value', 'other_value')}")
