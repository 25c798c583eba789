"""Event study of bank performance in the quarters before and after a takeover."""

from pyspark.sql import DataFrame

from quarterbook.analytics.ownership import with_top_holder
from quarterbook.functions.measures import without_nan
from quarterbook.functions.sql import exprs
from quarterbook.operators.timeline import (
    follows_banks_by_cert,
    quarter_range_window,
    quarter_offset_expr,
    with_quarter_no,
)

_MEASURES = ("deposit_growth", "eqtanr")


@follows_banks_by_cert
def takeover_event_study(panel: DataFrame, reach: int = 4) -> DataFrame:
    """Compute the report count, mean deposit growth and mean capital ratio per ``event_quarter``.

    The event window spans ``reach`` quarters on each side of quarter 0, a bank's first under a new known top holder.
    Growth is 100 times the log difference. Each mean has an ``_excess`` column, relative to all banks on the same
    dates, which controls for time effects. A report within two event windows counts toward both.
    """
    owners = with_quarter_no(
        with_top_holder(panel, "depdom", f"{without_nan('eqtanr')} AS eqtanr")
    )
    changes = owners.selectExpr(
        "*",
        f"100 * (ln(depdom) - ln({quarter_offset_expr('depdom', -1)})) AS deposit_growth",
        f"IF(top_rssd != {quarter_offset_expr('top_rssd', -1)}, quarter_no, NULL) AS takeover",
    )
    windowed = changes.selectExpr(
        "*",
        f"collect_list(takeover) {quarter_range_window(-reach, reach)} AS takeovers",
    )
    # Emit one extra row per report with a null event quarter. These rows provide the all-bank baseline means.
    exploded = windowed.selectExpr(
        "*", "explode(array_append(takeovers, NULL)) AS event"
    )
    partial_aggs = (
        f"{func}({name}) AS {name}_{func}"
        for name in _MEASURES
        for func in ("sum", "count")
    )
    by_date = exploded.groupBy("callymd", *exprs("quarter_no - event AS event_quarter"))
    subtotals = by_date.agg(*exprs("count(*) AS reports", *partial_aggs))
    baseline_means = (
        f"max(IF(event_quarter IS NULL, {name}_sum / {name}_count, NULL)) OVER (PARTITION BY callymd) AS {name}_usual"
        for name in _MEASURES
    )
    events = (
        subtotals.selectExpr("*", *baseline_means)
        .filter("event_quarter IS NOT NULL")
        .groupBy("event_quarter")
    )
    means = (f"sum({name}_sum) / sum({name}_count) AS {name}" for name in _MEASURES)
    excess_means = (
        f"sum({m}_sum - {m}_count * {m}_usual) / sum({m}_count) AS {m}_excess"
        for m in _MEASURES
    )
    return events.agg(*exprs("sum(reports) AS reports", *means, *excess_means)).orderBy(
        "event_quarter"
    )
