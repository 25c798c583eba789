"""Tests that approximate aggregates stay within their documented error bounds."""

from datetime import date

import numpy as np

from quarterbook.analytics import distributions, queries
from quarterbook.sources.tables import read_table
from tests.support.compare import run_sql, collect_tuples

EXACT_COUNTS_SQL = (
    "count(*), count(DISTINCT cert), count(DISTINCT [coalesce(rssdhcr, rssdid)])"
)


def assert_close_counts(estimated: tuple, exact: tuple) -> None:
    assert estimated[0] == exact[0]
    for estimate, exact_count in zip(estimated[1:], exact[1:], strict=True):
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    labels = {
        "quarter": "callymd::VARCHAR",
        "year": "year(callymd)::VARCHAR",
        "all": "'all'",
    }
    sql = " UNION ALL ".join(
        f"SELECT '{grain}', {label}, {EXACT_COUNTS_SQL} FROM call_reports GROUP BY 2"
        for grain, label in labels.items()
    )
    estimated_rows = sorted(
        collect_tuples(queries.approx_distinct_counts(spark, data_dir))
    )
    for estimated, exact in zip(
        estimated_rows, sorted(collect_tuples(run_sql(data_dir, sql))), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert_close_counts(estimated[2:], exact[2:])


def test_saved_sketches_estimate_distinct_counts_for_date_range(
    spark, sample_dir, store
):
    sketches_df = store.replace(
        "sketches",
        distributions.quarter_sketches(read_table(spark, sample_dir, "call_reports")),
    )
    estimated_df = distributions.distinct_counts_between(
        sketches_df, date(1995, 5, 1), date(2003, 9, 30)
    )
    date_filter = "callymd BETWEEN '1995-05-01' AND '2003-09-30'"
    exact = run_sql(
        sample_dir, f"SELECT {EXACT_COUNTS_SQL} FROM call_reports WHERE {date_filter}"
    )
    assert_close_counts(*collect_tuples(estimated_df), *collect_tuples(exact))


def test_approx_size_quantiles_are_within_rank_error(spark, data_dir):
    unpivot_sql = "UNPIVOT (SELECT callymd, asset, depdom, eq FROM call_reports) ON asset, depdom, eq"
    sql = f"SELECT callymd, name, list(value) FROM ({unpivot_sql}) GROUP BY ALL"
    values = {
        (day, name): np.array(amounts)
        for day, name, amounts in collect_tuples(run_sql(data_dir, sql))
    }
    rows = sorted(collect_tuples(queries.approx_size_quantiles(spark, data_dir)))
    assert [row[:3] for row in rows] == [
        (*key, pct) for key in sorted(values) for pct in distributions.PERCENTILES
    ]
    for day, name, pct, count, estimate in rows:
        group_values = values[day, name]
        assert count == len(group_values) and estimate in group_values
        assert (group_values < estimate).sum() <= (pct / 100 + 0.01) * count + 1
        assert (group_values <= estimate).sum() >= (pct / 100 - 0.01) * count - 1
    assert all(
        low[4] <= high[4] for low, high in zip(rows, rows[1:]) if low[:2] == high[:2]
    )
