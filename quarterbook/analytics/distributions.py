"""Per-quarter distribution statistics: exact percentiles, approximate quantiles and mergeable distinct counts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.holders import FILED_HOLDER
from quarterbook.functions.measures import AMOUNTS, percent, without_nan
from quarterbook.functions.sql import exprs, literal
from quarterbook.operators.ranking import with_ranks
from quarterbook.operators.timeline import follows_banks_by_cert

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# HyperLogLog sketches with 2 ** 15 registers have a standard error of about 0.5%.
SKETCH_BITS = 15

_DISTINCT_COUNT_AGGS = (
    "coalesce(sum(row_count), 0) AS row_count",
    "hll_sketch_estimate(hll_union_agg(banks)) AS bank_estimate",
    "hll_sketch_estimate(hll_union_agg(holders)) + IF(bool_or(has_unknown_holder), 1, 0) AS holder_estimate",
)


@follows_banks_by_cert
def peer_percentiles(panel: DataFrame) -> DataFrame:
    """Compute each report's exact percentile rank (percent of peers at or below it) in assets, deposits and capital."""
    measures = ["asset", "depdom", "eqtanr"]
    values = panel.selectExpr(
        *KEY, "asset", "depdom", f"{without_nan('eqtanr')} AS eqtanr"
    )
    percentile_exprs = (
        f"{percent(f'{name}_at_most', f'{name}_peers')} AS {name}_pct"
        for name in measures
    )
    return with_ranks(values, ["callymd"], measures, spread_by="cert").selectExpr(
        *KEY, *percentile_exprs
    )


def approx_size_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return an observed value near each percentile, per date and amount. Only fixed-size sketches are shuffled."""
    fractions = ", ".join(f"{pct / 100}D" for pct in percentiles)
    measure_structs = ", ".join(
        f"""named_struct('measure_name', '{amount}', 'value_count', count({amount}),
            'estimates', percentile_approx({amount}, array({fractions}), {QUANTILE_ACCURACY}))"""
        for amount in AMOUNTS
    )
    quantiles_by_date = panel.groupBy("callymd").agg(
        *exprs(f"array({measure_structs}) AS measures")
    )
    measures = quantiles_by_date.selectExpr("callymd", "inline(measures)")
    estimates = measures.selectExpr("*", "posexplode(estimates) AS (at, estimate)")
    percentile_expr = f"array({', '.join(map(str, percentiles))})[at] AS pct"
    return estimates.selectExpr(
        "callymd", "measure_name", percentile_expr, "value_count", "estimate"
    )


@follows_banks_by_cert
def quarter_sketches(panel: DataFrame) -> DataFrame:
    """Build per-date HyperLogLog sketches of banks and holders, a few kilobytes each and mergeable across dates."""
    return panel.groupBy("callymd").agg(
        *exprs(
            "count(*) AS row_count",
            f"hll_sketch_agg(cert, {SKETCH_BITS}) AS banks",
            f"hll_sketch_agg({FILED_HOLDER}, {SKETCH_BITS}) AS holders",
            f"bool_or({FILED_HOLDER} IS NULL) AS has_unknown_holder",
        )
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into row counts and estimated distinct banks and holders by ``quarter``, ``year`` and ``all``."""
    periods = sketches.selectExpr(
        "*",
        """stack(3, 'quarter', CAST(callymd AS string), 'year', left(CAST(callymd AS string), 4), 'all', 'all')
            AS (grain, period_label)""",
    )
    return periods.groupBy("grain", "period_label").agg(*exprs(*_DISTINCT_COUNT_AGGS))


def distinct_counts_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row with the row count and estimated distinct banks and holders for an inclusive date range."""
    return sketches.filter(
        f"callymd BETWEEN {literal(start)} AND {literal(end)}"
    ).selectExpr(*_DISTINCT_COUNT_AGGS)
