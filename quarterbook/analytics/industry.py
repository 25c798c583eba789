"""Quarterly aggregates at the industry, holder and size class levels."""

from pyspark.sql import DataFrame

from quarterbook.functions.holders import FILED_HOLDER, TOP_HOLDER
from quarterbook.functions.measures import AMOUNTS, percent, ratio, total, without_nan
from quarterbook.functions.periods import shift_quarters
from quarterbook.functions.sql import exprs
from quarterbook.operators.ranking import exact_medians
from quarterbook.operators.timeline import (
    all_dates_subquery,
    follows_banks_by_cert,
    quarter_offset_expr,
    with_quarter_no,
)

# The thresholds are exclusive upper bounds on assets, in thousands.
SIZE_CLASS = """CASE
    WHEN asset < 100000 THEN 'small' WHEN asset < 1000000 THEN 'medium' WHEN asset IS NOT NULL THEN 'large'
    ELSE 'unknown'
END"""

_AMOUNT_SUMS = [f"{total(amount)} AS {amount}_sum" for amount in AMOUNTS]
_LEVERAGE = f"{ratio(total('asset'), total('eq'))} AS leverage"


def industry_summary(panel: DataFrame, holder: str = FILED_HOLDER) -> DataFrame:
    """Compute total amounts, the number of banks (``count``) and holders (``bhc_count``), and ratios, sorted by date.

    Banks without any id count as one holder. Pre-aggregating by holder also yields the distinct holder count, and
    each task shuffles only one row per holder and date, regardless of holder size.
    """
    holders = panel.groupBy("callymd", *exprs(f"{holder} AS holder")).agg(
        *exprs(
            "count(*) AS banks", *(f"sum({amount}) AS {amount}" for amount in AMOUNTS)
        )
    )
    summary = holders.groupBy("callymd").agg(
        *exprs(
            *_AMOUNT_SUMS,
            "sum(banks) AS count",
            "count(*) AS bhc_count",
            _LEVERAGE,
            f"{ratio('sum(banks)', 'count(*)')} AS bk_to_bhc",
        )
    )
    return summary.orderBy("callymd")


def holder_totals(panel: DataFrame) -> DataFrame:
    """Compute the bank count, total amounts, leverage and largest bank (``lead_cert``) per date and top holder."""
    banks = panel.selectExpr("*", f"{TOP_HOLDER} AS top_rssd").filter(
        "top_rssd IS NOT NULL"
    )
    lead_cert = "min(struct(asset IS NULL, ~asset, cert)).cert AS lead_cert"
    return banks.groupBy("callymd", "top_rssd").agg(
        *exprs("count(*) AS bank_count", *_AMOUNT_SUMS, _LEVERAGE, lead_cert)
    )


def size_class_summary(panel: DataFrame) -> DataFrame:
    """Compute the bank count, totals, leverage and exact median capital ratio per date and size class, plus ``all``."""
    group_keys = ["callymd", "size_class"]
    classified = panel.selectExpr(
        "*", f"explode(array({SIZE_CLASS}, 'all')) AS size_class"
    )
    totals = classified.groupBy(*group_keys).agg(
        *exprs("count(*) AS bank_count", *_AMOUNT_SUMS, _LEVERAGE)
    )
    medians = exact_medians(
        classified, group_keys, without_nan("eqtanr")
    ).withColumnRenamed("median", "median_eqtanr")
    return totals.join(medians, group_keys, "left")


@follows_banks_by_cert
def size_class_transitions(panel: DataFrame) -> DataFrame:
    """Count size class transitions between consecutive year ends. Banks absent at the next year end are ``gone``.

    This shows whether a class shrinks because its banks outgrow it or because they exit.
    """
    year_ends = panel.filter("month(callymd) = 12")
    classified = with_quarter_no(year_ends).selectExpr(
        "*", f"{SIZE_CLASS} AS from_class"
    )
    transitions = classified.selectExpr(
        "*", f"coalesce({quarter_offset_expr('from_class', 4)}, 'gone') AS to_class"
    )
    counts = transitions.groupBy("callymd", "from_class", "to_class").agg(
        *exprs("count(*) AS bank_count")
    )
    next_year_reported = f"array_contains(dates, {shift_quarters('callymd', 4)})"
    observed = counts.withColumn("dates", all_dates_subquery(year_ends)).filter(
        next_year_reported
    )
    share = percent(
        "bank_count", "sum(bank_count) OVER (PARTITION BY callymd, from_class)"
    )
    return observed.selectExpr(
        "year(callymd) AS report_year",
        "* EXCEPT (callymd, dates)",
        f"{share} AS share_pct",
    )
