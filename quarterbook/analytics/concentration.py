"""Deposit concentration by holder: market shares, rankings and the Herfindahl-Hirschman index (HHI)."""

from datetime import date

from pyspark.sql import DataFrame

from quarterbook.functions.holders import DIRECT_HOLDER, FILED_HOLDER, TOP_HOLDER
from quarterbook.functions.measures import hhi, percent, total
from quarterbook.functions.sql import exprs, literal
from quarterbook.operators.skew import join_group_aggregates, join_lookup
from quarterbook.operators.timeline import (
    follows_banks_by_cert,
    join_by_date,
    with_next_quarter,
)

# Default start date (exclusive) for concentration metrics.
CONCENTRATION_CUTOFF = date(2011, 7, 21)

HOLDER_RULES = {"raw": FILED_HOLDER, "direct": DIRECT_HOLDER, "top": TOP_HOLDER}


def filter_after_date(panel: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows dated strictly after ``cutoff``."""
    return panel.filter(f"callymd > {literal(cutoff)}")


def _aggregate_firm_deposits(panel: DataFrame, *group_exprs: str) -> DataFrame:
    aggs = exprs(f"{total('depdom')} AS deposits", "count(*) AS bank_count")
    return panel.groupBy("callymd", *exprs(*group_exprs)).agg(*aggs)


def deposit_concentration(panel: DataFrame, holder: str = FILED_HOLDER) -> DataFrame:
    """Compute total deposits (``depdom_t``) and holder ``hhi`` per date. Banks without an id count as one holder."""
    by_date = _aggregate_firm_deposits(panel, f"{holder} AS firm").groupBy("callymd")
    return by_date.agg(*exprs("sum(deposits) AS depdom_t", f"{hhi('deposits')} AS hhi"))


def deposit_hhi(
    panel: DataFrame, cutoff: date = CONCENTRATION_CUTOFF, holder: str = FILED_HOLDER
) -> DataFrame:
    """Compute the nationwide deposit HHI for each date after ``cutoff``, sorted by date."""
    return (
        deposit_concentration(filter_after_date(panel, cutoff), holder)
        .selectExpr("callymd", "hhi")
        .orderBy("callymd")
    )


@follows_banks_by_cert
def bank_market_shares(
    panel: DataFrame, cutoff: date = CONCENTRATION_CUTOFF
) -> DataFrame:
    """Compute each bank's (``mkt_sh``) and its holder's percentage of nationwide deposits per date after ``cutoff``."""
    firm_keys = ["has_id", "firm_id"]
    banks = filter_after_date(panel, cutoff).selectExpr(
        "callymd",
        "cert",
        "depdom",
        f"{FILED_HOLDER} IS NOT NULL AS has_id",
        f"coalesce({FILED_HOLDER}, 0) AS firm_id",
    )
    totals = banks.groupBy("callymd").agg(*exprs(f"{total('depdom')} AS depdom_t"))
    joined = join_group_aggregates(
        banks,
        _aggregate_firm_deposits(banks, *firm_keys),
        ["callymd", *firm_keys],
        "bank_count",
        "cert",
    )
    return join_by_date(joined, totals).selectExpr(
        "callymd",
        "cert",
        "IF(has_id, firm_id, NULL) AS bhc_id",
        "depdom_t",
        f"{percent('depdom', 'depdom_t')} AS mkt_sh",
        f"coalesce({percent('deposits', 'depdom_t')}, 0) AS holder_mkt_sh",
    )


def top_holders(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` top holders by deposits per date, with market shares and the cumulative concentration ratio.

    Spark applies the rank limit within each partition before the shuffle, so no task sorts all holders of a quarter.
    """
    firms = _aggregate_firm_deposits(panel, f"{TOP_HOLDER} AS top_rssd").filter(
        "top_rssd IS NOT NULL"
    )
    rank_expr = "row_number() OVER (PARTITION BY callymd ORDER BY deposits DESC, top_rssd) AS holder_rank"
    top_firms = firms.selectExpr("*", rank_expr).filter(f"holder_rank <= {int(top_n)}")
    totals = panel.groupBy("callymd").agg(*exprs("sum(depdom) AS depdom_t"))
    running_total = "sum(deposits) OVER (PARTITION BY callymd ORDER BY holder_rank)"
    return join_by_date(top_firms, totals).selectExpr(
        "callymd",
        "holder_rank",
        "top_rssd",
        "bank_count",
        "deposits AS depdom_sum",
        f"{percent('deposits', 'depdom_t')} AS share_pct",
        f"{percent(running_total, 'depdom_t')} AS cumulative_pct",
    )


def hhi_by_holder_rule(panel: DataFrame) -> DataFrame:
    """Compute the HHI and firm count per date, at ``bank`` level and under each of ``HOLDER_RULES``."""
    stack_args = ", ".join(
        f"'{name}', {holder}" for name, holder in HOLDER_RULES.items()
    )
    unpivoted = panel.selectExpr(
        "callymd",
        "depdom",
        f"stack({len(HOLDER_RULES)}, {stack_args}) AS (holder_rule, firm)",
    )
    firms = _aggregate_firm_deposits(unpivoted, "holder_rule", "firm").selectExpr(
        "callymd", "holder_rule", "deposits"
    )
    banks = panel.selectExpr("callymd", "'bank' AS holder_rule", "depdom AS deposits")
    by_date_and_rule = firms.union(banks).groupBy("callymd", "holder_rule")
    return by_date_and_rule.agg(
        *exprs("count(*) AS firm_count", f"{hhi('deposits')} AS hhi")
    )


def market_hhi(panel: DataFrame, cutoff: date = CONCENTRATION_CUTOFF) -> DataFrame:
    """Compute the firm count, deposits, HHI and largest top holder per home market and date after ``cutoff``."""
    firms = _aggregate_firm_deposits(
        filter_after_date(panel, cutoff), "stalp", f"{TOP_HOLDER} AS top_rssd"
    )
    return firms.groupBy("callymd", "stalp").agg(
        *exprs(
            "count(*) AS firm_count",
            "sum(deposits) AS depdom_sum",
            f"{hhi('deposits')} AS hhi",
            "min(struct(top_rssd IS NULL, ~deposits, top_rssd)).top_rssd AS leader_rssd",
        )
    )


@follows_banks_by_cert
def acquisition_hhi_effect(panel: DataFrame) -> DataFrame:
    """Count banks acquired by the next quarter and compute ``hhi_change`` per date, market, ``seller`` and ``buyer``.

    The change in market HHI assumes that only these banks change owner, with all deposits held at that date's values.
    """
    market_keys = ["callymd", "stalp"]
    banks = panel.selectExpr(
        *market_keys, "cert", "depdom", f"{TOP_HOLDER} AS top_rssd"
    )
    acquired_banks = with_next_quarter(banks, ["top_rssd"]).filter(
        "stalp IS NOT NULL AND top_rssd != top_rssd_next"
    )
    deals = _aggregate_firm_deposits(
        acquired_banks, "stalp", "top_rssd AS seller", "top_rssd_next AS buyer"
    )
    firms = _aggregate_firm_deposits(
        banks.filter("stalp IS NOT NULL AND top_rssd IS NOT NULL"), "stalp", "top_rssd"
    )
    for side in ("seller", "buyer"):
        side_deposits = firms.selectExpr(
            *market_keys, f"top_rssd AS {side}", f"deposits AS {side}_deposits"
        )
        deals = join_lookup(deals, side_deposits, [*market_keys, side])
    deals = join_lookup(
        deals,
        banks.groupBy(*market_keys).agg(*exprs("sum(depdom) AS market_deposits")),
        market_keys,
    )
    deposit_gap = "(coalesce(buyer_deposits, 0) - seller_deposits + deposits)"
    return deals.selectExpr(
        *market_keys,
        "seller",
        "buyer",
        "bank_count",
        "deposits AS moved_deposits",
        f"try_divide(2e4 * deposits * {deposit_gap}, pow(market_deposits, 2)) AS hhi_change",
    )
