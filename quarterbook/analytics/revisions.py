"""Differences between each quarter's original filings and their latest amended versions."""

from pyspark.sql import DataFrame

from quarterbook.conventions import KEY
from quarterbook.functions.holders import TOP_HOLDER
from quarterbook.functions.measures import AMOUNTS, percent, total
from quarterbook.functions.sql import exprs
from quarterbook.operators.filings import FILING_ORDER, get_valid_filings


def filing_revisions(filings: DataFrame) -> DataFrame:
    """Count ``reports``, ``amended`` reports and amount or top holder revisions per quarter, with the revision sizes.

    ``AMOUNT_revision_pct`` is the percentage change from the originally filed total to the latest total. It indicates
    how reliable a summary published at the end of the filing season is.
    """
    version = (
        f"struct({', '.join([*FILING_ORDER, *AMOUNTS])}, {TOP_HOLDER} AS top_rssd)"
    )
    reports = (
        get_valid_filings(filings)
        .groupBy(*KEY)
        .agg(*exprs(f"min({version}) AS was", f"max({version}) AS now"))
    )
    amounts_unchanged = " AND ".join(
        f"was.{amount} <=> now.{amount}" for amount in AMOUNTS
    )

    def build_revision_expr(amount: str) -> str:
        original_total = total(f"was.{amount}")
        latest_total = total(f"now.{amount}")
        return f"{percent(f'{latest_total} - {original_total}', f'abs({original_total})')} AS {amount}_revision_pct"

    return reports.groupBy("callymd").agg(
        *exprs(
            "count(*) AS reports",
            "count_if(was.filing_id != now.filing_id) AS amended",
            f"count_if(NOT ({amounts_unchanged})) AS amounts_revised",
            "count_if(NOT was.top_rssd <=> now.top_rssd) AS holder_revised",
            *map(build_revision_expr, AMOUNTS),
        )
    )
