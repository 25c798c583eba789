"""Changes in a bank's top holder between calendar quarters, and the assets and deposits transferred."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from quarterbook.functions.holders import (
    HOLDER_IDS,
    TOP_HOLDER,
    holder_changed,
    known_id,
)
from quarterbook.functions.measures import total
from quarterbook.functions.periods import shift_quarters
from quarterbook.functions.sql import exprs, literal
from quarterbook.operators.checks import require_unique_key
from quarterbook.operators.skew import join_group_aggregates
from quarterbook.operators.timeline import (
    BANK_KEY,
    follows_banks_by_cert,
    latest_date_subquery,
    bank_history_window,
    sum_by_date,
    with_calendar,
    with_next_quarter,
    with_previous_quarter,
)
from quarterbook.scratch import materialize

_KNOWN_IDS = [f"{known_id(name)} AS {name}" for name in HOLDER_IDS]
_TRANSFER_SUMS = [f"{total('asset')} AS asset_sum", f"{total('depdom')} AS depdom_sum"]


def with_top_holder(
    panel: DataFrame, *columns: str, bank: Sequence[str] = BANK_KEY
) -> DataFrame:
    """Select the key, ``columns`` and ``top_rssd``: the highest known holder, falling back to the bank's own id."""
    return panel.selectExpr("callymd", *bank, *columns, f"{TOP_HOLDER} AS top_rssd")


def banks_per_holder(owners: DataFrame) -> DataFrame:
    """Compute ``bank_count`` per date and top holder. Banks with an unknown holder are grouped under null."""
    return owners.groupBy("callymd", "top_rssd").agg(*exprs("count(*) AS bank_count"))


def _find_holder_changes(
    owners: DataFrame, columns: Sequence[str], bank: Sequence[str]
) -> DataFrame:
    """Find rows without the same known top holder next quarter, adding calendar columns and the next holder's size."""
    paired = with_next_quarter(owners, columns, bank).filter(
        holder_changed("top_rssd", "top_rssd_next")
    )
    bank_counts = materialize(
        require_unique_key(banks_per_holder(owners), ["callymd", "top_rssd"])
    )
    changes = with_calendar(paired, bank_counts).selectExpr(
        "*", f"{shift_quarters('callymd', 1)} AS callymd_next"
    )
    next_bank_counts = bank_counts.selectExpr(
        "callymd AS callymd_next",
        "top_rssd AS top_rssd_next",
        "bank_count AS top_rssd_next_bankcnt",
    )
    join_keys = ["callymd_next", "top_rssd_next"]
    return join_group_aggregates(
        changes, next_bank_counts, join_keys, "top_rssd_next_bankcnt", ", ".join(bank)
    )


def ownership_changes(
    panel: DataFrame, bank: Sequence[str] = BANK_KEY, latest_date: date | None = None
) -> DataFrame:
    """Return reports whose top holder differs in the next calendar quarter, with the ids from both quarters.

    An unknown holder never matches, so exiting banks are included and entering banks are not. The latest date
    has no next quarter and is excluded; pass it as ``latest_date`` if ``panel`` covers only a subset of quarters.
    ``top_rssd_next_bankcnt`` is the next holder's bank count in the next quarter. ``exists_next`` indicates whether
    the bank reports in that quarter, and is null if no bank does.
    """
    id_columns = [*HOLDER_IDS, "top_rssd"]
    changes = _find_holder_changes(
        with_top_holder(panel, *_KNOWN_IDS, bank=bank), id_columns, bank
    )
    return changes.filter(
        f"callymd < {literal(latest_date)}" if latest_date else "next_date IS NOT NULL"
    ).selectExpr(
        "callymd",
        *bank,
        *id_columns,
        *(f"{name}_next" for name in id_columns),
        "callymd_next",
        "top_rssd_next_bankcnt",
        "IF(next_quarter_reported, has_next, NULL) AS exists_next",
    )


@follows_banks_by_cert
def ownership_change_kinds(panel: DataFrame) -> DataFrame:
    """Aggregate the bank count, assets and deposits of ownership changes by date and ``kind``.

    ``kind`` is ``exit``, ``unknown`` (the old or new holder is unknown), ``sole_bank`` (the new holder's only bank,
    usually a reorganization) or ``joined_group`` (the new holder has other banks).
    """
    changes = _find_holder_changes(
        with_top_holder(panel, "asset", "depdom"), ["top_rssd"], BANK_KEY
    ).filter("next_quarter_reported")
    kind_expr = """CASE
        WHEN NOT has_next THEN 'exit'
        WHEN top_rssd IS NULL OR top_rssd_next IS NULL THEN 'unknown'
        WHEN top_rssd_next_bankcnt = 1 THEN 'sole_bank'
        ELSE 'joined_group'
    END AS kind"""
    return changes.groupBy("callymd", *exprs(kind_expr)).agg(
        *exprs("count(*) AS bank_count", *_TRANSFER_SUMS)
    )


@follows_banks_by_cert
def ownership_spells(panel: DataFrame) -> DataFrame:
    """Build each bank's ownership history: one row per run of reports with the same top holder, spanning any gaps.

    ``ended_by`` is ``change`` for a new holder, ``exit`` if the bank stopped reporting, or ``open`` if ongoing.
    """
    history_window = bank_history_window()
    flagged = with_top_holder(panel).selectExpr(
        "*",
        f"lag(callymd) {history_window} IS NULL OR NOT lag(top_rssd) {history_window} <=> top_rssd AS starts",
        f"lead(callymd) {history_window} IS NULL AS is_last",
    )
    numbered = flagged.selectExpr(
        "*", f"CAST(count_if(starts) {history_window} AS int) AS spell_no"
    )
    spells = numbered.groupBy("cert", "spell_no", "top_rssd").agg(
        *exprs(
            "min(callymd) AS first_date",
            "max(callymd) AS last_date",
            "count(*) AS report_count",
            "bool_or(is_last) AS is_last",
        )
    )
    return spells.withColumn("latest", latest_date_subquery(panel)).selectExpr(
        "* EXCEPT (is_last, latest)",
        "CASE WHEN NOT is_last THEN 'change' WHEN last_date = latest THEN 'open' ELSE 'exit' END AS ended_by",
    )


@follows_banks_by_cert
def holder_flows(panel: DataFrame) -> DataFrame:
    """Aggregate the banks, assets and deposits transferred between known top holders, by year of acquisition."""
    owners = with_top_holder(panel, "asset", "depdom")
    transfers = with_next_quarter(owners, ["top_rssd"]).filter(
        "top_rssd != top_rssd_next"
    )
    group_keys = exprs(
        f"year({shift_quarters('callymd', 1)}) AS move_year",
        "top_rssd AS from_holder",
        "top_rssd_next AS to_holder",
    )
    return transfers.groupBy(*group_keys).agg(
        *exprs("count(*) AS move_count", *_TRANSFER_SUMS)
    )


@follows_banks_by_cert
def holder_growth_sources(panel: DataFrame) -> DataFrame:
    """Decompose each top holder's quarter-over-quarter change in deposits by source.

    ``end_deposits = start_deposits + organic + bought + entered - sold - exited``. Each report is emitted twice, as
    the opening balance of one period and the closing balance of the previous one, to avoid joining holders to banks.
    ``organic`` is computed as the residual, so it does not need to be shuffled.
    """
    owners = with_top_holder(panel, "coalesce(depdom, 0) AS depdom")
    reports = with_next_quarter(
        with_previous_quarter(owners, ["top_rssd"]), ["top_rssd"]
    ).filter("top_rssd IS NOT NULL")
    balances = reports.selectExpr(
        "top_rssd",
        "depdom",
        f"""stack(2,
            callymd, true, has_next, top_rssd <=> top_rssd_next,
            {shift_quarters("callymd", -1)}, false, has_previous, top_rssd <=> top_rssd_previous
        ) AS (callymd, at_start, in_both, stays)""",
    )
    component_exprs = {
        "start_deposits": "IF(at_start, depdom, 0)",
        "bought": "IF(NOT at_start AND in_both AND NOT stays, depdom, 0)",
        "entered": "IF(NOT at_start AND NOT in_both, depdom, 0)",
        "sold": "IF(at_start AND in_both AND NOT stays, depdom, 0)",
        "exited": "IF(at_start AND NOT in_both, depdom, 0)",
        "end_deposits": "IF(at_start, 0, depdom)",
    }
    observed = with_calendar(balances, panel).filter("next_quarter_reported")
    totals = sum_by_date(observed, "top_rssd", component_exprs)
    organic_expr = "(end_deposits - bought - entered) - (start_deposits - sold - exited) AS organic"
    return totals.selectExpr(
        "callymd",
        "top_rssd",
        "start_deposits",
        organic_expr,
        "bought",
        "entered",
        "sold",
        "exited",
        "end_deposits",
    )


def holder_id_conflicts(panel: DataFrame) -> DataFrame:
    """Find conflicting ids within each date, with the count and lowest cert of the affected banks.

    ``problem`` is ``shared_own_id`` (several banks report the same id), ``several_tops`` (a direct holder has more
    than one top holder) or ``own_holder`` (a bank lists itself as its holder).
    """
    ids = panel.selectExpr("callymd", "cert", *_KNOWN_IDS)

    def find_conflicts(
        problem: str, df: DataFrame, column: str, condition: str
    ) -> DataFrame:
        grouped = df.filter(f"{column} IS NOT NULL").groupBy("callymd", column)
        flagged = grouped.agg(
            *exprs(
                "count(*) AS bank_count",
                "min(cert) AS lowest_cert",
                f"{condition} AS offends",
            )
        )
        return flagged.filter("offends").selectExpr(
            "callymd",
            f"'{problem}' AS problem",
            f"{column} AS rssd",
            "bank_count",
            "lowest_cert",
        )

    conflicts = [
        find_conflicts("shared_own_id", ids, "rssdid", "count(*) > 1"),
        find_conflicts("several_tops", ids, "rssdhcd", "min(rssdhcr) < max(rssdhcr)"),
        find_conflicts(
            "own_holder", ids.filter("rssdid IN (rssdhcd, rssdhcr)"), "rssdid", "true"
        ),
    ]
    return reduce(DataFrame.union, conflicts)
